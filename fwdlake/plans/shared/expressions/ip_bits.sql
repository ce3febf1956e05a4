unhex($1)::BIT::VARCHAR
