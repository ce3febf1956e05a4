(DATE '1970-01-01' + floor(epoch($1) / 86400)::INTEGER)
