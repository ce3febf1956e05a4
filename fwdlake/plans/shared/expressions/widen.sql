CASE octet_length($1) WHEN 4 THEN '00000000000000000000ffff' || lower(hex($1)) WHEN 16 THEN lower(hex($1)) END
