(CASE WHEN $1 LIKE '00000000000000000000ffff%' THEN 4 WHEN $1 IS NOT NULL THEN 6 END)::SMALLINT
