(SELECT CASE WHEN digits LIKE '00000000000000000000ffff%'
             THEN array_to_string([('0x' || digits[i:i + 1])::INTEGER FOR i IN [25, 27, 29, 31]], '.')
             WHEN zeros IS NULL THEN trim(padded, ':')
             ELSE trim(padded[1:instr(padded, zeros)], ':') || '::'
                  || trim(padded[instr(padded, zeros) + length(zeros):], ':') END
 FROM (SELECT *, [':' || repeat('0:', n) FOR n IN range(8, 1, -1) IF contains(padded, ':' || repeat('0:', n))][1] AS zeros
       FROM (SELECT digits,
                    ':' || array_to_string([printf('%x', ('0x' || digits[i:i + 3])::INTEGER) FOR i IN range(1, 32, 4)], ':')
                        || ':' AS padded
             FROM (SELECT $1 AS digits) WHERE digits IS NOT NULL)))
