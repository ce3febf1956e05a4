(SELECT CASE WHEN len(head) + len(tail) = len(list_filter(head || tail, lambda g: regexp_full_match(g, '[0-9a-f]{1,4}')))
              AND ((halves = 1 AND len(head) = 8) OR (halves = 2 AND len(head) + len(tail) < 8))
             THEN array_to_string(
                 [lpad(g, 4, '0') FOR g IN head || ['0' FOR i IN range(8 - len(head) - len(tail))] || tail], '') END
 FROM (SELECT len(string_split(groups, '::')) AS halves,
              coalesce(string_split(nullif(split_part(groups, '::', 1), ''), ':'), []) AS head,
              coalesce(string_split(nullif(split_part(groups, '::', 2), ''), ':'), []) AS tail
       FROM (SELECT CASE WHEN len(octets) = 4 AND array_to_string(octets, '.') = dotted
                         THEN left(written, -length(dotted))
                              || printf('%02x%02x:%02x%02x', octets[1], octets[2], octets[3], octets[4])
                         ELSE written END AS groups
             FROM (SELECT written, string_split(written, ':')[-1] AS dotted,
                          [try_cast(o AS UTINYINT) FOR o IN string_split(string_split(written, ':')[-1], '.')] AS octets
                   FROM (SELECT CASE WHEN contains($1, ':') THEN lower($1)
                                     WHEN contains($1, '.') THEN '::ffff:' || $1 END AS written)))))
