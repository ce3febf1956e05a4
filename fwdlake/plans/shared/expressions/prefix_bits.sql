(SELECT CASE WHEN size <= 128 THEN left(@ip_bits(network_digits), size) END
 FROM (SELECT @ip_digits(network) AS network_digits,
              try_cast(regexp_extract(cidr_text, '^[^/]+/(0|[1-9]\d*)$', 1) AS INTEGER)
                  + CASE WHEN contains(cidr_text, ':') THEN 0 ELSE 96 END AS size
       FROM (SELECT $1 AS cidr_text, split_part($1, '/', 1) AS network)))
