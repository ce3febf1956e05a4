(SELECT @ip_text(masked) || '/' || (length(kept) - CASE WHEN contains($1, ':') THEN 0 ELSE 96 END)
 FROM (SELECT kept, lower(hex(rpad(kept, 128, '0')::BIT::BLOB)) AS masked FROM (SELECT @prefix_bits($1) AS kept)))
