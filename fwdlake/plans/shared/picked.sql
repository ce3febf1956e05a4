-- uses: joined
SELECT near_wide, destination_addr, pd_id
FROM joined
GROUP BY near_wide, destination_addr, pd_id
QUALIFY row_number() OVER (PARTITION BY near_wide, destination_addr
                           ORDER BY count(*) DESC, count(far_wide) > 0 DESC, md5(pd_id::VARCHAR) DESC) = 1
