-- uses: picked
SELECT *
FROM known JOIN (SELECT pd_id, count(*) AS covered_fdhs, bool_or(near_wide IS NULL) AS likely_null_near
                 FROM picked GROUP BY pd_id) USING (pd_id)
