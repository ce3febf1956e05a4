-- uses: timed
SELECT * FROM timed WHERE near_addr <> far_addr
