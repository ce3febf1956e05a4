-- uses: load_prefix_origins
SELECT *, @prefix_bits(cidr) AS bits FROM load_prefix_origins
