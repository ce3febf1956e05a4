SELECT DISTINCT * REPLACE (lower(hex(destination_addr)) AS destination_addr) FROM directives
