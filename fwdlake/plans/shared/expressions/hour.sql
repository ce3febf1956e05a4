to_timestamp(floor(epoch($1) / 3600) * 3600)
