('0x' || md5($1)[1:8])::BIGINT % 1000000
