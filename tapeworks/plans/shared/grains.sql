SELECT * FROM (VALUES ('minute', INTERVAL 1 MINUTE), ('hour', INTERVAL 1 HOUR)) t(grain, length)
