SELECT DISTINCT * FROM csv_sink
