SELECT row_number() OVER (ORDER BY id, step) - 1 AS row_no, id, step FROM sensor_series
