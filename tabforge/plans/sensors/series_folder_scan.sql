SELECT id, count(*) AS readings, count(DISTINCT step) AS distinct_steps, min(step) AS first_step,
    max(step) AS last_step, count(*) FILTER (NOT isnan(motion)) AS motion_values,
    avg(motion::DOUBLE) FILTER (NOT isnan(motion)) AS mean_motion
FROM sensor_series GROUP BY id
