SELECT podcast_name, count(*) AS row_count,
    count(listening_time_minutes) AS n, avg(listening_time_minutes) AS mean,
    stddev_samp(listening_time_minutes) AS std, min(listening_time_minutes) AS min_value,
    median(listening_time_minutes) AS median, max(listening_time_minutes) AS max_value
FROM episodes_train GROUP BY podcast_name
