WITH chosen AS (
    SELECT episode_title, count(*) AS row_count,
    count(listening_time_minutes) AS n, avg(listening_time_minutes) AS mean,
    stddev_samp(listening_time_minutes) AS std, min(listening_time_minutes) AS min_value,
    median(listening_time_minutes) AS median, max(listening_time_minutes) AS max_value
    FROM episodes_train WHERE episode_title IS NOT NULL
    GROUP BY episode_title ORDER BY row_count DESC, episode_title LIMIT 20
)
SELECT episode_title, (row_number() OVER (ORDER BY n DESC, episode_title))::INT AS place, * EXCLUDE (episode_title)
FROM chosen
