WITH times AS (
    SELECT podcast_name, listening_time_minutes AS x FROM episodes_train
    WHERE podcast_name IS NOT NULL AND x IS NOT NULL
), fences AS (
    SELECT podcast_name, quantile_cont(x, 0.25) AS q25, median(x) AS median, quantile_cont(x, 0.75) AS q75,
        q25 - 1.5 * (q75 - q25) - 1e-9 AS low, q75 + 1.5 * (q75 - q25) + 1e-9 AS high
    FROM times GROUP BY podcast_name
)
SELECT podcast_name, count(*) AS n, least(min(x) FILTER (x >= low), q25) AS whisker_low, q25, median, q75,
    greatest(max(x) FILTER (x <= high), q75) AS whisker_high,
    count(*) FILTER (x < low) AS outliers_low, count(*) FILTER (x > high) AS outliers_high
FROM times JOIN fences USING (podcast_name) GROUP BY podcast_name, q25, median, q75
