WITH cells AS (
    SELECT 'train' AS origin, column_name, x
    FROM (SELECT *, ln(1 + calories) AS log_calories FROM workouts_train)
        UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (id, sex))))
    UNION ALL
    SELECT 'test', column_name, x
    FROM workouts_test UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (id, sex))))
)
SELECT origin, column_name,
    count(x) AS n, count(*) - count(x) AS null_cells, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q25, median(x) AS median,
    quantile_cont(x, 0.75) AS q75, max(x) AS max_value,
    CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0 ELSE skewness(x) END AS skewness,
    CASE WHEN n < 4 THEN NULL WHEN min_value = max_value THEN 0 ELSE kurtosis(x) END AS kurtosis
FROM cells GROUP BY origin, column_name
