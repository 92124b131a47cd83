WITH cells AS (
    FROM (SELECT id, COLUMNS(lambda c: c <> 'id' AND c NOT LIKE '%season')::DOUBLE FROM participants_train)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (id))))
)
SELECT column_name,
    count(x) AS n, count(*) - count(x) AS null_cells, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q25, median(x) AS median,
    quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM cells GROUP BY column_name
