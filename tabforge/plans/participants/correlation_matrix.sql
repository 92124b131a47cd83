WITH cells AS (
    FROM (SELECT id, COLUMNS(lambda c: c <> 'id' AND c NOT LIKE '%season')::DOUBLE FROM participants_train)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (id))))
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n,
    nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS pearson_r
FROM cells a JOIN cells b USING (id) GROUP BY ALL
