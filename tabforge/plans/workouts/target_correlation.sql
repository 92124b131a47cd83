WITH coded AS (
    SELECT calories AS target, * EXCLUDE (id)
        REPLACE (if(sex IS NULL, NULL, dense_rank() OVER (ORDER BY sex NULLS LAST) - 1)::DOUBLE AS sex)
    FROM workouts_train
)
SELECT column_name, regr_count(x, target)::BIGINT AS n, nullif(corr(x, target), 'NaN'::DOUBLE) AS pearson_r,
    (row_number() OVER (ORDER BY pearson_r DESC NULLS LAST, column_name))::INT AS place
FROM coded UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (target))))
GROUP BY column_name
