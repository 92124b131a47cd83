WITH cells AS (
    SELECT id, 'sex' AS column_name, sex AS text_value, NULL::DOUBLE AS number_value FROM workouts_train
    UNION ALL
    SELECT id, column_name, NULL, x
    FROM workouts_train UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (id, sex))))
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY min(id)) AS place,
    min(id) AS first_id, text_value, number_value
FROM cells GROUP BY column_name, text_value, number_value
