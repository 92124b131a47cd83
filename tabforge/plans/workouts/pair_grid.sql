WITH cells AS (
    SELECT id, column_name, min(x) OVER own AS lo, max(x) OVER own AS hi,
        list_position(['age', 'height', 'weight', 'duration', 'heart_rate', 'body_temp', 'calories'],
            column_name) AS column_no,
        if(lo = hi, 0, least(floor(30 * (x - lo) / (hi - lo)), 29))::INT AS bin
    FROM workouts_train UNPIVOT (x FOR column_name IN (COLUMNS(* EXCLUDE (id, sex))))
    WINDOW own AS (PARTITION BY column_name)
)
SELECT a.column_name AS column_a, b.column_name AS column_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS n
FROM cells a JOIN cells b ON a.id = b.id AND a.column_no < b.column_no GROUP BY ALL
