WITH participants AS (
    SELECT 'train' AS origin, * FROM participants_train
    UNION ALL BY NAME SELECT 'test' AS origin, * FROM participants_test
), cells AS (
    SELECT origin, id, column_name, cell, cell IN ('Spring', 'Summer', 'Fall', 'Winter') AS is_valid
    FROM participants UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('_season$')))
)
SELECT origin, column_name, count(*) FILTER (is_valid) AS valid_cells, count(*) - count(cell) AS null_cells,
    count(*) FILTER (NOT is_valid) AS invalid_cells, min(id) FILTER (NOT is_valid) AS first_invalid_id,
    arg_min(cell, id) FILTER (NOT is_valid) AS first_invalid_value, invalid_cells = 0 AS passed
FROM cells GROUP BY origin, column_name
