WITH types AS (
    SELECT 'train' AS origin, column_name, column_type, row_number() OVER () AS place FROM (DESCRIBE survey_train)
    UNION ALL SELECT 'test', column_name, column_type, NULL FROM (DESCRIBE survey_test)
    UNION ALL SELECT 'extra', column_name, column_type, NULL FROM (DESCRIBE survey_extra)
), counts AS (
    SELECT 'train' AS origin, count(*) AS row_count, count(COLUMNS(*)) FROM survey_train
    UNION ALL BY NAME SELECT 'test' AS origin, count(*) AS row_count, count(COLUMNS(*)) FROM survey_test
    UNION ALL BY NAME SELECT 'extra' AS origin, count(*) AS row_count, count(COLUMNS(*)) FROM survey_extra
), filled AS (
    FROM counts UNPIVOT INCLUDE NULLS (filled_cells FOR column_name IN (COLUMNS(* EXCLUDE (origin, row_count))))
)
SELECT f.origin, f.column_name, expected.place::INT AS column_no,
    CASE WHEN f.column_name = 'id' THEN 'key' WHEN f.column_name = 'depression' THEN 'label'
        WHEN f.column_name = 'person_name' THEN 'dropped'
        WHEN expected.column_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS column_role,
    CASE own.column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(own.column_type) END AS type_name,
    CASE WHEN own.column_type IS NULL THEN 'missing'
        WHEN own.column_type <> expected.column_type THEN 'other_type' ELSE 'same' END AS layout,
    row_count, filled_cells, row_count - filled_cells AS null_cells
FROM filled f
JOIN types expected ON expected.origin = 'train' AND expected.column_name = f.column_name
LEFT JOIN types own ON own.origin = f.origin AND own.column_name = f.column_name
