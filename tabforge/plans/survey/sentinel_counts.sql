SELECT origin, column_name, count(*) FILTER (cell = 'No') AS token_cells, count(cell) AS filled_cells
FROM (
    SELECT 'train' AS origin, * FROM (SELECT COLUMNS(*)::VARCHAR FROM survey_train)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'extra', * FROM (SELECT COLUMNS(*)::VARCHAR FROM survey_extra)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
) GROUP BY ALL
