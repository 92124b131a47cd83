WITH participants AS (
    SELECT 'train' AS origin, * FROM participants_train
    UNION ALL BY NAME SELECT 'test' AS origin, * FROM participants_test
), cells AS (
    SELECT origin, id, column_name, coalesce(cell, 'Missing') AS season
    FROM participants UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('_season$')))
), known AS (
    SELECT column_name, season, row_number() OVER (PARTITION BY column_name ORDER BY min(id)) - 1 AS code
    FROM cells WHERE origin = 'train' GROUP BY column_name, season
)
FROM (
    SELECT origin, id, column_name, coalesce(code, -1)::INT AS code
    FROM cells LEFT JOIN known USING (column_name, season)
) PIVOT (max(code) FOR column_name IN (enroll_season, cgas_season, physical_season, endurance_season,
    fgc_season, bia_season, paq_a_season, paq_c_season, sds_season, internet_season))
