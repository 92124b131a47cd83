WITH survey AS (
    SELECT 'train' AS origin, * FROM survey_train
    UNION ALL BY NAME SELECT 'test' AS origin, * FROM survey_test
), cells AS (
    SELECT origin, id, column_name, category,
        if(count(*) FILTER (origin = 'train') OVER (PARTITION BY column_name, category) >= 100, category, NULL) AS kept
    FROM survey UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        gender, city, segment, profession, sleep_duration, dietary_habits, degree,
        suicidal_thoughts, family_history))
), masked AS (
    FROM (SELECT * EXCLUDE (category) FROM cells) PIVOT (max(kept) FOR column_name IN (
        gender, city, segment, profession, sleep_duration, dietary_habits, degree,
        suicidal_thoughts, family_history))
)
FROM masked JOIN (
    SELECT origin, id, (count(category) - count(kept))::INT AS masked_cells FROM cells GROUP BY ALL
) USING (origin, id)
