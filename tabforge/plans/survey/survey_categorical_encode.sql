WITH survey AS (
    SELECT 'train' AS origin, * FROM survey_train
    UNION ALL BY NAME SELECT 'test' AS origin, * FROM survey_test
), cells AS (
    SELECT origin, id, column_name, answer
    FROM survey UNPIVOT INCLUDE NULLS (answer FOR column_name IN (
        gender, city, profession, sleep_duration, dietary_habits, degree, suicidal_thoughts, family_history))
), known AS (
    SELECT column_name, answer AS category, count(*) AS n,
        list_position(['city', 'profession', 'degree'], column_name) AS part,
        row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code,
        if(part IS NULL, NULL, row_number() OVER (ORDER BY part NULLS LAST, category) - 1)::INT AS place
    FROM cells WHERE origin = 'train' AND answer IS NOT NULL GROUP BY column_name, answer
), modes AS (
    SELECT column_name, first(category ORDER BY n DESC, category) AS usual FROM known GROUP BY ALL
), filled AS (
    SELECT origin, id, column_name, coalesce(answer, usual) AS category
    FROM cells LEFT JOIN modes USING (column_name)
), coded AS (
    SELECT *, if(category IS NULL, NULL, coalesce(code, -1))::INT AS number
    FROM filled LEFT JOIN known USING (column_name, category)
)
SELECT origin, id,
    list_position(['Unhealthy', 'Moderate', 'Healthy'],
        max(category) FILTER (column_name = 'dietary_habits')) AS dietary_habits,
    list_position(['Less than 5 hours', '5-6 hours', '7-8 hours', 'More than 8 hours'],
        max(category) FILTER (column_name = 'sleep_duration')) AS sleep_duration,
    max(number) FILTER (column_name = 'gender') AS gender,
    max(number) FILTER (column_name = 'family_history') AS family_history,
    max(number) FILTER (column_name = 'suicidal_thoughts') AS suicidal_thoughts,
    (SELECT count(place) FROM known)::INT AS indicator_count,
    coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS hot_places
FROM coded GROUP BY origin, id
