WITH cells AS (
    SELECT id, column_name, category,
        list_position(['gender', 'city', 'segment', 'profession', 'sleep_duration', 'dietary_habits',
            'degree', 'suicidal_thoughts', 'family_history'], column_name) AS column_no,
        category IS NULL OR count(*) OVER (PARTITION BY column_name, category) < 100 AS fails
    FROM survey_train UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        gender, city, segment, profession, sleep_duration, dietary_habits, degree,
        suicidal_thoughts, family_history))
)
SELECT id, NOT bool_or(fails) AS kept, (count(*) FILTER (fails))::INT AS failing_cells,
    arg_min(column_name, column_no) FILTER (fails) AS first_failing_column
FROM cells GROUP BY id
