WITH cells AS (
    SELECT id, column_name, category,
        list_position(['gender', 'city', 'segment', 'profession', 'sleep_duration', 'dietary_habits',
            'degree', 'suicidal_thoughts', 'family_history'], column_name) AS column_no,
        category IS NULL OR count(*) OVER (PARTITION BY column_name, category) < 100 AS fails
    FROM survey_train UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        gender, city, segment, profession, sleep_duration, dietary_habits, degree,
        suicidal_thoughts, family_history))
), features AS (
    SELECT 1 AS part, column_no, name AS feature_name, name AS source_column, 'numeric' AS kind
    FROM unnest(['age', 'academic_pressure', 'work_pressure', 'cgpa', 'study_satisfaction',
        'job_satisfaction', 'work_study_hours', 'financial_stress']) WITH ORDINALITY t(name, column_no)
    UNION
    SELECT 2, column_no, column_name || '_' || category, column_name, 'indicator'
    FROM cells WHERE id NOT IN (SELECT id FROM cells WHERE fails) AND column_name <> 'sleep_duration'
    UNION
    SELECT 3, column_no, name, 'sleep_duration', 'sleep'
    FROM unnest(['sleep_hours', 'is_recommended_sleep', 'is_short_sleep', 'is_long_sleep'])
        WITH ORDINALITY t(name, column_no)
)
SELECT (row_number() OVER (ORDER BY part, column_no, feature_name) - 1)::INT AS place,
    feature_name, source_column, kind
FROM features
