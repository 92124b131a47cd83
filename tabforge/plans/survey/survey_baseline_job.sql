WITH cells AS (
    SELECT id, column_name, category,
        list_position(['gender', 'city', 'segment', 'profession', 'sleep_duration', 'dietary_habits',
            'degree', 'suicidal_thoughts', 'family_history'], column_name) AS column_no,
        category IS NULL OR count(*) OVER (PARTITION BY column_name, category) < 100 AS fails
    FROM survey_train UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        gender, city, segment, profession, sleep_duration, dietary_habits, degree,
        suicidal_thoughts, family_history))
), kept AS (
    SELECT 'train' AS origin, * FROM survey_train WHERE id NOT IN (SELECT id FROM cells WHERE fails)
    UNION ALL BY NAME SELECT 'test' AS origin, * FROM survey_test
), numbers AS (
    SELECT origin, id, column_name, CASE
        WHEN segment = 'Student' AND column_name IN ('work_pressure', 'job_satisfaction') THEN 0
        WHEN segment = 'Working Professional'
            AND column_name IN ('academic_pressure', 'cgpa', 'study_satisfaction') THEN 0
        ELSE answer END AS x
    FROM kept UNPIVOT INCLUDE NULLS (answer FOR column_name IN (
        age, academic_pressure, work_pressure, cgpa, study_satisfaction, job_satisfaction,
        work_study_hours, financial_stress))
), filled AS (
    SELECT * REPLACE (coalesce(x, median(if(origin = 'train', x, NULL)) OVER (PARTITION BY column_name)) AS x)
    FROM numbers
), scores AS (
    SELECT origin, id, column_name, coalesce((x - mean) / nullif(deviation, 0), 0) AS z
    FROM filled LEFT JOIN (
        SELECT column_name, avg(x) AS mean, stddev_pop(x) AS deviation
        FROM filled WHERE origin = 'train' GROUP BY ALL
    ) USING (column_name)
), scaled AS (
    FROM scores PIVOT (max(z) FOR column_name IN (
        age, academic_pressure, work_pressure, cgpa, study_satisfaction, job_satisfaction,
        work_study_hours, financial_stress))
), hot AS (
    SELECT origin, id, list(k.column_name || '_' || category ORDER BY column_no) AS indicators
    FROM (
        FROM kept UNPIVOT INCLUDE NULLS (answer FOR column_name IN (
            gender, city, segment, profession, dietary_habits, degree, suicidal_thoughts, family_history))
    ) k JOIN (
        SELECT DISTINCT column_name, category, column_no FROM cells
        WHERE id NOT IN (SELECT id FROM cells WHERE fails)
    ) fitted ON fitted.column_name = k.column_name AND category = coalesce(answer, 'Other')
    GROUP BY origin, id
), hours AS (
    SELECT origin, id, depression, CASE
        WHEN sleep_duration = 'Less than 5 hours' THEN 4
        WHEN sleep_duration = 'More than 8 hours' THEN 9
        WHEN regexp_full_match(sleep_duration, '(1-6|2-3|3-4|4-5|4-6|5-6|6-7|6-8|7-8) hours')
            THEN (sleep_duration[1]::DOUBLE + sleep_duration[3]::DOUBLE) / 2 END AS stated
    FROM kept
)
SELECT scaled.*, coalesce(indicators, []) AS indicators,
    coalesce(stated, median(if(origin = 'train', stated, NULL)) OVER ()) AS sleep_hours,
    (sleep_hours BETWEEN 7 AND 9)::INT AS is_recommended_sleep,
    (sleep_hours < 6)::INT AS is_short_sleep, (sleep_hours > 9)::INT AS is_long_sleep, depression
FROM scaled JOIN hours USING (origin, id) LEFT JOIN hot USING (origin, id)
