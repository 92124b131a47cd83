WITH survey AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM (
        SELECT 'train' AS origin, * FROM survey_train
        UNION ALL BY NAME SELECT 'test' AS origin, * FROM survey_test
        UNION ALL BY NAME SELECT 'extra' AS origin,
            * REPLACE (CASE depression WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 END AS depression)
        FROM survey_extra
    )
), masked AS (
    FROM (
        SELECT * REPLACE (if(
            count(*) FILTER (origin <> 'test') OVER (PARTITION BY column_name, category) >= 100,
            category, NULL) AS category)
        FROM survey UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        gender, city, segment, profession, sleep_duration, dietary_habits, degree,
        suicidal_thoughts, family_history))
    ) PIVOT (max(category) FOR column_name IN (
        gender, city, segment, profession, sleep_duration, dietary_habits, degree,
        suicidal_thoughts, family_history))
), segmented AS (
    SELECT * REPLACE (
        coalesce(work_pressure, if(segment = 'Student', 0, NULL)) AS work_pressure,
        coalesce(job_satisfaction, if(segment = 'Student', 0, NULL)) AS job_satisfaction,
        coalesce(academic_pressure, if(segment = 'Working Professional', 0, NULL)) AS academic_pressure,
        coalesce(cgpa, if(segment = 'Working Professional', 0, NULL)) AS cgpa,
        coalesce(study_satisfaction, if(segment = 'Working Professional', 0, NULL)) AS study_satisfaction,
        coalesce(profession, CASE segment WHEN 'Student' THEN 'Student'
            WHEN 'Working Professional' THEN 'Others' END) AS profession)
    FROM masked
), ruled AS MATERIALIZED (
    SELECT *, [academic_pressure, cgpa, study_satisfaction, work_study_hours] AS vector FROM segmented
), cells AS MATERIALIZED (
    SELECT row_no, origin, id, vector, unnest(vector) AS x, generate_subscripts(vector, 1) AS place,
        list_sum([(cell IS NOT NULL)::INT << i FOR cell, i IN vector])::INT AS held
    FROM ruled
), candidates AS (
    SELECT a.row_no, a.place, b.id, b.x, round((
        coalesce(pow(a.vector[1] - b.vector[1], 2), 0) + coalesce(pow(a.vector[2] - b.vector[2], 2), 0)
        + coalesce(pow(a.vector[3] - b.vector[3], 2), 0) + coalesce(pow(a.vector[4] - b.vector[4], 2), 0)
        ) / bit_count(a.held & b.held), 9) AS distance
    FROM cells a JOIN cells b USING (place)
    WHERE a.x IS NULL AND b.x IS NOT NULL AND b.origin <> 'test' AND a.held & b.held > 0
), reach AS (
    SELECT row_no, place, list_max(min(distance, 5)) AS farthest FROM candidates GROUP BY ALL
), nearest AS (
    SELECT row_no, place, list_avg(list(x ORDER BY distance, id NULLS LAST, x)[:5]) AS near
    FROM candidates JOIN reach USING (row_no, place) WHERE distance <= farthest GROUP BY ALL
), filled AS (
    SELECT row_no, list(coalesce(x, near, mean) ORDER BY place) AS v
    FROM cells LEFT JOIN nearest USING (row_no, place)
    LEFT JOIN (SELECT place, avg(x) AS mean FROM cells WHERE origin <> 'test' GROUP BY ALL) USING (place)
    GROUP BY row_no
), modes AS (
    SELECT map(list(column_name), list(category)) AS usual FROM (
        SELECT column_name, category
        FROM ruled UNPIVOT (category FOR column_name IN (
            gender, city, profession, sleep_duration, dietary_habits, degree, suicidal_thoughts, family_history))
        WHERE origin <> 'test' GROUP BY column_name, category
        QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) = 1
    )
), completed AS (
    SELECT origin, id, age, v, work_pressure, job_satisfaction, financial_stress, depression,
        list_position(['Unhealthy', 'Moderate', 'Healthy'],
            coalesce(dietary_habits, usual['dietary_habits']))::DOUBLE AS diet,
        list_position(['Less than 5 hours', '5-6 hours', '7-8 hours', 'More than 8 hours'],
            coalesce(sleep_duration, usual['sleep_duration']))::DOUBLE AS sleep,
        coalesce(gender, usual['gender']) AS gender,
        coalesce(suicidal_thoughts, usual['suicidal_thoughts']) AS suicidal_thoughts,
        coalesce(family_history, usual['family_history']) AS family_history,
        coalesce(city, usual['city']) AS city,
        coalesce(profession, usual['profession']) AS profession,
        coalesce(degree, usual['degree']) AS degree
    FROM ruled JOIN filled USING (row_no), modes
), fitted AS (
    SELECT median(COLUMNS('^(age|work_pressure|job_satisfaction|financial_stress|diet|sleep)$')),
        list_sort(list_distinct(list(COLUMNS('gender|suicidal_thoughts|family_history'))))
    FROM completed WHERE origin <> 'test'
)
SELECT origin, id, coalesce(c.age, f.age, 0) AS age, coalesce(v[1], 0) AS academic_pressure,
    coalesce(c.work_pressure, f.work_pressure, 0) AS work_pressure, coalesce(v[2], 0) AS cgpa,
    coalesce(v[3], 0) AS study_satisfaction,
    coalesce(c.job_satisfaction, f.job_satisfaction, 0) AS job_satisfaction,
    coalesce(v[4], 0) AS work_study_hours,
    coalesce(c.financial_stress, f.financial_stress, 0) AS financial_stress,
    coalesce(c.diet, f.diet, 0) AS dietary_habits, coalesce(c.sleep, f.sleep, 0) AS sleep_duration,
    coalesce(list_position(f.gender, c.gender) - 1, 0) AS gender,
    coalesce(list_position(f.suicidal_thoughts, c.suicidal_thoughts) - 1, 0) AS suicidal_thoughts,
    coalesce(list_position(f.family_history, c.family_history) - 1, 0) AS family_history,
    city, profession, degree, depression
FROM completed c, fitted f
