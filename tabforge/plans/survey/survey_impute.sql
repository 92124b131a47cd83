WITH survey AS (
    SELECT 'train' AS origin, * FROM survey_train
    UNION ALL BY NAME SELECT 'test' AS origin, * FROM survey_test
), segmented AS (
    SELECT * REPLACE (
        coalesce(work_pressure, if(segment = 'Student', 0, NULL)) AS work_pressure,
        coalesce(job_satisfaction, if(segment = 'Student', 0, NULL)) AS job_satisfaction,
        coalesce(academic_pressure, if(segment = 'Working Professional', 0, NULL)) AS academic_pressure,
        coalesce(cgpa, if(segment = 'Working Professional', 0, NULL)) AS cgpa,
        coalesce(study_satisfaction, if(segment = 'Working Professional', 0, NULL)) AS study_satisfaction,
        coalesce(profession, CASE segment WHEN 'Student' THEN 'Student'
            WHEN 'Working Professional' THEN 'Others' END) AS profession)
    FROM survey
), ruled AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, [
        age, academic_pressure, work_pressure, cgpa, study_satisfaction, job_satisfaction,
        work_study_hours, financial_stress] AS vector
    FROM segmented
), cells AS MATERIALIZED (
    SELECT row_no, origin, id, vector, unnest(vector) AS x, generate_subscripts(vector, 1) AS place,
        list_sum([(cell IS NOT NULL)::INT << i FOR cell, i IN vector])::INT AS held
    FROM ruled
), candidates AS (
    SELECT a.row_no, a.place, b.id, b.x, round((
        coalesce(pow(a.vector[1] - b.vector[1], 2), 0) + coalesce(pow(a.vector[2] - b.vector[2], 2), 0)
        + coalesce(pow(a.vector[3] - b.vector[3], 2), 0) + coalesce(pow(a.vector[4] - b.vector[4], 2), 0)
        + coalesce(pow(a.vector[5] - b.vector[5], 2), 0) + coalesce(pow(a.vector[6] - b.vector[6], 2), 0)
        + coalesce(pow(a.vector[7] - b.vector[7], 2), 0) + coalesce(pow(a.vector[8] - b.vector[8], 2), 0)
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
)
SELECT origin, id, v[1] AS age, v[2] AS academic_pressure, v[3] AS work_pressure, v[4] AS cgpa,
    v[5] AS study_satisfaction, v[6] AS job_satisfaction, v[7] AS work_study_hours, v[8] AS financial_stress,
    coalesce(gender, usual['gender']) AS gender,
    coalesce(city, usual['city']) AS city,
    coalesce(profession, usual['profession']) AS profession,
    coalesce(sleep_duration, usual['sleep_duration']) AS sleep_duration,
    coalesce(dietary_habits, usual['dietary_habits']) AS dietary_habits,
    coalesce(degree, usual['degree']) AS degree,
    coalesce(suicidal_thoughts, usual['suicidal_thoughts']) AS suicidal_thoughts,
    coalesce(family_history, usual['family_history']) AS family_history
FROM ruled JOIN filled USING (row_no), modes
