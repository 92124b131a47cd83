SELECT column_name, category, count(*) AS n,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) AS place
FROM survey_train UNPIVOT (category FOR column_name IN (
        person_name, gender, city, segment, profession, sleep_duration, dietary_habits, degree,
        suicidal_thoughts, family_history))
GROUP BY column_name, category
