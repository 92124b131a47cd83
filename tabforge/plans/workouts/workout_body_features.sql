WITH known AS (SELECT list_sort(list_distinct(list(sex))) AS sexes FROM workouts_train)
SELECT origin, id, if(sex IS NULL, NULL, coalesce(list_position(sexes, sex), 0) - 1) AS sex_code,
    age, duration, heart_rate, body_temp, weight / (pow(height / 100, 2) + 1e-6) AS bmi,
    body_temp - 37 AS temp_elevation, ln(if(duration > -1, 1 + duration, NULL)) AS log_duration,
    ln(1 + calories) AS log_calories
FROM known, (
    SELECT 'train' AS origin, * FROM workouts_train
    UNION ALL BY NAME SELECT 'test' AS origin, * FROM workouts_test
)
