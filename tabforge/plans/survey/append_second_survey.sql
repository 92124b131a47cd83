SELECT 'train' AS origin, * EXCLUDE (person_name) FROM survey_train
UNION ALL BY NAME
SELECT 'extra' AS origin, * EXCLUDE (person_name)
    REPLACE (CASE depression WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 END AS depression)
FROM survey_extra
