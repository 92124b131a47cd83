WITH sized AS (SELECT id, depression, count(*) OVER (PARTITION BY depression) AS own FROM survey_train)
SELECT id, depression, if(depression = 1, (count(*) OVER () - own) / own, 1) AS positive_weight,
    max(own) OVER () / own AS balanced_weight, sqrt(balanced_weight) AS sqrt_balanced_weight
FROM sized
