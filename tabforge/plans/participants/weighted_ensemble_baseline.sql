WITH participants AS (
    SELECT 'train' AS origin, * FROM participants_train
    UNION ALL BY NAME SELECT 'test' AS origin, * FROM participants_test
), cells AS (
    SELECT origin, id, sii, feature,
        coalesce(cell, median(if(sii IS NULL, NULL, cell)) OVER (PARTITION BY feature), 0) AS x
    FROM participants UNPIVOT INCLUDE NULLS (cell FOR feature IN (age, internet_hours, sds_total_raw, physical_bmi))
), lines AS (
    SELECT feature, if(min(x) < max(x), regr_slope(sii, x), 0) AS slope, avg(sii) - slope * avg(x) AS intercept
    FROM cells WHERE sii IS NOT NULL GROUP BY feature
), outputs AS (
    SELECT id, feature, intercept + slope * x AS output FROM cells JOIN lines USING (feature) WHERE origin = 'test'
)
SELECT id, max(output) FILTER (feature = 'age') AS member_1,
    max(output) FILTER (feature = 'internet_hours') AS member_2,
    max(output) FILTER (feature = 'sds_total_raw') AS member_3,
    max(output) FILTER (feature = 'physical_bmi') AS member_4,
    (4 * member_1 + 4 * member_2 + 5 * member_3 + 4 * member_4) / 17 AS weighted_score,
    avg(output) AS uniform_score
FROM outputs GROUP BY id
