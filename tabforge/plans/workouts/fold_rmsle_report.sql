WITH folded AS (SELECT (id % 5 + 5) % 5 AS fold, duration, calories FROM workouts_train),
lines AS (
    SELECT left_out AS fold, avg(calories) AS mean, regr_intercept(calories, duration) AS intercept,
        if(min(duration) < max(duration), regr_slope(calories, duration), NULL) AS slope
    FROM folded JOIN range(5) folds(left_out) ON left_out <> folded.fold GROUP BY left_out
), scores AS (
    SELECT fold::INT AS fold, count(*) AS n,
        sqrt(avg(pow(ln(1 + greatest(coalesce(intercept + slope * duration, mean), 0)) - ln(1 + calories), 2))) AS rmsle
    FROM folded LEFT JOIN lines USING (fold) GROUP BY ALL
)
SELECT *, sqrt(sum(n * rmsle * rmsle) OVER () / sum(n) OVER ()) AS pooled_rmsle,
    avg(rmsle) OVER () AS mean_rmsle, stddev_pop(rmsle) OVER () AS std_rmsle
FROM scores
