WITH labelled AS (
    SELECT id % 5 = 0 AS held_out, podcast_name, episode_length_minutes AS length, listening_time_minutes AS y
    FROM episodes_train WHERE y IS NOT NULL
), filled AS (
    SELECT *, coalesce(length, (SELECT median(length) FROM labelled WHERE NOT held_out), 0) AS x FROM labelled
), line AS (
    SELECT if(min(x) < max(x), regr_slope(y, x), 0) AS slope, avg(y) - slope * avg(x) AS intercept
    FROM filled WHERE NOT held_out
)
SELECT if(grouping(podcast_name) = 1, 'all', 'podcast') AS scope, held_out, podcast_name, count(*) AS n,
    avg(pow(y - intercept - slope * x, 2)) AS mse, sqrt(mse) AS rmse
FROM filled, line GROUP BY GROUPING SETS ((held_out), (held_out, podcast_name))
