WITH labelled AS (
    SELECT *, ((id % 5 + 5) % 5)::INTEGER AS fold, listening_time_minutes AS label
    FROM episodes_train
    WHERE listening_time_minutes IS NOT NULL
), episodes AS (
    SELECT 'train' AS origin, id, fold, podcast_name, episode_title FROM labelled
    UNION ALL
    SELECT 'test', id, NULL, podcast_name, episode_title FROM episodes_test
), teachers AS (
    SELECT learners.fold, podcast_name, episode_title, label
    FROM (SELECT DISTINCT fold FROM episodes) AS learners
    JOIN labelled ON labelled.fold IS DISTINCT FROM learners.fold
), priors AS (
    SELECT fold, avg(label) AS prior FROM teachers GROUP BY ALL
), podcasts AS (
    SELECT fold, podcast_name, count(*) AS n, sum(label) AS total FROM teachers GROUP BY ALL
), titles AS (
    SELECT fold, episode_title, count(*) AS n, sum(label) AS total FROM teachers GROUP BY ALL
)
SELECT
    origin,
    id,
    e.fold,
    prior,
    coalesce(p.n, 0) AS podcast_name_n,
    (coalesce(p.total, 0) + 10 * prior) / (podcast_name_n + 10) AS podcast_name_te,
    coalesce(t.n, 0) AS episode_title_n,
    (coalesce(t.total, 0) + 10 * prior) / (episode_title_n + 10) AS episode_title_te
FROM episodes AS e
LEFT JOIN priors ON priors.fold IS NOT DISTINCT FROM e.fold
LEFT JOIN podcasts AS p ON p.fold IS NOT DISTINCT FROM e.fold AND p.podcast_name IS NOT DISTINCT FROM e.podcast_name
LEFT JOIN titles AS t ON t.fold IS NOT DISTINCT FROM e.fold AND t.episode_title IS NOT DISTINCT FROM e.episode_title
