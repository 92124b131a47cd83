WITH points AS (
    SELECT score_name, score, count(score) FILTER (depression = 1) AS hits, count(score) - hits AS misses
    FROM survey_train UNPIVOT INCLUDE NULLS (score FOR score_name IN (
        age, academic_pressure, work_pressure, cgpa, study_satisfaction, job_satisfaction,
        work_study_hours, financial_stress))
    GROUP BY score_name, score
), curve AS (
    SELECT *, sum(hits) OVER falling AS found, found / sum(hits + misses) OVER falling AS right_share
    FROM points WINDOW falling AS (PARTITION BY score_name ORDER BY score DESC)
), steps AS (
    SELECT *, lag(right_share, 1, right_share) OVER (PARTITION BY score_name ORDER BY score DESC) AS earlier
    FROM curve
)
SELECT score_name, sum(hits + misses)::BIGINT AS n,
    sum(misses * (found - hits / 2)) / nullif(sum(hits) * sum(misses), 0) AS roc_auc,
    if(roc_auc IS NULL, NULL, sum(hits * (right_share + earlier) / 2) / sum(hits)) AS pr_auc,
    0.4 * roc_auc + 0.6 * pr_auc AS blend
FROM steps GROUP BY score_name
