WITH usual AS (
    SELECT feature, x, sii AS vote
    FROM participants_train UNPIVOT (x FOR feature IN (age, internet_hours, sds_total_raw))
    WHERE sii IS NOT NULL GROUP BY feature, x, sii
    QUALIFY row_number() OVER (PARTITION BY feature, x ORDER BY count(*) DESC, sii) = 1
), votes AS (
    SELECT id, feature, vote, count(vote) OVER (PARTITION BY id, vote) AS support
    FROM (FROM participants_test UNPIVOT INCLUDE NULLS (x FOR feature IN (age, internet_hours, sds_total_raw)))
    LEFT JOIN usual USING (feature, x)
)
SELECT id, max(vote) FILTER (feature = 'age') AS vote_1, max(vote) FILTER (feature = 'internet_hours') AS vote_2,
    max(vote) FILTER (feature = 'sds_total_raw') AS vote_3, first(vote ORDER BY support DESC, vote) AS sii
FROM votes GROUP BY id
