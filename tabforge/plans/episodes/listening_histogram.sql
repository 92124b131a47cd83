WITH times AS (SELECT listening_time_minutes AS x FROM episodes_train WHERE x IS NOT NULL),
layout AS (
    SELECT if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo, max(x) + margin AS hi
    FROM times HAVING count(*) > 0
), counts AS (
    SELECT least(floor(30 * (x - lo) / (hi - lo)), 29)::INT AS bin_no, count(*) AS n FROM times, layout GROUP BY ALL
)
SELECT bin_no, lo + bin_no * (hi - lo) / 30 AS lower_edge, lo + (bin_no + 1) * (hi - lo) / 30 AS upper_edge,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM layout) LEFT JOIN counts USING (bin_no)
