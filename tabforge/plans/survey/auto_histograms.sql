WITH cells AS (
    SELECT column_name, x FROM survey_train UNPIVOT (x FOR column_name IN (
        age, academic_pressure, work_pressure, cgpa, study_satisfaction, job_satisfaction,
        work_study_hours, financial_stress))
), spread AS (
    SELECT column_name, count(*) AS m, min(x) AS low, max(x) AS high,
        quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM cells GROUP BY ALL
), layout AS (
    SELECT column_name, if(low = high, low - 0.5, low) AS lo, if(low = high, high + 0.5, high) AS hi,
        least((high - low) / (log2(m) + 1), 2 * nullif(iqr, 0) / pow(m, 1 / 3)) AS width,
        if(low = high, 1, ceil(round((high - low) / width, 9)))::INT AS k
    FROM spread
), counts AS (
    SELECT column_name, least(floor(k * (x - lo) / (hi - lo)), k - 1)::INT AS bin_no, count(*) AS n
    FROM cells JOIN layout USING (column_name) GROUP BY ALL
)
SELECT column_name, bin_no, lo + bin_no * (hi - lo) / k AS lower_edge,
    lo + (bin_no + 1) * (hi - lo) / k AS upper_edge, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(k))::INT AS bin_no FROM layout) LEFT JOIN counts USING (column_name, bin_no)
