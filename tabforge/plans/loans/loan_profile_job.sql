WITH cells AS (
    FROM (SELECT id, COLUMNS(* EXCLUDE (id))::VARCHAR FROM loans)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), numbers AS (
    SELECT id, column_name, TRY_CAST(cell AS DOUBLE) AS x FROM cells
    WHERE column_name NOT IN ('person_home_ownership', 'loan_purpose', 'cb_person_default_on_file')
), summary AS (
    SELECT column_name, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
        quantile_cont(x, 0.25) AS q25, median(x) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max
    FROM numbers GROUP BY ALL
), counts AS (
    SELECT column_name, cell, count(*) AS frequency,
        nullif(count(*) FILTER (loan_status = 0), 0) AS status_0,
        nullif(count(*) FILTER (loan_status = 1), 0) AS status_1
    FROM cells JOIN loans USING (id)
    WHERE column_name IN ('loan_status', 'person_home_ownership', 'cb_person_default_on_file')
        AND cell IS NOT NULL
    GROUP BY ALL
)
SELECT 'rows' AS measure, '' AS column_name, '' AS item, count(*)::DOUBLE AS figure FROM loans
UNION ALL SELECT 'complete_rows', '', '', count(*) FROM loans WHERE COLUMNS(*) IS NOT NULL
UNION ALL SELECT 'nulls', column_name, '', count(*) - count(cell) FROM cells GROUP BY column_name
UNION ALL SELECT measure, column_name, '', figure
    FROM summary UNPIVOT INCLUDE NULLS (figure FOR measure IN (mean, std, min, q25, median, q75, max))
UNION ALL SELECT measure, column_name, cell, figure
    FROM counts UNPIVOT INCLUDE NULLS (figure FOR measure IN (frequency, status_0, status_1))
    WHERE measure = 'frequency' OR column_name <> 'loan_status'
UNION ALL SELECT 'pearson', a.column_name, b.column_name, nullif(corr(a.x, b.x), 'NaN'::DOUBLE)
    FROM numbers a JOIN numbers b USING (id) GROUP BY a.column_name, b.column_name
