WITH split AS (
    SELECT line_id, raw_line, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN regexp_full_match(raw_line || ',', '(?s)(("([^"]|"")*"|[^",]*),){12}') THEN [
            CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM loan_lines
), records AS (
    SELECT line_id,
        [CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN f END
            FOR f IN fields] AS cells
    FROM split WHERE NOT is_header AND raw_line <> ''
), kinds AS (
    SELECT field_no, CASE
        WHEN cell IS NULL THEN 'missing'
        WHEN regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL THEN 'integer'
        WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'decimal'
        ELSE 'text' END AS kind
    FROM (SELECT unnest(cells) AS cell, generate_subscripts(cells, 1)::INT AS field_no FROM records)
)
SELECT field_no, (SELECT fields FROM split ORDER BY line_id LIMIT 1)[field_no] AS column_name,
    count(*) FILTER (kind = 'missing') AS missing_cells,
    count(*) FILTER (kind = 'integer') AS integer_cells,
    count(*) FILTER (kind = 'decimal') AS decimal_cells,
    count(*) FILTER (kind = 'text') AS text_cells,
    CASE WHEN text_cells > 0 OR integer_cells + decimal_cells = 0 THEN 'string'
        WHEN decimal_cells > 0 THEN 'double' ELSE 'bigint' END AS inferred_type
FROM kinds GROUP BY field_no
