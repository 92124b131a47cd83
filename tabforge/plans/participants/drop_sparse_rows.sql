WITH cells AS (
    FROM (SELECT id, COLUMNS(lambda c: c <> 'id' AND c NOT LIKE '%season')::DOUBLE FROM participants_train)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (id))))
)
SELECT id, (count(x) + 1)::INT AS filled_cells, (max(x) FILTER (column_name = 'sii'))::INT AS sii
FROM cells GROUP BY id HAVING filled_cells >= 10 AND sii IS NOT NULL
