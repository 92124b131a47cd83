WITH cells AS (FROM workouts_train UNPIVOT (cell_value FOR column_name IN (COLUMNS(* EXCLUDE (id, sex))))),
quartiles AS (
    SELECT column_name, quantile_cont(cell_value, 0.25) AS q25, quantile_cont(cell_value, 0.75) AS q75
    FROM cells GROUP BY ALL
)
SELECT id, column_name, cell_value,
    CASE WHEN cell_value < q25 - 1.5 * (q75 - q25) - 1e-9 THEN 'low'
        WHEN cell_value > q75 + 1.5 * (q75 - q25) + 1e-9 THEN 'high' END AS side,
    q25, q75
FROM cells JOIN quartiles USING (column_name) WHERE side IS NOT NULL
