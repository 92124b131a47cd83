WITH scoped AS (
    SELECT scope, if(scope = 'age', age, NULL) AS group_age,
        dense_rank() OVER (ORDER BY scope, group_age) AS group_no,
        sii AS actual, round_even(internet_hours, 0) AS predicted
    FROM participants_train, (VALUES ('all'), ('age')) scopes(scope)
    WHERE sii IS NOT NULL AND internet_hours IS NOT NULL
), classes AS (
    SELECT group_no, list_sort(list_distinct(list(actual::DOUBLE) || list(predicted))) AS occurring
    FROM scoped GROUP BY ALL
), confusion AS (
    SELECT scope, group_age, group_no, list_position(occurring, actual) AS i,
        list_position(occurring, predicted) AS j, count(*) AS cases
    FROM scoped JOIN classes USING (group_no) GROUP BY ALL
), chance AS (
    SELECT group_no, sum(a.cases * b.cases * pow(a.i - b.j, 2)) / sum(a.cases * b.cases) AS by_chance
    FROM confusion a JOIN confusion b USING (group_no) GROUP BY ALL
)
SELECT scope, group_age AS age, sum(cases)::BIGINT AS n,
    1 - sum(cases * pow(i - j, 2)) / n / nullif(by_chance, 0) AS kappa
FROM confusion JOIN chance USING (group_no) GROUP BY scope, group_age, by_chance
