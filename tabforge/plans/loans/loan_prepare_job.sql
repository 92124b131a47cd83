WITH complete AS (FROM loans WHERE COLUMNS(*) IS NOT NULL),
layout AS (
    SELECT list_sort(list(DISTINCT person_home_ownership)) AS ownerships,
        list_sort(list(DISTINCT cb_person_default_on_file)) AS flags
    FROM complete
)
SELECT id, person_age, person_income, person_emp_length, loan_purpose, loan_amount, loan_rate,
    loan_income_share, credit_years,
    [(v = person_home_ownership)::INT FOR v IN ownerships]
        || [(v = cb_person_default_on_file)::INT FOR v IN flags] AS indicators,
    loan_status
FROM complete, layout
