SELECT person_home_ownership,
    nullif(count(*) FILTER (loan_status = 0), 0) AS loan_status_0,
    nullif(count(*) FILTER (loan_status = 1), 0) AS loan_status_1
FROM loans WHERE person_home_ownership IS NOT NULL GROUP BY ALL
