"""Loan table definitions."""

from tabforge.sources.tables import Table

LABEL = "loan_status"
CATEGORICAL_COLUMNS = ["person_home_ownership", "cb_person_default_on_file"]

LOANS = Table(
    "loans",
    {
        "id": "bigint",
        "person_age": "bigint",
        "person_income": "bigint",
        "person_home_ownership": "string",
        "person_emp_length": "double",
        "loan_purpose": "string",
        "loan_amount": "bigint",
        "loan_rate": "double",
        "loan_income_share": "double",
        "cb_person_default_on_file": "string",
        "credit_years": "bigint",
        "loan_status": "int",
    },
)
LOAN_LINES = Table(
    "loan_lines", {"line_id": "bigint", "file_name": "string", "raw_line": "string"}
)
