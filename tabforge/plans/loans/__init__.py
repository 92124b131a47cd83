"""Loan applications: validated ingestion, profiling, preprocessing and risk score comparison."""
