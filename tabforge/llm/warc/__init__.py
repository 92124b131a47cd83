"""Web archives (ISO 28500): writing pages, reading records, and assembling records into captures."""
