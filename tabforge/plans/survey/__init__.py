"""Well-being survey: data cleaning, imputation, depression classification and model explanation."""
