"""Survey table definitions and value mappings."""

from dataclasses import replace

from tabforge.sources.tables import Table

LABEL = "depression"
NAME_COLUMN = "person_name"
SEGMENT_COLUMN = "segment"

SURVEY_TRAIN = Table(
    "survey_train",
    {
        "id": "bigint",
        "person_name": "string",
        "gender": "string",
        "age": "double",
        "city": "string",
        "segment": "string",
        "profession": "string",
        "academic_pressure": "double",
        "work_pressure": "double",
        "cgpa": "double",
        "study_satisfaction": "double",
        "job_satisfaction": "double",
        "sleep_duration": "string",
        "dietary_habits": "string",
        "degree": "string",
        "suicidal_thoughts": "string",
        "work_study_hours": "double",
        "financial_stress": "double",
        "family_history": "string",
        "depression": "int",
    },
    spellings={
        "name": "person_name",
        "working_professional_or_student": "segment",
        "have_you_ever_had_suicidal_thoughts": "suicidal_thoughts",
        "family_history_of_mental_illness": "family_history",
    },
)
SURVEY_TEST = SURVEY_TRAIN.without(LABEL, "survey_test")
SURVEY_EXTRA = replace(
    SURVEY_TRAIN, types=SURVEY_TRAIN.types | {LABEL: "string"}
).without("id", "survey_extra")

NUMERIC_COLUMNS = SURVEY_TRAIN.columns_of("double")
CATEGORICAL_COLUMNS = SURVEY_TRAIN.columns_of("string", except_for=(NAME_COLUMN,))
BINARY_COLUMNS = ["gender", "suicidal_thoughts", "family_history"]
HIGH_CARDINALITY_COLUMNS = ["city", "profession", "degree"]

# Encoding for the second source's string labels.
LABEL_CODES = {"No": 0, "Yes": 1}

# Per-segment defaults: 0 for questions that do not apply, and a fallback profession.
NOT_APPLICABLE_DEFAULTS = {
    "Student": {"work_pressure": 0.0, "job_satisfaction": 0.0},
    "Working Professional": {
        "academic_pressure": 0.0,
        "cgpa": 0.0,
        "study_satisfaction": 0.0,
    },
}
DEFAULT_PROFESSION = {"Student": "Student", "Working Professional": "Others"}

# Ordinal encodings for categories with a natural order.
ORDINAL_RANKS = {
    "dietary_habits": {"Unhealthy": 1, "Moderate": 2, "Healthy": 3},
    "sleep_duration": {
        "Less than 5 hours": 1,
        "5-6 hours": 2,
        "7-8 hours": 3,
        "More than 8 hours": 4,
    },
}

# Hours of sleep for each known duration category; ranges map to their midpoint.
SLEEP_HOURS = {
    "Less than 5 hours": 4.0,
    "1-6 hours": 3.5,
    "2-3 hours": 2.5,
    "3-4 hours": 3.5,
    "4-5 hours": 4.5,
    "4-6 hours": 5.0,
    "5-6 hours": 5.5,
    "6-7 hours": 6.5,
    "6-8 hours": 7.0,
    "7-8 hours": 7.5,
    "More than 8 hours": 9.0,
}
