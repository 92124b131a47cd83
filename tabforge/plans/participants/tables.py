"""Participant table and derived feature definitions."""

from tabforge.sources.tables import Table

LABEL = "sii"
SEASONS = ["Spring", "Summer", "Fall", "Winter"]

_FITNESS_TEST_FIELDS = "cu gsnd gsd pu srl srr tl".split()
_PHYSICAL_FIELDS = "bmi height weight waist diastolic_bp heart_rate systolic_bp".split()
_BODY_COMPOSITION_FIELDS = "activity_level_num bmc bmi bmr dee ecw ffm ffmi fmi fat frame_num icw ldm lst smm tbw".split()

# Each instrument has a column for the season it was administered in, followed by its measurement columns.
INSTRUMENT_COLUMNS = {
    "enroll": ["age", "sex"],
    "cgas": ["cgas_score"],
    "physical": [f"physical_{name}" for name in _PHYSICAL_FIELDS],
    "endurance": ["endurance_max_stage", "endurance_time_mins", "endurance_time_sec"],
    "fgc": [
        f"fgc_{test}{suffix}"
        for test in _FITNESS_TEST_FIELDS
        for suffix in ("", "_zone")
    ],
    "bia": [f"bia_{name}" for name in _BODY_COMPOSITION_FIELDS],
    "paq_a": ["paq_a_total"],
    "paq_c": ["paq_c_total"],
    "sds": ["sds_total_raw", "sds_total_t"],
    "internet": ["internet_hours"],
}


def _column_types() -> dict[str, str]:
    types = {"id": "string"}
    for instrument, columns in INSTRUMENT_COLUMNS.items():
        types |= {f"{instrument}_season": "string"} | dict.fromkeys(columns, "double")
    return types | {LABEL: "int"}


# Maps header prefixes in the study's raw exports to canonical column prefixes.
_COLUMN_ALIASES = {
    "basic_demos_": "",
    "cgas_cgas_": "cgas_",
    "physical_waist_circumference": "physical_waist",
    "physical_heartrate": "physical_heart_rate",
    "fitness_endurance_": "endurance_",
    "fgc_fgc_": "fgc_",
    "bia_bia_": "bia_",
    "paq_a_paq_a_": "paq_a_",
    "paq_c_paq_c_": "paq_c_",
    "sds_sds_": "sds_",
    "preint_eduhx_season": "internet_season",
    "preint_eduhx_computerinternet_hoursday": "internet_hours",
}

PARTICIPANTS_TRAIN = Table("participants_train", _column_types(), _COLUMN_ALIASES)
PARTICIPANTS_TEST = PARTICIPANTS_TRAIN.without(LABEL, "participants_test")

NUMERIC_COLUMNS = PARTICIPANTS_TRAIN.columns_of("double")
SEASON_COLUMNS = PARTICIPANTS_TRAIN.columns_of("string", except_for=("id",))

# Derived features: the two factors of each interaction, and the numerator and denominator of each ratio.
INTERACTION_FEATURES = {
    "bmi_age": ("physical_bmi", "age"),
    "internet_hours_age": ("internet_hours", "age"),
    "bmi_internet_hours": ("physical_bmi", "internet_hours"),
    "bfp_bmr": ("bia_fat", "bia_bmr"),
    "bfp_dee": ("bia_fat", "bia_dee"),
}
RATIO_FEATURES = {
    "bfp_bmi": ("bia_fat", "bia_bmi"),
    "ffmi_bfp": ("bia_ffmi", "bia_fat"),
    "fmi_bfp": ("bia_fmi", "bia_fat"),
    "lst_tbw": ("bia_lst", "bia_tbw"),
    "bmr_weight": ("bia_bmr", "physical_weight"),
    "dee_weight": ("bia_dee", "physical_weight"),
    "smm_height": ("bia_smm", "physical_height"),
    "muscle_to_fat": ("bia_smm", "bia_fmi"),
    "hydration_status": ("bia_tbw", "physical_weight"),
    "icw_tbw": ("bia_icw", "bia_tbw"),
}
