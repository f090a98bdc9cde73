"""Column names and constants of the study the library was first built for.

Operators take column lists and thresholds as arguments; these are the defaults that
reproduce the study's analyses on its tables.
"""

from __future__ import annotations

KEY = "id"
LABEL = "sii"
TOTAL = "pciat_pciat_total"
AGE = "basic_demos_age"
SEX = "basic_demos_sex"
ENROLL_SEASON = "basic_demos_enroll_season"
HOURS = "preint_eduhx_computerinternet_hoursday"

# The twenty questionnaire items, answered 0-5.
ITEMS = [f"pciat_pciat_{i:02d}" for i in range(1, 21)]

# Season spellings the questionnaire uses.
SEASONS = ["Spring", "Summer", "Fall", "Winter"]

# Class edges on the questionnaire total: as documented, and as tuned by cut-point search.
STANDARD_EDGES = [0, 30, 49, 79, 100]
TUNED_EDGES = [0, 27, 39, 79, 100]

# Instrument prefixes, in table order; a column belongs to the prefix followed by "_".
INSTRUMENTS = [
    "basic_demos", "cgas", "physical", "fitness_endurance", "fgc", "bia",
    "paq_a", "paq_c", "pciat", "sds", "preint_eduhx",
]

# Seven key raw predictors of the item total, and the eighth that comes from the sensor.
KEY_PREDICTORS = [
    "basic_demos_age", "physical_height", "physical_weight", HOURS,
    "bia_bia_ffm", "sds_sds_total_raw", "fgc_fgc_cu",
]
SENSOR_KEY_FEATURE = "ENMO_Avg_Active_Days_MVPA110"

# Predictors used for nearest-neighbour imputation in raw and standardised units.
KNN_PREDICTORS = [
    "basic_demos_age", "basic_demos_sex", "physical_height", "physical_weight",
    "physical_bmi", HOURS, "sds_sds_total_raw", "cgas_cgas_score",
]

# Predictors of the neighbour models and of class oversampling.
NEIGHBOUR_FEATURES = ["basic_demos_age", "basic_demos_sex", "physical_height", "physical_weight", HOURS]

PHYSICAL_MEASURES = [
    "physical_bmi", "physical_height", "physical_weight",
    "physical_diastolic_bp", "physical_heartrate", "physical_systolic_bp",
]

# Sensor feature names, as the downstream model expects them.
SENSOR_FEATURES = ["ENMO_Avg_Active_Days_MVPA192", "ENMO_Avg_Active_Days_MVPA110", "Positive_Anglez_Active_Days"]

# Bout rules of the activity features: 5-minute bouts, a bout needs 30 samples to count,
# gaps of up to 6 missing bouts are filled, a day needs 150 valid bouts, and two
# intensity cut-offs in g (moderate-to-vigorous activity at 0.192 and 0.110).
BOUT_SECONDS = 300
MIN_SAMPLES = 30
MAX_GAP = 6
MIN_VALID_BOUTS = 150
CUTOFF_HIGH = 0.192
CUTOFF_LOW = 0.110
