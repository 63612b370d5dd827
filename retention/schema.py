"""Column layout of the subscriber account data and the column lists the reports use.

The account record has 22 fields. Delivered CSV files name them with the raw header
names below; every table after ingest uses the snake_case names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw header names of the 22-field account record, in file order.
RAW_NAMES = [
    "Customer ID", "State", "Account Length", "Area Code", "Phone", "Int'l Plan",
    "VMail Plan", "VMail Message", "Day Mins", "Day Calls", "Day Charge", "Eve Mins",
    "Eve Calls", "Eve Charge", "Night Mins", "Night Calls", "Night Charge", "Intl Mins",
    "Intl Calls", "Intl Charge", "CustServ Calls", "Churn",
]

# The older 21-field layout drops the leading id.
RAW_NAMES_SHORT = RAW_NAMES[1:]


def normalize_name(raw: str) -> str:
    """Drop apostrophes, lower-case, and turn each space into an underscore."""
    return raw.replace("'", "").lower().replace(" ", "_")


ACCOUNT_COLUMNS = [normalize_name(n) for n in RAW_NAMES]

INT_COLUMNS = [
    "account_length", "vmail_message", "day_calls", "eve_calls", "night_calls",
    "intl_calls", "custserv_calls",
]
DOUBLE_COLUMNS = [
    "day_mins", "day_charge", "eve_mins", "eve_charge", "night_mins", "night_charge",
    "intl_mins", "intl_charge",
]
NUMBER_COLUMNS = [c for c in ACCOUNT_COLUMNS if c in INT_COLUMNS or c in DOUBLE_COLUMNS]
TEXT_COLUMNS = [c for c in ACCOUNT_COLUMNS if c not in NUMBER_COLUMNS]


def _spark_type(name: str) -> T.DataType:
    if name in INT_COLUMNS:
        return T.IntegerType()
    if name in DOUBLE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


# The declared 22-field account schema; every field is nullable.
ACCOUNT_SCHEMA = T.StructType([T.StructField(c, _spark_type(c), True) for c in ACCOUNT_COLUMNS])

# The same record as stored in the account table, with its two load columns.
LOAD_COLUMNS = ["extract_date", "loaded_at"]
STORED_SCHEMA = T.StructType(
    ACCOUNT_SCHEMA.fields
    + [
        T.StructField("extract_date", T.DateType(), True),
        T.StructField("loaded_at", T.TimestampNTZType(), True),
    ]
)
STORED_COLUMNS = ACCOUNT_COLUMNS + LOAD_COLUMNS

# Columns that identify an account row in row-level outputs.
ROW_ID = ["customer_id", "extract_date", "loaded_at"]

# Flag and label tokens: the exact text that encodes as 1.
PLANS = ["intl_plan", "vmail_plan"]
PLAN_YES = "yes"
PLAN_NO = "no"
CHURN_YES = "True."
CHURN_NO = "False."

MINS = ["day_mins", "eve_mins", "night_mins", "intl_mins"]
CHARGES = ["day_charge", "eve_charge", "night_charge", "intl_charge"]

# Bucket bounds: more than 500 total minutes is high usage; four or more service calls is high.
USAGE_BOUND = 500
CUSTSERV_BOUND = 4

# The twelve columns of the numeric profile and the zero-filled label correlation.
NUMERIC = [
    "account_length", "day_mins", "day_charge", "eve_mins", "eve_charge", "night_mins",
    "night_charge", "intl_mins", "intl_charge", "custserv_calls", "total_mins", "total_charge",
]
# The six usage metrics compared between churned and retained customers.
KEY_METRICS = ["day_mins", "day_calls", "eve_mins", "night_mins", "intl_mins", "custserv_calls"]
# The seven features correlated with the label, skipping missing values.
CORR_FEATURES = [
    "account_length", "day_mins", "eve_mins", "night_mins", "intl_mins", "custserv_calls",
    "total_charge",
]
# The seven model features, in model order.
MODEL_FEATURES = [
    "account_length", "custserv_calls", "day_mins", "eve_mins", "night_mins", "intl_mins",
    "total_charge",
]

# Seed and share of the keyed train/test split.
SPLIT_SEED = 42
TRAIN_SHARE = 0.7


def fields_of(columns: list[str]) -> list[str]:
    """The record fields among a table's columns, in layout order. The older layout has no customer_id."""
    return [c for c in ACCOUNT_COLUMNS if c in columns or c != "customer_id"]
