"""Raw record layouts and shared constants of the shop exports."""

from __future__ import annotations

from pyspark.sql import types as T

# Text layout of every raw time: month first, no zone (read as UTC).
TIME_FORMAT = "MM-dd-yyyy HH:mm:ss"

# Reference time for the day counts of the feature table.
REFERENCE_TIME = "2026-04-01 00:00:00"

USERS_RAW = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("canal", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("creation_date", T.StringType()),
        T.StructField("last_activity_date", T.StringType()),
        T.StructField("gender", T.DoubleType()),
        T.StructField("age_group", T.DoubleType()),
        T.StructField("churn", T.BooleanType()),
    ]
)

ORDERS_RAW = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("item_count", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

EVENTS_RAW = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ["user_id", "event_id", "platform", "date", "action", "session_id", "url"]
    ]
)

RAW_SCHEMAS = {"users": USERS_RAW, "orders": ORDERS_RAW, "events": EVENTS_RAW}

# Columns of the cleaned users table, in order; the feature table starts with them.
CLEAN_USER_COLUMNS = [
    "user_id", "email", "creation_date", "last_activity_date", "firstname", "lastname",
    "address", "canal", "country", "gender", "age_group", "churn",
]

FEATURE_COLUMNS = CLEAN_USER_COLUMNS + [
    "order_count", "total_amount", "total_item", "last_transaction",
    "platform", "event_count", "session_count", "last_event",
    "days_since_creation", "days_since_last_activity", "days_last_event",
]

# Fields of the scoring struct, in the order the scoring function receives them.
SCORING_FIELDS = [
    "user_id", "age_group", "canal", "country", "gender", "order_count", "total_amount",
    "total_item", "platform", "event_count", "session_count", "days_since_creation",
    "days_since_last_activity", "days_last_event",
]

# Personal fields and raw times left out of the model's training rows.
NON_TRAINING_COLUMNS = [
    "email", "creation_date", "last_activity_date", "firstname", "lastname", "address",
    "last_transaction", "last_event",
]
