"""Declared schemas of the store's tables and of the package's outputs."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, TS = T.StringType(), T.LongType(), T.TimestampNTZType()

#: The raw activity log as it lands: five columns, details still JSON text.
RAW_ACTIVITY_LOG = T.StructType(
    [
        T.StructField("user_id", S),
        T.StructField("activity_type", S),
        T.StructField("activity_timestamp", TS),
        T.StructField("product_id", S),
        T.StructField("activity_details", S),
    ]
)

#: The typed log table: details parsed into a VARIANT.
ACTIVITY_LOG = T.StructType(RAW_ACTIVITY_LOG.fields[:4] + [T.StructField("activity_details", T.VariantType())])

#: What each log column holds, stored as the column comment.
ACTIVITY_LOG_COMMENTS = {
    "user_id": "user id",
    "activity_type": "activity type",
    "activity_timestamp": "activity time",
    "product_id": "product id",
    "activity_details": "activity details",
}

ACTIVITY_FEED = T.StructType(
    [
        T.StructField("delivery_id", L),
        T.StructField("batch_id", L),
        T.StructField("received_at", TS),
        T.StructField("source", S),
        T.StructField("payload", S),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", S),
        T.StructField("signup_ts", TS),
        T.StructField("country", S),
        T.StructField("platform", S),
        T.StructField("birth_date", T.DateType()),
        T.StructField("email", S),
        T.StructField("marketing_opt_in", T.BooleanType()),
        T.StructField("referral_code", S),
        T.StructField("updated_at", TS),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", S),
        T.StructField("product_name", S),
        T.StructField("category", S),
        T.StructField("list_price", T.DecimalType(10, 2)),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("created_at", TS),
        T.StructField("discontinued_on", T.DateType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("tags", T.ArrayType(S)),
        T.StructField(
            "dims",
            T.StructType(
                [
                    T.StructField("width_cm", T.DoubleType()),
                    T.StructField("height_cm", T.DoubleType()),
                    T.StructField("depth_cm", T.DoubleType()),
                ]
            ),
        ),
    ]
)

DEVICE_PINGS = T.StructType(
    [
        T.StructField("ping_id", L),
        T.StructField("device_id", L),
        T.StructField("pinged_at", TS),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("accuracy_m", T.FloatType()),
        T.StructField("altitude_m", T.DoubleType()),
        T.StructField("battery_pct", T.IntegerType()),
        T.StructField("os_name", S),
        T.StructField("app_version", S),
        T.StructField("network", S),
        T.StructField("reading", T.DoubleType()),
        T.StructField("reported_day", T.DateType()),
        T.StructField("is_charging", T.BooleanType()),
        T.StructField("signal_dbm", T.ArrayType(T.DoubleType())),
        T.StructField("received_at", TS),
    ]
)

SCAN_REQUESTS = T.StructType(
    [
        T.StructField("request_id", L),
        T.StructField("requested_at", TS),
        T.StructField("requested_by", S),
        T.StructField("conf", S),
    ]
)

#: Tables of the store, by name, with their declared schemas.
TABLE_SCHEMAS = {
    "activity_log": RAW_ACTIVITY_LOG,
    "activity_feed": ACTIVITY_FEED,
    "activity_feed_resend": ACTIVITY_FEED,
    "users": USERS,
    "products": PRODUCTS,
    "device_pings": DEVICE_PINGS,
    "scan_requests": SCAN_REQUESTS,
}

#: The main datetime column of each data table, used when scanning every table.
MAIN_DATETIME_COLUMNS = {
    "activity_log": "activity_timestamp",
    "activity_feed": "received_at",
    "users": "signup_ts",
    "products": "created_at",
    "device_pings": "pinged_at",
}

#: One anomaly finding; every check writes these four strings.
FINDINGS = T.StructType(
    [
        T.StructField("date_info", S),
        T.StructField("column_name", S),
        T.StructField("value", S),
        T.StructField("check_type", S),
    ]
)

#: The monthly engagement report.
MONTHLY_SUMMARY = T.StructType(
    [
        T.StructField("year_month", S),
        T.StructField("mau", L),
        T.StructField("retention_rate", S),
        T.StructField("avg_activities_per_user", T.DoubleType()),
        T.StructField("top_products", S),
    ]
)
