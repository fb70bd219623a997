"""Declared schemas of the stored inputs.

Readers select and cast to these types instead of trusting inference, and
fail when a declared column is missing.
"""

from pyspark.sql import types as T

REQUESTS = T.StructType([
    T.StructField("row_seq", T.LongType(), False),
    T.StructField("batch", T.IntegerType(), False),
    T.StructField("request_user", T.LongType()),
    T.StructField("request_target", T.LongType()),
    T.StructField("request_time", T.LongType()),
    T.StructField("request_device_type", T.StringType()),
    T.StructField("request_app_channel", T.StringType()),
    T.StructField("request_app_version", T.StringType()),
    T.StructField("request_ip", T.StringType()),
])

PROFILES = T.StructType([
    T.StructField("row_seq", T.LongType(), False),
    T.StructField("batch", T.IntegerType(), False),
    T.StructField("user", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_profile", T.StringType()),
    T.StructField("user_register_type", T.IntegerType()),
    T.StructField("user_register_app", T.IntegerType()),
    T.StructField("user_least_login_app", T.IntegerType()),
    T.StructField("user_freq_ip", T.StringType()),
    T.StructField("user_fans_num", T.LongType()),
    T.StructField("user_follow_num", T.LongType()),
    T.StructField("user_post_num", T.LongType()),
    T.StructField("user_post_like_num", T.LongType()),
    T.StructField("user_register_time", T.LongType()),
    T.StructField("user_least_login_time", T.LongType()),
    T.StructField("user_status", T.IntegerType()),
])

SCORE_LIST = T.StructType([
    T.StructField("row_seq", T.LongType(), False),
    T.StructField("user", T.LongType()),
])

EXTRA_LABELS = T.StructType([
    T.StructField("row_seq", T.LongType(), False),
    T.StructField("user", T.LongType()),
    T.StructField("user_status", T.IntegerType()),
])

TARGET_VECTORS = T.StructType([
    T.StructField("token", T.StringType(), False),
    T.StructField("vector", T.ArrayType(T.DoubleType()), False),
])

SCHEMAS = {
    "account_requests": REQUESTS,
    "account_profiles": PROFILES,
    "score_list": SCORE_LIST,
    "extra_labels": EXTRA_LABELS,
    "target_vectors": TARGET_VECTORS,
}

# Profile columns in table order, without the position columns.
PROFILE_VALUE_COLUMNS = [f.name for f in PROFILES.fields if f.name not in ("row_seq", "batch")]
REQUEST_VALUE_COLUMNS = [f.name for f in REQUESTS.fields if f.name not in ("row_seq", "batch")]
