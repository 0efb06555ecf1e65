"""Declared schemas of the product's tables.

Logs are read with these schemas and projected to them once, at the source, so
every operator sees the same names and types whatever the storage carried.
"""

from pyspark.sql import types as T

FEED_ACTIONS = T.StructType([
    T.StructField("time", T.TimestampType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
])

MESSAGE_ACTIONS = T.StructType([
    T.StructField("time", T.TimestampType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
])

#: Logs that arrive in deliveries also tell when each row came.
FEED_DELIVERIES, MESSAGE_DELIVERIES = (T.StructType([T.StructField("delivered_at", T.TimestampType(), False), *log.fields])
                                       for log in (FEED_ACTIONS, MESSAGE_ACTIONS))

TSV_EXTRACTS = T.StructType([
    T.StructField("extract_id", T.LongType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
])

CUBE_MEASURES = ["views", "likes", "messages_sent", "users_sent", "messages_received", "users_received"]

DAILY_CUBE = T.StructType(
    [T.StructField("event_date", T.DateType(), False)]
    + [T.StructField(m, T.LongType(), False) for m in CUBE_MEASURES]
    + [T.StructField("dimension", T.StringType(), False),
       T.StructField("dimension_value", T.StringType(), False)]
)

EXPERIMENTS = T.StructType([
    T.StructField("experiment_id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("start_date", T.DateType(), False),
    T.StructField("end_date", T.DateType(), False),
    T.StructField("arm_a", T.IntegerType(), False),
    T.StructField("arm_b", T.IntegerType(), False),
    T.StructField("control_arm", T.IntegerType()),
])

FEED_FIELDS = [f.name for f in FEED_ACTIONS.fields]
MESSAGE_FIELDS = [f.name for f in MESSAGE_ACTIONS.fields]
CUBE_COLUMNS = [f.name for f in DAILY_CUBE.fields]
