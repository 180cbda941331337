"""Declared schemas. Nothing is inferred: numbers in the payload stay text."""

from pyspark.sql import types as T

OFFERS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("offer_type", T.StringType()),
    T.StructField("difficulty", T.IntegerType()),
    T.StructField("reward", T.IntegerType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("channels", T.ArrayType(T.StringType())),
])

PROFILES_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("became_member_on", T.IntegerType()),
])

OFFER_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("person", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("value", T.MapType(T.StringType(), T.StringType())),
    T.StructField("logged_at", T.TimestampType()),
])

TRANSCRIPT_LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TABLE_SCHEMAS = {
    "offers": OFFERS_SCHEMA,
    "profiles": PROFILES_SCHEMA,
    "offer_events": OFFER_EVENTS_SCHEMA,
    "transcript_lines": TRANSCRIPT_LINES_SCHEMA,
}

# The key of each input; rows that share a key are delivered copies.
TABLE_KEYS = {
    "offers": ["id"],
    "profiles": ["id"],
    "offer_events": ["event_id"],
    "transcript_lines": ["file", "line_no"],
}
