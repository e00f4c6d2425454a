"""Explicit schemas of every input and output table (no schema inference)."""

from pyspark.sql import types as T

# Behaviour file: five fields, epoch seconds.
BEHAVIOR_EVENTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

# Behaviour messages as delivered by a topic: offset, broker time, CSV value.
BEHAVIOR_MSGS = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Raw access-log lines with the collector's id and arrival time.
ACCESS_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Cleaned page views, partitioned by day when written.
PAGE_VIEWS = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("content_id", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("day", T.DateType()),
    ]
)

IP_RANGES = T.StructType(
    [
        T.StructField("ip_start", T.StringType()),
        T.StructField("ip_end", T.StringType()),
        T.StructField("code", T.IntegerType()),
    ]
)

REGION_CODES = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("abbr", T.StringType()),
        T.StructField("code", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "behavior_events": BEHAVIOR_EVENTS,
    "behavior_msgs": BEHAVIOR_MSGS,
    "access_lines": ACCESS_LINES,
    "page_views": PAGE_VIEWS,
    "ip_ranges": IP_RANGES,
    "region_codes": REGION_CODES,
}
