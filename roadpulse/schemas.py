"""Explicit schemas for every input and output relation."""

from __future__ import annotations

from pyspark.sql import types as T

# A reading as it travels on the topic (decoded with this fixed schema).
READING_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("vehicles", T.IntegerType()),
        T.StructField("congestion_level", T.StringType()),
        T.StructField("current_speed", T.DoubleType()),
        T.StructField("freeflow_speed", T.DoubleType()),
        T.StructField("ratio", T.DoubleType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# Landed provider responses: one per site per sweep.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("sweep_ts", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Reading messages as they sit on the topic.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampNTZType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

SITE_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("point", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

LOG_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_ts", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("committed", T.BooleanType()),
    ]
)

LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# A reading loaded back from the CSV log: numbers are lenient doubles.
LOG_READING_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("vehicles", T.DoubleType()),
        T.StructField("congestion_level", T.StringType()),
        T.StructField("current_speed", T.DoubleType()),
        T.StructField("freeflow_speed", T.DoubleType()),
        T.StructField("ratio", T.DoubleType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "flow_responses": RESPONSE_SCHEMA,
    "traffic_messages": MESSAGE_SCHEMA,
    "sites": SITE_SCHEMA,
    "log_files": LOG_FILE_SCHEMA,
    "log_lines": LOG_LINE_SCHEMA,
}
