"""Declared schemas of the records, tables and collections."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven start-up log fields, in the order the DAU table stores them.
LOG_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs", "logDate", "logHour", "ts"]
TEXT_FIELDS = LOG_FIELDS[:-1]

START_LOG = T.StructType(
    [T.StructField(name, T.StringType()) for name in TEXT_FIELDS]
    + [T.StructField("ts", T.LongType())])

# The DAU table exports the same fields under upper-case names.
DAU_COLUMNS = [name.upper() for name in LOG_FIELDS]
DAU = T.StructType(
    [T.StructField(name, T.StringType()) for name in DAU_COLUMNS[:-1]]
    + [T.StructField("TS", T.LongType())])

# One record of the start-up topic, as a Kafka source or a landed copy holds it.
TOPIC_RECORD = T.StructType([
    T.StructField("rec_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("offset_no", T.LongType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("rec_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# One order; times are wall-clock times as stored.
ORDER = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
    T.StructField("o_orderstatus", T.StringType()),
    T.StructField("o_totalprice", T.DoubleType()),
    T.StructField("o_orderdate", T.TimestampNTZType()),
    T.StructField("o_orderpriority", T.StringType()),
])

# Stored seen set: one Redis-style set per day, keyed DAU:<yyyy-MM-dd>.
SEEN_STORED = T.StructType([
    T.StructField("set_key", T.StringType()),
    T.StructField("member", T.StringType()),
])
SEEN_PREFIX = "DAU:"

STUDENT = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("favo", T.StringType()),
    T.StructField("class_id", T.StringType()),
    T.StructField("age", T.LongType()),
])

# Body fields the movie collection accepts, with the types a body must use.
MOVIE_BODY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("movie_name", T.StringType()),
    T.StructField("year", T.LongType()),
])

MOVIE_ACTION = T.StructType([
    T.StructField("action_seq", T.LongType()),
    T.StructField("_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("issued", T.TimestampType()),
])

SEARCH_REQUEST = T.StructType([
    T.StructField("req_id", T.LongType()),
    T.StructField("match_text", T.StringType()),
    T.StructField("sex_term", T.StringType()),
    T.StructField("page_from", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("facet_size", T.IntegerType()),
])

BUCKET = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("doc_count", T.LongType()),
    T.StructField("max_age", T.DoubleType()),
])
