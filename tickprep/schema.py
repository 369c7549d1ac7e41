"""Declared schemas of the input tables and the column lists of the outputs."""

from __future__ import annotations

from pyspark.sql import types as T

TICKS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("last", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("time_msc", T.LongType()),
    T.StructField("flags", T.IntegerType()),
    T.StructField("volume_real", T.DoubleType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

SYMBOLS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("digits", T.IntegerType()),
    T.StructField("point", T.DoubleType()),
    T.StructField("contract_size", T.DoubleType()),
])

PAIRS = T.StructType([
    T.StructField("pair_id", T.LongType()),
    T.StructField("leg0", T.StringType()),
    T.StructField("leg1", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

FETCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

STORED_DAYS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

TABLES = {
    "ticks": TICKS,
    "symbols": SYMBOLS,
    "pairs": PAIRS,
    "fetch_requests": FETCH_REQUESTS,
    "stored_days": STORED_DAYS,
}

# A stored tick: the feed row with ``time`` as a timestamp, plus its partition columns.
STORE_COLUMNS = ["symbol", "day", "time", "bid", "ask", "last", "volume", "time_msc",
                 "flags", "volume_real", "seq", "ingested_at"]

STORE_DATA = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("last", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("time_msc", T.LongType()),
    T.StructField("flags", T.IntegerType()),
    T.StructField("volume_real", T.DoubleType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# Partition columns of the tick store, declared so that ``0700`` stays text.
STORE = T.StructType(STORE_DATA.fields + [
    T.StructField("symbol", T.StringType()),
    T.StructField("day", T.DateType()),
])

TICK_COLUMNS = ["symbol", "datetime_utc", "bid", "ask", "seq"]
CLEAN_COLUMNS = ["symbol", "datetime_utc", "bid", "ask", "spread", "seq"]
BAR_FIELDS = ["open", "high", "low", "close", "bid", "ask", "spread"]
BAR_COLUMNS = ["symbol", "datetime_utc"] + BAR_FIELDS
PAIR_BAR_COLUMNS = (["pair_id", "datetime_utc"]
                    + [f"leg0_{f}" for f in BAR_FIELDS]
                    + [f"leg1_{f}" for f in BAR_FIELDS])
