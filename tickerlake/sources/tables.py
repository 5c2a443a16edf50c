"""Readers for the three input tables, with their declared schemas.

Each reader casts the declared columns to their declared types and lets any
extra column of the source pass through unchanged, so a source that grows a
column does not break the job.  Symbols are always read as strings: a symbol
such as ``0012345.HX`` keeps its leading zeros.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BARS_RAW_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

FETCH_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("indicators", T.ArrayType(T.StringType())),
    T.StructField("write_disposition", T.StringType()),
    T.StructField("chunk_size", T.IntegerType()),
])

TICKERS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("first_trade", T.DateType()),
    T.StructField("delisted", T.DateType()),
])

SCHEMAS = {
    "bars_raw": BARS_RAW_SCHEMA,
    "fetch_runs": FETCH_RUNS_SCHEMA,
    "tickers": TICKERS_SCHEMA,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the declared columns to their declared types, keep extras after them.

    A declared column the source lacks is an error: the caller asked for a
    table this source does not hold.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"source lacks declared columns {missing}")
    declared = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    names = {f.name for f in schema.fields}
    extras = [F.col(f"`{c}`") for c in df.columns if c not in names]
    return df.select(*declared, *extras)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the declared tables from ``path`` (a file or a folder)."""
    return conform(spark.read.format(fmt).load(path), SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def bars_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "bars_raw"), "bars_raw")


def fetch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "fetch_runs"), "fetch_runs")


def tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "tickers"), "tickers")
