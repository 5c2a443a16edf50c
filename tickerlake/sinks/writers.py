"""Writers for per-symbol result tables, and the warehouse type mapping.

Every table is written partitioned by ``symbol``, so a rerun of one symbol
touches only that symbol's folder.  The three write dispositions a download
run may ask for map onto Spark's file writers:

* truncate  - ``overwrite`` with dynamic partition overwrite: the written
  symbols are replaced, the others keep their files; an empty input changes
  nothing;
* append    - ``append``: nothing is removed or deduplicated;
* if-empty  - append only the symbols the target does not hold yet, and
  report the others as rejected.

A bounded number of rows per file (a load-job chunk size) is
``maxRecordsPerFile``; Spark splits files inside each task, with no extra job.
Symbols are always read back as strings (``0012345.HX`` keeps its zeros).
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.columns import utc_midnight
from tickerlake.session import shared_dir

log = logging.getLogger(__name__)

# Spark lists a table's folders in one task each, up to 10,000 tasks, unless it is told otherwise.
LISTING_TASKS = 64


@contextmanager
def _session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Hold SQL settings of the session while a table is opened or written, then put the previous ones back."""
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def _few_listing_tasks() -> dict[str, str]:
    """A table has a folder for each symbol: a task lists many of them, as starting one costs more than a listing."""
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(LISTING_TASKS)}


def warehouse_type(dtype: T.DataType) -> T.DataType:
    """The sink type of a Spark type: double, bigint, boolean, timestamp or string."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return T.DoubleType()
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return T.LongType()
    if isinstance(dtype, T.BooleanType):
        return T.BooleanType()
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return T.TimestampType()
    return T.StringType()


def to_warehouse_types(df: DataFrame) -> DataFrame:
    """Cast every column to its sink type, keeping names, order and rows.

    Dates become the timestamp of that day's midnight UTC; arrays, maps and
    structs become compact JSON text; other types become their string form.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        target = warehouse_type(f.dataType)
        if isinstance(f.dataType, T.DateType):
            expr = utc_midnight(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            # A wall-clock time without zone is published as that time in UTC.
            wall = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
            expr = F.to_timestamp(F.concat(wall, F.lit("+00:00")), "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            expr = F.to_json(c)
        else:
            expr = c.cast(target)
        cols.append(expr.alias(f.name))
    return df.select(*cols)


def _writer(df: DataFrame, fmt: str, partition_by: list[str], max_records: int | None, options: dict | None):
    w = df.write.format(fmt).partitionBy(*partition_by)
    if max_records:
        w = w.option("maxRecordsPerFile", int(max_records))
    for k, v in (options or {}).items():
        w = w.option(k, v)
    return w


def _gathered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Bring each symbol's rows together, so that few tasks write files for it; very many rows still spread over tasks."""
    return df.hint("rebalance", *partition_by)


def write_truncate(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                   max_records: int | None = None, options: dict | None = None, gather: bool = True) -> None:
    """Replace the written symbols' rows; symbols not in ``df`` keep theirs.

    Without ``gather`` every task writes the rows that it has, which suits
    tables whose symbols already lie together.
    """
    partition_by = partition_by or ["symbol"]
    w = _writer(_gathered(df, partition_by) if gather else df, fmt, partition_by, max_records, options)
    w.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)


def write_append(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                 max_records: int | None = None, options: dict | None = None) -> None:
    """Add rows; nothing is removed or deduplicated."""
    partition_by = partition_by or ["symbol"]
    # Spark lists the table that it appends to.
    with _session_settings(df.sparkSession, _few_listing_tasks()):
        _writer(_gathered(df, partition_by), fmt, partition_by, max_records, options).mode("append").save(path)


def write_sized(df: DataFrame, sizes: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Like :func:`write_truncate`, with at most ``file_rows`` rows in each of a symbol's files.

    ``sizes`` holds one (symbol, file_rows) row per symbol and few different
    sizes; the symbols of each size are written together.
    """
    sized = df.join(sizes, "symbol").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for row in sizes.select("file_rows").distinct().collect():
            write_truncate(sized.where(F.col("file_rows") == row["file_rows"]).drop("file_rows"), path, fmt=fmt,
                           max_records=row["file_rows"], options=options, gather=False)
    finally:
        sized.unpersist()


def replace_by_copy(df: DataFrame, path: str) -> None:
    """Replace the written symbols' rows in a table that ``df`` itself may read, without a moment at which they can be lost.

    Spark removes a symbol's old files before it puts the new ones in place.
    The new rows are therefore first written whole beside the table, from
    where :func:`finish_replacement` repeats a replacement that was stopped.
    A column ``file_rows`` is not part of the table: it bounds the rows in each
    of a symbol's files.
    """
    spark = df.sparkSession
    copy = f"{_copies(path)}/{uuid.uuid4().hex}"
    df.write.parquet(f"{copy}/rows")
    _mark(spark, f"{copy}/complete")
    _put_in_place(spark.read.schema(df.schema).parquet(f"{copy}/rows"), path)
    fs, made = _file_system(spark, copy)
    fs.delete(made, True)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Repeat what :func:`replace_by_copy` had copied but not put in place when it was stopped."""
    if not path_exists(spark, _copies(path)):
        return
    fs, copies = _file_system(spark, _copies(path))
    for status in fs.listStatus(copies):
        copy = status.getPath().toString()
        if path_exists(spark, f"{copy}/complete") and not path_exists(spark, f"{copy}/in-place"):
            _put_in_place(spark.read.parquet(f"{copy}/rows"), path)
            _mark(spark, f"{copy}/in-place")


def _put_in_place(rows: DataFrame, path: str) -> None:
    if "file_rows" in rows.columns:
        write_sized(rows.drop("file_rows"), rows.select("symbol", "file_rows").distinct(), path)
    else:
        # One task per symbol: each is rewritten as one file.
        write_truncate(rows.repartition("symbol"), path, gather=False)


def _copies(path: str) -> str:
    return path.rstrip("/") + ".replacements"


def _mark(spark: SparkSession, path: str) -> None:
    fs, hpath = _file_system(spark, path)
    fs.create(hpath).close()


def _file_system(spark: SparkSession, path: str) -> tuple:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None,
                     fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a symbol-partitioned table back with ``symbol`` as a string.

    Partition values are not type-inferred, so ``0700`` stays ``"0700"``.
    """
    reader = spark.read.format(fmt).option("basePath", path)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    settings = _few_listing_tasks()
    if schema is None:
        settings["spark.sql.sources.partitionColumnTypeInference.enabled"] = "false"
    else:
        reader = reader.schema(schema)
    with _session_settings(spark, settings):
        df = reader.load(path)
        df.schema  # resolve the file listing while the settings hold
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def stored_symbols(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Distinct symbols that hold at least one row in a stored table."""
    if not has_data(spark, path):
        return spark.createDataFrame([], "symbol string")
    return read_partitioned(spark, path, fmt=fmt).select("symbol").distinct()


def write_if_empty(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet",
                   max_records: int | None = None) -> DataFrame:
    """Append the symbols the target does not hold yet; return the rejected ones.

    The decision is per symbol: a symbol with rows in the target keeps exactly
    those rows.  An empty target accepts everything; an empty input changes
    nothing and rejects nothing.
    """
    shared_dir(spark)
    held = stored_symbols(spark, path, fmt)
    incoming = df.select("symbol").distinct()
    # Decide before writing: a lazy plan re-run after the append would see the new rows.
    rejected = incoming.join(held, "symbol", "left_semi").checkpoint(eager=True)
    accepted = df.join(rejected, "symbol", "left_anti")
    write_append(accepted, path, fmt, max_records=max_records)
    for row in rejected.toLocalIterator():
        log.warning("write-if-empty rejected symbol %r: target already holds rows", row["symbol"])
    return rejected


def file_row_counts(spark: SparkSession, path: str, schema: T.StructType | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Rows per written file and symbol, read back from the files themselves."""
    df = read_partitioned(spark, path, schema=schema, fmt=fmt)
    return df.groupBy("symbol", F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("rows"))


def partition_path(spark: SparkSession, table_path: str, column: str, value: str) -> str:
    """Folder of one partition value, escaped the way Spark's writers name it."""
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return f"{table_path}/{utils.escapePathName(column)}={utils.escapePathName(value)}"


def file_states(spark: SparkSession, path: str) -> DataFrame:
    """(path, length, modified) of every data file under ``path``, looked up in tasks whenever the result is computed."""
    with _session_settings(spark, _few_listing_tasks()):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "length", F.unix_millis("modificationTime").alias("modified"))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of every data file under ``path``, for tables of few files."""
    return sorted(tuple(row) for row in file_states(spark, path).collect())


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a data file outside hidden folders, where interrupted writes leave theirs."""
    if not path_exists(spark, path):
        return False
    fs, hpath = _file_system(spark, path)
    root = fs.getFileStatus(hpath).getPath().toString()
    found = fs.listFiles(hpath, True)
    while found.hasNext():
        below = found.next().getPath().toString()[len(root):].strip("/")
        if not any(part.startswith(("_", ".")) for part in below.split("/")):
            return True
    return False
