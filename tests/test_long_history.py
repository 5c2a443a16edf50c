"""Cases in which little history, or an interrupted write, used to be enough to go wrong."""

import os

import pytest
from pyspark.sql import functions as F

from tickerlake.functions.ewm import smma, with_ewm
from tickerlake.operators.analytics import split_adjusted_close
from tickerlake.sinks import writers


def test_means_remember_moves_before_a_long_flat_stretch(spark):
    """After thousands of unchanged prices the ratio of two means still comes from the old moves."""
    n, beta = 4_100, 13 / 14
    gains = [2.0 if t in (3, 40) else 0.0 for t in range(n)]
    losses = [1.0 if t in (10, 25) else 0.0 for t in range(n)]
    df = spark.createDataFrame([("A", t, g, x) for t, (g, x) in enumerate(zip(gains, losses))],
                               "symbol string, t long, gain double, loss double")
    out = with_ewm(df, [smma("gain", "g", 14), smma("loss", "l", 14)], ["symbol"], ["t"], "t")
    last = out.where(F.col("t") == n - 1).first()
    g = l = 0.0
    for a, b in zip(gains, losses):
        g, l = beta * g + a, beta * l + b
    assert last.g > 0 and last.g / last.l == pytest.approx(g / l, rel=1e-9)


def test_an_interrupted_first_write_counts_as_no_data(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bars")
    os.makedirs(os.path.join(path, ".spark-staging-1", "symbol=A"))
    open(os.path.join(path, ".spark-staging-1", "symbol=A", "part-0.parquet"), "w").close()
    assert not writers.has_data(spark, path)
    df = spark.createDataFrame([("A", 1.0)], "symbol string, close double")
    assert writers.write_if_empty(spark, df, path).count() == 0
    assert writers.has_data(spark, path)
    assert writers.read_partitioned(spark, path).count() == 1


def test_splits_after_a_day_adjust_its_close(spark):
    df = spark.createDataFrame([("A", 1, 80.0, 0.0), ("A", 2, 40.0, 2.0), ("A", 3, 10.0, 4.0), ("A", 4, 11.0, 0.0)],
                               "symbol string, date int, close double, stock_splits double")
    got = {r.date: r.adj_close for r in split_adjusted_close(df).collect()}
    assert got == pytest.approx({1: 10.0, 2: 10.0, 3: 10.0, 4: 11.0})
