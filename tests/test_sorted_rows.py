"""Series are sorted with narrow rows: a task's memory is the width of its rows times their number."""

import re

from pyspark.sql import functions as F

from tickerlake.operators.indicators import add_indicators
from tickerlake.operators.periods import add_indicators_by_period
from tickerlake.plans.runs import run_indicator_table

from .test_golden import SCHEMA, golden_rows


def sorted_columns(df, capsys) -> list[set[str]]:
    """The columns that each sort of the plan takes in."""
    capsys.readouterr()
    df.explain("formatted")
    inputs = re.findall(r"^\(\d+\) Sort.*\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out, re.M)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_sorts_carry_no_lists_of_prices(spark, capsys):
    bars = spark.createDataFrame(golden_rows(), SCHEMA)
    by_period = add_indicators_by_period(bars, ["symbol"], ["rsi_6", "cci_40", "wr_28", "ema_5", "ema_200"])
    sorts = sorted_columns(by_period, capsys)
    assert 0 < len(sorts) <= 2 and not any("_all_40" in columns for columns in sorts)
    assert not any("_tps" in columns for columns in sorted_columns(add_indicators(bars, ["symbol"]), capsys))


def test_sorts_carry_no_lists_of_requested_names(spark, capsys):
    bars = spark.createDataFrame(golden_rows(), SCHEMA).withColumn("run_id", F.lit(1).cast("long"))
    runs = spark.createDataFrame([(1, ["rsi_14", "nope", None])], "run_id long, indicators array<string>")
    table = run_indicator_table(bars, runs)
    of_series = [columns for columns in sorted_columns(table, capsys) if "close" in columns and "_t" in columns]
    assert of_series and not any("indicators" in columns for columns in of_series)
    last = table.orderBy(F.desc("date")).first()
    assert last.rsi_14 is not None and last.macd is None and last.cci_20 is None
