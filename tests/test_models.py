"""Clustering, graph components and the direction model, checked by their laws."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickerlake.operators import correlation
from tickerlake.operators.correlation import connected_components
from tickerlake.operators.models import kmeans_fixed_point
from tickerlake.plans import jobs


def test_kmeans_result_is_a_fixed_point(spark):
    rng = np.random.default_rng(5)
    pts = [(f"S{i}", float(x), float(y)) for i, (x, y) in enumerate(rng.normal(size=(60, 2)) * [1, 3])]
    out = kmeans_fixed_point(spark.createDataFrame(pts, "symbol string, x double, y double"), ["x", "y"], 5)
    rows = out.collect()
    clusters = sorted({r.cluster for r in rows})
    assert clusters == list(range(5))
    centers = {c: np.mean([[r.x, r.y] for r in rows if r.cluster == c], axis=0) for c in clusters}
    for r in rows:
        d = [float(np.sum((np.array([r.x, r.y]) - centers[c]) ** 2)) for c in clusters]
        assert r.cluster == int(np.argmin(d))


def test_connected_components_against_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "c"), ("h", "i"), ("i", "j"), ("j", "h")]
    got = {r.v: r.label for r in connected_components(spark.createDataFrame(edges, "src string, dst string"))
           .collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    want = {v: find(v) for a, b in edges if a != b for v in (a, b)}
    assert got == want


def test_rolling_beta_against_brute_force(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = jobs.rolling_beta_to_index(spark, d).where(F.col("beta").isNotNull()).toPandas()
    feats = jobs.current_feature_rows(spark, d).select("symbol", "date", "daily_return").toPandas()
    idx = feats[feats.symbol == "^QIX"].dropna().set_index("date")["daily_return"]
    sym = got.symbol.iloc[0]
    s = feats[(feats.symbol == sym)].dropna().set_index("date")["daily_return"]
    both = s.to_frame("x").join(idx.rename("y"), how="inner").sort_index()
    cov = both.x.rolling(60).cov(both.y)
    beta = (cov / both.y.rolling(60).var()).dropna()
    mine = got[got.symbol == sym].set_index("date")["beta"].sort_index()
    assert len(mine) == len(beta)
    assert np.allclose(mine.values, beta.values, rtol=1e-6, atol=1e-9)


def test_direction_model_beats_base_rate(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    scored = jobs.next_day_direction_model(spark, d).toPandas()
    ind = jobs.current_indicator_rows(spark, d)
    nxt = F.lead("close").over(Window.partitionBy("symbol").orderBy("date"))
    lab = ind.withColumn("label", F.when(nxt.isNotNull(), (nxt > F.col("close")).cast("int")))
    share = lab.where(F.col("label").isNotNull() & (F.col("date") < "2026-01-01")).agg(F.avg("label")).first()[0]
    y, p = scored["label"], scored["prob_up"].clip(1e-15, 1 - 1e-15)
    loss = -(y * p.map(math.log) + (1 - y) * (1 - p).map(math.log)).mean()
    base = -(y * math.log(share) + (1 - y) * math.log(1 - share)).mean()
    assert scored["prob_up"].between(0, 1).all()
    assert loss <= base + 0.01


@pytest.mark.parametrize("name", ["next_day_return_forecast", "volatility_forecast"])
def test_forecasts_one_row_per_symbol(spark, data_root, name):
    d = os.path.join(data_root, "sf0.001")
    out = getattr(jobs, name)(spark, d).toPandas()
    assert out.symbol.is_unique and len(out) > 0
    if name == "volatility_forecast":
        assert (out.forecast_vol > 0).all()


def test_correlation_blocks_do_not_change_pairs(spark, data_root):
    from tickerlake.operators.correlation import return_correlation_pairs
    from tickerlake.sources import tables

    d = os.path.join(data_root, "sf0.01")
    returns = jobs.daily_return(spark, d)
    listing = tables.tickers(spark, d)
    small = return_correlation_pairs(returns, listing, min_dates=50, block_size=3).toPandas()
    whole = return_correlation_pairs(returns, listing, min_dates=50, block_size=1000).toPandas()
    key = ["exchange", "symbol_a", "symbol_b"]
    small, whole = small.sort_values(key).reset_index(drop=True), whole.sort_values(key).reset_index(drop=True)
    assert len(small) == len(whole) > 0
    assert (small[key] == whole[key]).all().all() and (small.symbol_a < small.symbol_b).all()
    assert np.allclose(small["corr"], whole["corr"], equal_nan=True)


def test_correlation_ships_a_series_as_one_row_per_block(spark, data_root):
    from tickerlake.sources import tables

    d = os.path.join(data_root, "sf0.01")
    returns, listing = jobs.daily_return(spark, d), tables.tickers(spark, d)
    shipped = correlation.series_by_block_pair(returns, listing, block_size=3).toPandas()
    blocks = np.ceil(listing.toPandas().groupby("exchange").symbol.count() / 3)
    assert (shipped.groupby("symbol").size() == shipped.groupby("symbol").exchange.first().map(blocks)).all()
    listed = returns.where("daily_return is not null").join(listing, "symbol").count()
    assert shipped.drop_duplicates("symbol").days.map(len).sum() == listed > 0


def test_correlation_ships_days_as_steps_and_takes_blocks_by_tiles(spark, monkeypatch):
    from pyspark.sql import functions as F

    # Returns made up for the test: seven symbols over sixty days, one of them without every third day.
    days = spark.range(60).select(F.expr("date_add(date'2024-01-01', cast(id as int))").alias("date"), "id")
    returns = days.crossJoin(spark.range(7).select(F.col("id").alias("s"))).where("s > 0 or id % 3 > 0").select(
        F.concat(F.lit("S"), "s").alias("symbol"), "date", F.sin(F.col("id") * (F.col("s") + 1)).alias("daily_return"))
    listing = returns.select("symbol", F.lit("X").alias("exchange")).distinct()
    shipped = correlation.series_by_block_pair(returns, listing, block_size=10).toPandas().set_index("symbol")
    assert len(shipped) == 7 and set(shipped.days["S1"][1:]) == {1} and set(shipped.days["S0"][1:]) == {1, 2}
    monkeypatch.setattr(correlation, "TILE", 2)
    pairs = correlation.return_correlation_pairs(returns, listing, min_dates=30).toPandas().set_index(["symbol_a", "symbol_b"])
    expected = returns.toPandas().pivot(index="date", columns="symbol", values="daily_return").corr()
    assert len(pairs) == 21 and pairs.index.is_unique
    assert all(abs(row["corr"] - expected.loc[a, b]) < 1e-9 for (a, b), row in pairs.iterrows())


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    searches = []
    smallest = correlation._smallest_neighbour
    monkeypatch.setattr(correlation, "_smallest_neighbour", lambda edges: searches.append(1) or smallest(edges))
    chain = spark.range(999).selectExpr("id as src", "id + 1 as dst")
    assert {tuple(r) for r in connected_components(chain).collect()} == {(i, 0) for i in range(1000)}
    # Each round looks for the smallest neighbours twice.
    assert len(searches) <= 2 * 20
