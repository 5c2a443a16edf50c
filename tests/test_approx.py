"""Sketch-based queries stay within their stated error against exact answers."""

import os

import numpy as np

from tickerlake.plans import jobs


def test_return_quantiles_rank_error(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = jobs.approx_return_quantiles(spark, d).toPandas().set_index("symbol")
    returns = jobs.daily_return(spark, d).toPandas().dropna(subset=["daily_return"])
    for symbol, grp in returns.groupby("symbol"):
        values = np.sort(grp["daily_return"].to_numpy())
        n = len(values)
        row = got.loc[symbol]
        assert row["n"] == n
        estimates = [row[c] for c in ["p01", "p05", "p50", "p95", "p99"]]
        assert estimates == sorted(estimates)
        for q, est in zip([0.01, 0.05, 0.5, 0.95, 0.99], estimates):
            lo, hi = np.searchsorted(values, est, "left"), np.searchsorted(values, est, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (symbol, q)


def test_active_symbols_close_to_exact(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = jobs.approx_active_symbols(spark, d).toPandas()
    bars = jobs.current(spark, d).select("symbol", "date").toPandas()
    listing = jobs.tables.tickers(spark, d).select("symbol", "exchange").toPandas()
    exact = bars.merge(listing, on="symbol", how="left").groupby(["exchange", "date"], dropna=False)["symbol"] \
        .nunique().rename("exact").reset_index()
    both = got.merge(exact, on=["exchange", "date"], how="outer")
    assert both["exact"].notna().all() and both["approx_symbols"].notna().all()
    small = both[both.exact < 100]
    assert (small.approx_symbols == small.exact).all()
    big = both[both.exact >= 100]
    if len(big):
        assert ((big.approx_symbols - big.exact).abs() <= 0.05 * big.exact).mean() >= 0.95
