"""The back-test against forecasts made anew from every shortened series."""

import datetime as dt

import numpy as np
import pytest
from hazardlens.operators.quantiles import quantiles

MONTHS = [dt.date(2015 + i // 12, i % 12 + 1, 1) for i in range(40)]


def tier(value):
    return 2 if value >= 25 else 1 if value >= 15 else 0


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_quantiles_match_numpy(spark, partitions):
    rng = np.random.default_rng(5)
    groups = {None: rng.normal(size=501), "a": rng.integers(0, 4, 1000).astype(float), "b": np.array([2.5]), "c": np.array([1.0, 2.0, 4.0, 9.0])}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("a", None), ("empty", None)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r["k"]: r["quantiles"] for r in quantiles(spark.createDataFrame(rows, "k string, value double"), ["k"], [0, 0.25, 0.5, 0.9, 1]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert got[k] == pytest.approx(np.quantile(values, [0, 0.25, 0.5, 0.9, 1]).tolist())
