"""Exact quantiles of any number of values, without gathering them in one task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _all(conditions: Iterable[Column]) -> Column:
    every = F.lit(True)
    for condition in conditions:
        every = every & condition
    return every


def quantiles(values: DataFrame, by: Sequence[str], probabilities: Sequence[float]) -> DataFrame:
    """(*by, quantiles): one array per key of the column `value`, whose nulls are left out.

    Equal values are counted first. Their range is cut into as many slices as the session
    has shuffle partitions. Counts of whole slices tell which of them hold a wanted place, and
    only the values of those are put in order. Between two order statistics the quantile is
    interpolated.
    """
    values = values.where("value IS NOT NULL").select(*by, "value")
    counts = values.groupBy(*by, "value").agg(F.count("*").alias("n"))
    slices = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = values.agg(F.percentile_approx("value", [i / slices for i in range(1, slices)] or [0.5]).alias("cuts"))  # one row
    sliced = counts.crossJoin(F.broadcast(cuts)).select(*by, "value", "n", F.size(F.filter("cuts", lambda cut: cut < F.col("value"))).alias("slice"))

    places = [(F.col("total") - 1) * F.lit(float(p)) for p in probabilities]
    key = Window.partitionBy(*by)
    before = F.sum("n").over(key.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    totals = sliced.groupBy(*by, "slice").agg(F.sum("n").alias("n"))
    totals = totals.select(*by, "slice", "n", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(key).alias("total"))
    holds = [(F.col("before") <= F.ceil(at)) & (F.col("before") + F.col("n") > F.floor(at)) for at in places]
    wanted = totals.where(reduce(or_, holds)).drop("n")

    same = _all(F.col(f"s.{c}").eqNullSafe(F.col(f"w.{c}")) for c in (*by, "slice"))
    near = sliced.alias("s").join(wanted.alias("w"), same).select("s.*", "before", "total")
    running = F.sum("n").over(Window.partitionBy(*by, "slice").orderBy("value"))
    placed = near.select(*by, "value", (running + F.col("before")).alias("upto"), "total")

    found = []
    for at in places:
        low, high = (F.min(F.when(F.col("upto") > place, F.col("value"))) for place in (F.floor(at), F.ceil(at)))
        share = F.max(at - F.floor(at))
        found.append(F.when(share == 0, low).otherwise((1 - share) * low + share * high))
    return placed.groupBy(*by).agg(F.array(*found).alias("quantiles"))
