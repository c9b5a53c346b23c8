"""How far the smoothing forecast can be trusted: every past month as if it were the last.

The recursion never looks ahead, so its states after month o are those of a series that ends
there. One pass over each series therefore gives the forecasts from all its months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions import risk_tier
from hazardlens.operators import smoothing

PARAMETERS = {"alpha": 0.5, "beta": 0.1, "phi": 1.0}
#: Smoothing parameters and starting states that a forecast's variance pays for.
FITTED = 4


def forecast_backtest(series: DataFrame, key: str, h: int = 3, first_origin: int = 12) -> DataFrame:
    """Errors of the 1 to `h` step forecasts from month `first_origin` on, per key and step.

    `naive_mae` is the error of expecting the last month's value again, `tier_hit_rate` the
    share of forecasts in the right risk tier, `coverage95` that of values inside the bounds.
    """
    arrays = smoothing.with_parameters(smoothing.series_arrays(series, key), **PARAMETERS)
    states = smoothing.states(smoothing.smooth(arrays), key)
    past = Window.partitionBy(key).orderBy("t")
    later = F.array(*(F.lead("y", i).over(past) for i in range(1, h + 1)))
    squares = F.sum(F.col("rel_error") * F.col("rel_error")).over(past.rowsBetween(Window.unboundedPreceding, 0))
    origins = states.select(
        key, "t", "y", "level", "trend", (squares / (F.col("t") - FITTED)).alias("sigma2"), later.alias("later"),
        *(F.lit(value).alias(name) for name, value in PARAMETERS.items()),
    ).where((F.col("t") >= first_origin) & F.col("level").isNotNull())
    ahead = origins.withColumn("ahead", smoothing.horizon_recursion(h)).select(
        key, "y", "sigma2", F.posexplode(F.arrays_zip(F.col("ahead.ms").alias("m"), F.col("ahead.thetas").alias("theta"), F.col("later").alias("actual"))).alias("i", "s")
    )
    actual, m = F.col("s.actual"), F.col("s.m")
    error = m - actual
    reach = smoothing.Z95 * F.sqrt((1 + F.col("sigma2")) * F.col("s.theta") - m * m) + 1e-6
    measures = {
        "bias": F.avg(error), "mae": F.avg(F.abs(error)), "rmse": F.sqrt(F.avg(error * error)),
        "naive_mae": F.avg(F.abs(F.col("y") - actual)),
        "tier_hit_rate": F.avg((risk_tier(F.bround(m, 0)) == risk_tier(actual)).cast("int")),
        "coverage95": F.avg((F.abs(error) <= reach).cast("int")),
    }
    found = ahead.where(actual.isNotNull()).groupBy(key, (F.col("i") + 1).cast("int").alias("step"))
    return found.agg(F.count("*").alias("forecasts"), *(F.round(value, 6).alias(name) for name, value in measures.items()))
