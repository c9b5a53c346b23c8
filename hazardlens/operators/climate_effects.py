"""Which climate brings which hazard: a Poisson regression per hazard category."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions import month_number, month_start, trimmed
from hazardlens.operators.incidents import latest_reports
from hazardlens.operators.readings import MEASURES
from hazardlens.operators.region_climate import KEY

TERMS = ("intercept", *MEASURES)
EFFECTS = "category string, term string, coefficient double, percent_change double, events long, n long"


def category_incidents(events: DataFrame) -> DataFrame:
    """Incidents per region, month and category, each as its latest report says."""
    current = latest_reports(events).select(
        "region_code", month_start("event_year", month_number("month_raw")).alias("period"), F.upper(trimmed("hazard_type")).alias("category")
    )
    return current.where("region_code IS NOT NULL AND period IS NOT NULL AND category != ''").groupBy(*KEY, "category").agg(F.count("*").alias("events"))


def hazard_climate_effects(measures: DataFrame, incidents: DataFrame, lam: float = 0.001, tolerance: float = 1e-10) -> DataFrame:
    """Per category, the effect of each measure on its expected events per region and month.

    `measures` has one row per region and month, and is read once per step, so it should be a
    written table; `incidents` come from `category_incidents`. Months with a missing measure do
    not count. The fit is by Newton's method for all categories at once: a step is one Spark
    aggregation, and only sums over the table (21 per category) reach the driver. `lam`
    penalises effects per standard deviation; a measure that never changes has none.
    """
    spark = measures.sparkSession
    rows = measures.dropna(subset=list(MEASURES))
    shape = rows.agg(F.count("*").alias("n"), *(f(m).alias(f"{m}_{f.__name__}") for m in MEASURES for f in (F.avg, F.stddev_pop, F.min, F.max))).first()
    n = shape["n"]
    varies = [n > 0 and shape[f"{m}_min"] < shape[f"{m}_max"] for m in MEASURES]
    mean = np.array([shape[f"{m}_avg"] or 0.0 for m in MEASURES])
    spread = np.array([shape[f"{m}_stddev_pop"] if v else 1.0 for m, v in zip(MEASURES, varies, strict=True)])
    scaled = [(F.col(m) - F.lit(float(a))) / F.lit(float(s)) if v else F.lit(0.0) for m, a, s, v in zip(MEASURES, mean, spread, varies, strict=True)]
    x = rows.select(*KEY, F.lit(1.0).alias("x0"), *(c.alias(f"x{i}") for i, c in enumerate(scaled, 1)))
    names = [f"x{i}" for i in range(len(TERMS))]

    observed = x.join(incidents, KEY).groupBy("category").agg(*(F.sum(F.col("events") * F.col(c)).alias(c) for c in names)).collect()
    if not observed:
        return spark.createDataFrame([], EFFECTS)
    categories = [row["category"] for row in observed]
    seen = np.array([[row[c] for c in names] for row in observed])

    def expected(b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums of m * x and m * x * x' over the table, for every category's coefficients."""
        models = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(b)], ["model", *(f"b{i}" for i in range(len(TERMS)))])
        m = F.exp(sum((F.col(f"b{i}") * F.col(c) for i, c in enumerate(names[1:], 1)), F.col("b0")))
        upper = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
        sums = x.join(F.broadcast(models)).withColumn("m", m).groupBy("model").agg(*(F.sum(F.col("m") * F.col(names[i]) * F.col(names[j])) for i, j in upper))
        squares = np.zeros((len(b), len(names), len(names)))
        for model, *values in sums.collect():
            for (i, j), value in zip(upper, values, strict=True):
                squares[model, i, j] = squares[model, j, i] = value
        return squares[:, 0], squares

    penalty = np.array([0.0] + [lam] * len(MEASURES))

    def loss(b: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return (sums[:, 0] - (seen * b).sum(axis=1)) / n + (penalty * b**2).sum(axis=1) / 2

    b = np.zeros_like(seen)
    b[:, 0] = np.log(seen[:, 0] / n)
    sums, squares = expected(b)
    while True:
        slope = (sums - seen) / n + penalty * b
        step = np.linalg.solve(squares / n + np.diag(penalty + 1e-300), slope[..., None])[..., 0]
        gain = (slope * step).sum(axis=1)  # what the step still promises, relative to the mean count
        open_ = gain > tolerance**2 * seen[:, 0] / n
        if not open_.any():
            break
        step[~open_] = 0
        before = loss(b, sums)
        while True:  # the loss is convex, so a short enough step always lowers it
            sums, squares = expected(b - step)
            worse = open_ & ~(loss(b - step, sums) <= before + 1e-12 * np.abs(before))
            if not worse.any():
                break
            step[worse] /= 2
        b = b - step

    slopes = b[:, 1:] / spread
    intercepts = b[:, 0] - slopes @ mean
    found = []
    for i, category in enumerate(categories):
        events = int(round(seen[i, 0]))
        found.append((category, "intercept", float(intercepts[i]), None, events, n))
        found += [(category, m, float(slopes[i, j]), float(100 * np.expm1(b[i, j + 1])), events, n) for j, m in enumerate(MEASURES)]
    return spark.createDataFrame(found, EFFECTS)
