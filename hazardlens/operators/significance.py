"""Which differences and effects are more than chance: regression tests and analysis of variance.

All sums come from one Spark aggregation. Only the few rows of the result pass through
Python, for the tail probabilities that Spark lacks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.distributions import f_upper, t_two_sided
from hazardlens.operators.events import MONTH_NO_SQL, with_event_keys
from hazardlens.operators.readings import MEASURES, RESPONSE, current_readings, is_analysis_row

SIGNIFICANCE = "predictor string, intercept double, slope double, std_error double, t_value double, p_value double, r_squared double, n long"


def regression_significance(raw: DataFrame) -> DataFrame:
    """The least-squares line of the event count on each measure, and how sure its slope is.

    Only the latest submission of a station and month counts, and only with all values
    present. Without a unique line (fewer than three rows, or a constant column) all but
    `predictor` and `n` is null. A line without residuals has no t value and p 0.
    """
    rows = current_readings(raw)[0].where(is_analysis_row())
    y = F.col(RESPONSE).cast("double")

    def sums(x: str) -> list:
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return [F.lit(x).alias("predictor"), F.regr_sxx(y, x).alias("sxx"), F.regr_sxy(y, x).alias("sxy"), F.regr_syy(y, x).alias("syy"), F.avg(x).alias("x"), F.avg(y).alias("y"), F.count(x).alias("n"), varies.alias("varies")]

    stats = rows.agg(*(F.struct(*sums(m)).alias(m) for m in MEASURES)).select(F.inline(F.array(*MEASURES)))

    def test(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for r in frame.itertuples():
                if r.n < 3 or not r.varies:
                    out.append([r.predictor, *[None] * 6, r.n])
                    continue
                slope, r2 = r.sxy / r.sxx, min(r.sxy**2 / (r.sxx * r.syy), 1.0)
                error = float(np.sqrt(max(r.syy - slope * r.sxy, 0.0) / (r.n - 2) / r.sxx))
                t = slope / error if error else None
                p = t_two_sided(t, r.n - 2) if error else 0.0
                out.append([r.predictor, r.y - slope * r.x, slope, error, t, round(p, 6), r2, r.n])
            yield pd.DataFrame(out, columns=[c.split()[0] for c in SIGNIFICANCE.split(", ")])

    return stats.mapInPandas(test, SIGNIFICANCE)


ANOVA = "source string, df long, sum_squares double, mean_square double, f_value double, p_value double"


def category_anova(events: DataFrame) -> DataFrame:
    """Do hazard categories differ in their mean number of events per active month?

    One observation per category, year and month with events. Letter case of categories
    does not matter. Fewer than two categories give no rows.
    """
    keyed = with_event_keys(events).withColumn("category", F.upper("category")).where("category != '' AND event_year IS NOT NULL AND month_no IS NOT NULL")
    months = keyed.groupBy("category", "event_year", "month_no").agg(F.count("*").alias("events"))
    groups = months.groupBy("category").agg(F.count("*").alias("n"), F.avg("events").alias("mean"), (F.var_pop("events") * F.count("*")).alias("within"))
    overall = months.agg(F.avg("events").alias("overall"))  # one row
    sums = groups.crossJoin(F.broadcast(overall)).agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum("within").alias("within"),
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("overall"), 2)).alias("between"),
    )

    def test(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for r in frame.itertuples():
                rest = r.n - r.k
                mean, residual = r.between / (r.k - 1), r.within / rest if rest else None
                f = mean / residual if residual else None
                out.append(["category", r.k - 1, r.between, mean, f, None if f is None else round(f_upper(f, r.k - 1, rest), 6)])
                out.append(["residual", rest, r.within, residual, None, None])
            yield pd.DataFrame(out, columns=[c.split()[0] for c in ANOVA.split(", ")])

    return sums.where("k >= 2").mapInPandas(test, ANOVA)


ANOVA_SUMS_SQL = f"""
WITH months AS (
  SELECT upper(trim(hazard_type)) AS category, count(*) AS events
  FROM (SELECT *, {MONTH_NO_SQL.format(c='month_raw')} AS month_no FROM disaster_events)
  WHERE trim(hazard_type) != '' AND event_year IS NOT NULL AND month_no IS NOT NULL
  GROUP BY upper(trim(hazard_type)), event_year, month_no),
groups AS (SELECT *, avg(events) OVER (PARTITION BY category) AS mean, avg(events) OVER () AS overall FROM months)
SELECT 'category' AS source, count(DISTINCT category) - 1 AS df, sum((mean - overall) ** 2) AS sum_squares FROM groups
UNION ALL SELECT 'residual', count(*) - count(DISTINCT category), sum((events - mean) ** 2) FROM groups"""
