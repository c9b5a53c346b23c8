"""Correlation of the event count with the climate measures.

Every statistic here comes from one aggregation pass of centred co-moments
(`regr_sxx`, `regr_syy`, `regr_sxy`, which Spark computes with a numerically stable
merge), optionally grouped by a key. Constant columns give a NULL r rather than a
division error. The strongest predictor is picked inside the same row with
`array_min` over (-|r|, position), so the choice needs no second shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.operators.readings import (
    ANALYSIS_COLUMNS,
    MEASURES,
    READINGS_CLEAN_SQL,
    RESPONSE,
    analysis_rows,
    clean_readings,
    is_analysis_row,
    with_region,
)

PREDICTORS = MEASURES


def _v(c: str, mask: Column | None = None) -> Column:
    v = F.col(c).cast("double")
    return F.when(mask, v) if mask is not None else v


def pearson(a: Column, b: Column) -> Column:
    """Pearson r over the rows where both are non-null; NULL for a constant column."""
    return F.try_divide(F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a)))


def correlation_matrix(raw: DataFrame) -> DataFrame:
    """Upper triangle (diagonal included) of r among the five analysis columns."""
    rows_ = analysis_rows(raw)
    cols = list(ANALYSIS_COLUMNS)
    aggs = [F.count(F.lit(1)).alias("n")]
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            name = f"r_{a}__{b}"
            if a == b:
                r = F.when(F.var_pop(_v(a)) > 0, F.lit(1.0))
            else:
                r = pearson(_v(a), _v(b))
            aggs.append(r.alias(name))
            pairs.append((a, b, name))
    one = rows_.agg(*aggs)
    triangle = F.array(
        *[
            F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), F.col(n).alias("r"))
            for a, b, n in pairs
        ]
    )
    return one.where(F.col("n") >= 2).select(F.inline(triangle), "n")


def correlation_pairwise(raw: DataFrame) -> DataFrame:
    """r of each pair over the rows where both values are present."""
    clean = clean_readings(raw)
    cols = list(ANALYSIS_COLUMNS)
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            key = f"{a}__{b}"
            aggs.append(F.regr_count(_v(b), _v(a)).alias(f"n_{key}"))
            aggs.append(pearson(_v(a), _v(b)).alias(f"r_{key}"))
            pairs.append((a, b, key))
    one = clean.agg(*aggs)
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("var_a"),
                        F.lit(b).alias("var_b"),
                        F.when(F.col(f"n_{k}") >= 2, F.col(f"r_{k}")).alias("r"),
                        F.col(f"n_{k}").alias("n"),
                    )
                    for a, b, k in pairs
                ]
            )
        )
    )


def complete_linkage(pdf: pd.DataFrame) -> pd.DataFrame:
    """Merge steps of complete-linkage clustering on 1 - r (one small matrix).

    Input: the upper-triangle rows of `correlation_matrix`. Ties between equal
    distances merge the pair whose sorted member lists come first.
    """
    out = pd.DataFrame({"step": [], "members": [], "height": []})
    if pdf.empty or pdf["r"].isna().any():
        return out.astype({"step": "int32", "height": "float64"})
    names = sorted(set(pdf["var_a"]) | set(pdf["var_b"]), key=list(ANALYSIS_COLUMNS).index)
    dist = {}
    for a, b, r in pdf[["var_a", "var_b", "r"]].itertuples(index=False):
        dist[(a, b)] = dist[(b, a)] = 1.0 - float(r)
    clusters = [(n,) for n in names]
    steps = []
    while len(clusters) > 1:
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                d = max(dist[(a, b)] for a in clusters[i] for b in clusters[j])
                key = (d, sorted(clusters[i] + clusters[j]))
                if best is None or key < best[0]:
                    best = (key, i, j)
        (d, members), i, j = best
        merged = clusters[i] + clusters[j]
        clusters = [c for k, c in enumerate(clusters) if k not in (i, j)] + [merged]
        steps.append((len(steps) + 1, sorted(members), d))
    return pd.DataFrame(
        {
            "step": pd.Series([s for s, _, _ in steps], dtype="int32"),
            "members": [m for _, m, _ in steps],
            "height": pd.Series([h for _, _, h in steps], dtype="float64"),
        }
    )


def correlation_cluster_order(raw: DataFrame) -> DataFrame:
    """Complete-linkage merge steps over the five variables (a 15-row input)."""
    matrix = correlation_matrix(raw)
    return matrix.groupBy(F.lit(0).alias("_all")).applyInPandas(
        complete_linkage, "step int, members array<string>, height double"
    )


def _fit_columns(mask: Column | None = None) -> list[Column]:
    """Per predictor: r, slope and intercept of the response on it, as one struct."""
    y = _v(RESPONSE, mask)
    out = []
    for pos, p in enumerate(PREDICTORS):
        x = _v(p, mask)
        slope = F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x))
        out.append(
            F.struct(
                pearson(x, y).alias("r"),
                slope.alias("slope"),
                (F.regr_avgy(y, x) - slope * F.regr_avgx(y, x)).alias("intercept"),
            ).alias(f"fit_{pos}")
        )
    return out


def _strongest(n_col: str = "n") -> Column:
    """The fit with the largest |r| (NULL never wins, earlier predictor on ties)."""
    candidates = F.array(
        *[
            F.struct(
                (-F.abs(F.col(f"fit_{pos}.r"))).alias("neg_abs_r"),
                F.lit(pos).alias("position"),
                F.lit(p).alias("predictor"),
                F.col(f"fit_{pos}.r").alias("r"),
                F.col(f"fit_{pos}.slope").alias("slope"),
                F.col(f"fit_{pos}.intercept").alias("intercept"),
            )
            for pos, p in enumerate(PREDICTORS)
        ]
    )
    usable = F.filter(candidates, lambda c: c["r"].isNotNull())
    return F.when(F.col(n_col) >= 2, F.array_min(usable))


def strongest_predictor(raw: DataFrame) -> DataFrame:
    """The measure most correlated with the event count, with its least-squares line."""
    fits = analysis_rows(raw).agg(F.count(F.lit(1)).alias("n"), *_fit_columns())
    best = fits.select(_strongest().alias("best"), "n")
    return best.where(F.col("best").isNotNull()).select(
        "best.predictor", "best.r", "best.slope", "best.intercept", "n"
    )


def _value_of(predictor: Column) -> Column:
    expr = None
    for p in PREDICTORS:
        expr = (F.when if expr is None else expr.when)(predictor == p, F.col(p))
    return expr


def trend_line(raw: DataFrame) -> DataFrame:
    """Fitted event count of every complete reading from the strongest line."""
    line = strongest_predictor(raw)
    rows_ = analysis_rows(raw)
    # One row at most, so the broadcast has a fixed size.
    joined = rows_.crossJoin(F.broadcast(line.select("predictor", "slope", "intercept")))
    x = _value_of(F.col("predictor"))
    # Current readings carry the cleaned month name instead of the raw spelling.
    month = "month_raw" if "month_raw" in rows_.columns else F.col("month_name").alias("month_raw")
    return joined.select(
        "station_id",
        "obs_year",
        month,
        "submitted_at",
        "predictor",
        x.alias("x"),
        F.col(RESPONSE).cast("double").alias("y"),
        (F.col("intercept") + F.col("slope") * x).alias("fitted"),
    )


def trend_lines_by_station(raw: DataFrame) -> DataFrame:
    """Each station's strongest predictor and line over its own complete readings."""
    clean = clean_readings(raw)
    mask = is_analysis_row()
    fits = clean.groupBy("station_id").agg(
        F.count_if(mask).alias("n"), *_fit_columns(mask)
    )
    best = fits.select("station_id", "n", _strongest().alias("best"))
    status = (
        F.when(F.col("n") < 2, F.lit("too_few_rows"))
        .when(F.col("best").isNull(), F.lit("no_variance"))
        .otherwise(F.lit("ok"))
    )
    return best.select(
        "station_id",
        F.col("best.predictor").alias("predictor"),
        F.col("best.r").alias("r"),
        F.col("best.slope").alias("slope"),
        F.col("best.intercept").alias("intercept"),
        "n",
        status.alias("status"),
    )


def correlation_by_region(raw: DataFrame, stations: DataFrame, by: Sequence[str] = ("region_code",)) -> DataFrame:
    """r of each measure with the event count within every region's readings."""
    joined = with_region(clean_readings(raw), stations)
    mask = is_analysis_row()
    y = _v(RESPONSE, mask)
    aggs = [F.count_if(mask).alias("n")]
    for pos, p in enumerate(PREDICTORS):
        aggs.append(pearson(_v(p, mask), y).alias(f"r_{pos}"))
    stats = joined.groupBy(*by).agg(*aggs)
    rows_ = F.array(
        *[
            F.struct(
                F.lit(p).alias("predictor"),
                F.when(F.col("n") >= 2, F.col(f"r_{pos}")).alias("r"),
            )
            for pos, p in enumerate(PREDICTORS)
        ]
    )
    return stats.select(*by, F.inline(rows_), "n")


# ---- The same results in DuckDB SQL, used by the tests ----

ANALYSIS_ROWS_SQL = f"""
SELECT *, event_count::DOUBLE AS y FROM ({READINGS_CLEAN_SQL})
WHERE event_count IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
  AND wind_speed IS NOT NULL AND rainfall IS NOT NULL"""


def _r_sql(a: str, b: str) -> str:
    a = "event_count::DOUBLE" if a == RESPONSE else a
    b = "event_count::DOUBLE" if b == RESPONSE else b
    return (
        f"regr_sxy({b}, {a}) / nullif(sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})), 0)"
    )


def _matrix_sql() -> str:
    cols = list(ANALYSIS_COLUMNS)
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            if a == b:
                r = f"CASE WHEN var_pop({a}::DOUBLE) > 0 THEN 1.0 END"
            else:
                r = _r_sql(a, b)
            parts.append(
                f"SELECT '{a}' AS var_a, '{b}' AS var_b, {r} AS r, count(*)::BIGINT AS n "
                f"FROM a HAVING count(*) >= 2"
            )
    return f"WITH a AS ({ANALYSIS_ROWS_SQL})\n" + "\nUNION ALL ".join(parts)


def _pairwise_sql() -> str:
    cols = list(ANALYSIS_COLUMNS)
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            bb = "event_count::DOUBLE" if b == RESPONSE else b
            aa = "event_count::DOUBLE" if a == RESPONSE else a
            parts.append(
                f"SELECT '{a}' AS var_a, '{b}' AS var_b, "
                f"CASE WHEN regr_count({bb}, {aa}) >= 2 THEN {_r_sql(a, b)} END AS r, "
                f"regr_count({bb}, {aa})::BIGINT AS n FROM c"
            )
    return f"WITH c AS ({READINGS_CLEAN_SQL})\n" + "\nUNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _matrix_sql()
CORRELATION_PAIRWISE_SQL = _pairwise_sql()

STRONGEST_PREDICTOR_SQL = f"""
WITH a AS ({ANALYSIS_ROWS_SQL}),
f AS (
  {" UNION ALL ".join(f"SELECT '{p}' AS predictor, {pos} AS pos, {_r_sql(p, RESPONSE)} AS r, regr_slope(y, {p}) AS slope, regr_intercept(y, {p}) AS intercept, count(*)::BIGINT AS n FROM a" for pos, p in enumerate(PREDICTORS))})
SELECT predictor, r, slope, intercept, n FROM f
WHERE r IS NOT NULL AND n >= 2 ORDER BY abs(r) DESC, pos LIMIT 1"""

TREND_LINE_SQL = f"""
WITH s AS ({STRONGEST_PREDICTOR_SQL})
SELECT a.station_id, a.obs_year, a.month_raw, a.submitted_at, s.predictor,
  CASE s.predictor {" ".join(f"WHEN '{p}' THEN a.{p}" for p in PREDICTORS)} END AS x, a.y,
  s.intercept + s.slope * (CASE s.predictor {" ".join(f"WHEN '{p}' THEN a.{p}" for p in PREDICTORS)} END) AS fitted
FROM ({ANALYSIS_ROWS_SQL}) a CROSS JOIN s"""

CORRELATION_BY_REGION_SQL = f"""
WITH j AS (
  SELECT s.region_code, c.*, (c.event_count IS NOT NULL AND c.temperature IS NOT NULL
    AND c.humidity IS NOT NULL AND c.wind_speed IS NOT NULL AND c.rainfall IS NOT NULL) AS ok
  FROM ({READINGS_CLEAN_SQL}) c JOIN weather_stations s USING (station_id))
{" UNION ALL ".join(f'''SELECT region_code, '{p}' AS predictor,
  CASE WHEN count(*) FILTER (WHERE ok) >= 2 THEN
    regr_sxy(CASE WHEN ok THEN event_count::DOUBLE END, CASE WHEN ok THEN {p} END)
    / nullif(sqrt(regr_sxx(CASE WHEN ok THEN event_count::DOUBLE END, CASE WHEN ok THEN {p} END)
      * regr_syy(CASE WHEN ok THEN event_count::DOUBLE END, CASE WHEN ok THEN {p} END)), 0) END AS r,
  count(*) FILTER (WHERE ok)::BIGINT AS n FROM j GROUP BY region_code''' for p in PREDICTORS)}"""

TREND_LINES_BY_STATION_SQL = f"""
WITH c AS (
  SELECT *, (event_count IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
    AND wind_speed IS NOT NULL AND rainfall IS NOT NULL) AS ok
  FROM ({READINGS_CLEAN_SQL})),
fits AS (
  {" UNION ALL ".join(f"""SELECT station_id, {pos} AS pos, '{p}' AS predictor,
    count(*) FILTER (WHERE ok) AS n,
    regr_sxy(CASE WHEN ok THEN event_count::DOUBLE END, CASE WHEN ok THEN {p} END)
      / nullif(sqrt(regr_sxx(CASE WHEN ok THEN event_count::DOUBLE END, CASE WHEN ok THEN {p} END)
        * regr_syy(CASE WHEN ok THEN event_count::DOUBLE END, CASE WHEN ok THEN {p} END)), 0) AS r,
    regr_slope(CASE WHEN ok THEN event_count::DOUBLE END, CASE WHEN ok THEN {p} END) AS slope,
    regr_intercept(CASE WHEN ok THEN event_count::DOUBLE END, CASE WHEN ok THEN {p} END) AS intercept
  FROM c GROUP BY station_id""" for pos, p in enumerate(PREDICTORS))}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id
    ORDER BY (r IS NULL), abs(r) DESC, pos) AS rn FROM fits)
SELECT station_id,
  CASE WHEN n >= 2 AND r IS NOT NULL THEN predictor END AS predictor,
  CASE WHEN n >= 2 AND r IS NOT NULL THEN r END AS r,
  CASE WHEN n >= 2 AND r IS NOT NULL THEN slope END AS slope,
  CASE WHEN n >= 2 AND r IS NOT NULL THEN intercept END AS intercept,
  n::BIGINT AS n,
  CASE WHEN n < 2 THEN 'too_few_rows' WHEN r IS NULL THEN 'no_variance' ELSE 'ok' END AS status
FROM ranked WHERE rn = 1"""
