"""Ridge regression of the event count on the four climate measures.

The fit minimises (1/(2n)) * RSS + (lambda / (2 s_y)) * sum_j (s_j b_j)^2 with population
standard deviations and an unpenalised intercept. It depends on the rows only through
their count, means and centred cross-products, so each job makes one scan that
aggregates those moments per (key, fold) in the JVM. Python then sees a handful of
moment rows per key: it merges the other folds into training moments, solves the
4x4 system for every penalty of the path and scores the held-out fold as a
quadratic form in its own moments. Cross-validation therefore never rescans the
data, whatever the number of folds or penalties.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.operators.readings import (
    MEASURES,
    RESPONSE,
    analysis_rows,
    clean_readings,
    is_analysis_row,
    with_region,
)

VARIABLES = (RESPONSE,) + MEASURES  # index 0 is the response
TERMS = ("intercept",) + MEASURES
N_VARS = len(VARIABLES)
PAIRS = [(i, j) for i in range(N_VARS) for j in range(i, N_VARS)]
PATH_LENGTH = 100


def fold_of(column: str = "station_id", folds: int = 10) -> Column:
    return F.pmod(F.col(column), F.lit(folds))


def moment_aggs(mask: Column | None = None) -> list[Column]:
    """Count, means and centred cross-products of the five variables."""

    def v(c: str) -> Column:
        x = F.col(c).cast("double")
        return F.when(mask, x) if mask is not None else x

    aggs = [
        (F.count_if(mask) if mask is not None else F.count(F.lit(1))).alias("n")
    ]
    aggs += [F.avg(v(c)).alias(f"mean_{i}") for i, c in enumerate(VARIABLES)]
    aggs += [
        F.regr_sxy(v(VARIABLES[i]), v(VARIABLES[j])).alias(f"m_{i}_{j}") for i, j in PAIRS
    ]
    return aggs


def moments(df: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """One row of moments per group of complete rows."""
    return df.groupBy(*by).agg(*moment_aggs())


# ---- small dense algebra on moment rows (numpy, runs inside grouped tasks) ----


class Moments:
    __slots__ = ("n", "mean", "m")

    def __init__(self, n: float, mean: np.ndarray, m: np.ndarray):
        self.n, self.mean, self.m = float(n), mean, m

    @staticmethod
    def from_row(row) -> "Moments":
        n = float(row["n"])
        if n == 0:
            return Moments(0.0, np.zeros(N_VARS), np.zeros((N_VARS, N_VARS)))
        mean = np.array([float(row[f"mean_{i}"]) for i in range(N_VARS)])
        m = np.zeros((N_VARS, N_VARS))
        for i, j in PAIRS:
            val = row[f"m_{i}_{j}"]
            m[i, j] = m[j, i] = 0.0 if val is None or pd.isna(val) else float(val)
        return Moments(n, mean, m)

    def merge(self, other: "Moments") -> "Moments":
        if other.n == 0:
            return self
        if self.n == 0:
            return other
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        m = self.m + other.m + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(n, mean, m)


def merge_all(parts: Sequence[Moments]) -> Moments:
    total = Moments(0.0, np.zeros(N_VARS), np.zeros((N_VARS, N_VARS)))
    for p in parts:
        total = total.merge(p)
    return total


def _sd(mo: Moments) -> np.ndarray:
    return np.sqrt(np.maximum(np.diag(mo.m) / mo.n, 0.0))


def solve(mo: Moments, lam: float) -> tuple[float, np.ndarray]:
    """Intercept and coefficients at penalty `lam`; a constant predictor gets 0.

    With a constant response every coefficient is 0 and the intercept is the mean.
    """
    p = N_VARS - 1
    beta = np.zeros(p)
    if mo.n == 0:
        return float("nan"), beta
    sd = _sd(mo)
    s_y, s_x = sd[0], sd[1:]
    scale = np.maximum(np.abs(mo.mean[1:]), 1.0)
    active = s_x > 1e-12 * scale
    if s_y > 0 and active.any():
        cov = mo.m[1:, 1:] / mo.n
        cxy = mo.m[1:, 0] / mo.n
        a = cov + np.diag((lam / s_y) * s_x**2)
        idx = np.flatnonzero(active)
        beta[idx] = np.linalg.solve(a[np.ix_(idx, idx)], cxy[idx])
    intercept = mo.mean[0] - float(beta @ mo.mean[1:])
    return float(intercept), beta


def held_out_sse(fold: Moments, intercept: float, beta: np.ndarray) -> float:
    """Sum of squared errors of a model over a fold, from the fold's moments."""
    w = np.concatenate([[1.0], -beta])
    offset = fold.mean[0] - intercept - float(beta @ fold.mean[1:])
    return float(w @ fold.m @ w) + fold.n * offset**2


def lambda_path(mo: Moments, length: int = PATH_LENGTH) -> np.ndarray:
    """Log-spaced penalties from lambda_max down to 1e-4 (1e-2 if n < p) of it."""
    sd = _sd(mo)
    s_y = sd[0]
    denom = np.sqrt(np.diag(mo.m)[1:] * mo.m[0, 0])
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.where(denom > 0, mo.m[1:, 0] / denom, np.nan)
    if not np.isfinite(r).any() or s_y <= 0:
        return np.array([])
    lam_max = float(np.nanmax(np.abs(r))) * s_y / 0.001
    ratio = 1e-2 if mo.n < (N_VARS - 1) else 1e-4
    return lam_max * ratio ** (np.arange(length) / (length - 1))


def cross_validate(folds: Sequence[Moments], lambdas: np.ndarray) -> np.ndarray:
    """Pooled held-out mean squared error per penalty (empty if < 2 folds)."""
    folds = [f for f in folds if f.n > 0]
    if len(folds) < 2 or len(lambdas) == 0:
        return np.array([])
    sse = np.zeros(len(lambdas))
    for k, held in enumerate(folds):
        train = merge_all([f for i, f in enumerate(folds) if i != k])
        for li, lam in enumerate(lambdas):
            b0, beta = solve(train, lam)
            sse[li] += held_out_sse(held, b0, beta)
    return sse / sum(f.n for f in folds)


def _choose(errors: np.ndarray) -> int:
    """Lowest error; the larger penalty (smaller index) wins ties."""
    return int(np.argmin(errors))


# ---- grouped Python steps over moment rows ----

PATH_SCHEMA = "lambda_index int, lambda double, cv_error double, chosen boolean"
FIT_SCHEMA = (
    "term string, coefficient double, lambda double, cv_error double, "
    "standardized double, n bigint"
)


def _path_frame(pdf: pd.DataFrame) -> tuple[Moments, np.ndarray, np.ndarray]:
    folds = [Moments.from_row(r) for _, r in pdf.iterrows()]
    total = merge_all(folds)
    lambdas = lambda_path(total) if total.n >= 2 else np.array([])
    errors = cross_validate(folds, lambdas)
    return total, lambdas, errors


def cv_path_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    _, lambdas, errors = _path_frame(pdf)
    if len(errors) == 0:
        return pd.DataFrame(
            {
                "lambda_index": pd.Series([], dtype="int32"),
                "lambda": pd.Series([], dtype="float64"),
                "cv_error": pd.Series([], dtype="float64"),
                "chosen": pd.Series([], dtype="bool"),
            }
        )
    best = _choose(errors)
    return pd.DataFrame(
        {
            "lambda_index": np.arange(1, len(lambdas) + 1, dtype="int32"),
            "lambda": lambdas,
            "cv_error": errors,
            "chosen": np.arange(len(lambdas)) == best,
        }
    )


def cv_fit_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    total, lambdas, errors = _path_frame(pdf)
    if len(errors) == 0:
        return pd.DataFrame(
            {
                "term": pd.Series([], dtype="object"),
                "coefficient": pd.Series([], dtype="float64"),
                "lambda": pd.Series([], dtype="float64"),
                "cv_error": pd.Series([], dtype="float64"),
                "standardized": pd.Series([], dtype="float64"),
                "n": pd.Series([], dtype="int64"),
            }
        )
    best = _choose(errors)
    lam = float(lambdas[best])
    b0, beta = solve(total, lam)
    sd = _sd(total)
    std = np.where(sd[0] > 0, beta * sd[1:] / sd[0], np.nan)
    return pd.DataFrame(
        {
            "term": list(TERMS),
            "coefficient": [b0, *beta.tolist()],
            "lambda": lam,
            "cv_error": float(errors[best]),
            "standardized": [np.nan, *std.tolist()],
            "n": int(total.n),
        }
    )


def fixed_fit_rows(iterator, lam: float):
    """mapInPandas step: solve every key's moment row at one penalty."""
    for pdf in iterator:
        out = []
        for _, row in pdf.iterrows():
            mo = Moments.from_row(row)
            key = {c: row[c] for c in pdf.columns if c.startswith("key_")}
            sd = _sd(mo) if mo.n > 0 else np.zeros(N_VARS)
            if mo.n < 2:
                status, coefs = "too_few_rows", [None] * len(TERMS)
            elif sd[0] <= 0:
                status, coefs = "constant_response", [None] * len(TERMS)
            else:
                b0, beta = solve(mo, lam)
                status, coefs = "ok", [b0, *beta.tolist()]
            for term, coef in zip(TERMS, coefs):
                out.append({**key, "term": term, "coefficient": coef, "n": int(mo.n), "status": status})
        yield pd.DataFrame(out, columns=[*[c for c in pdf.columns if c.startswith("key_")], "term", "coefficient", "n", "status"])


# ---- operators ----


def ridge_by_key(rows: DataFrame, by: Sequence[str], lam: float = 1.0) -> DataFrame:
    """One ridge fit per key at a given penalty, with a status per key."""
    mask = is_analysis_row()
    keyed = rows.select(*[F.col(c).alias(f"key_{c}") for c in by], *VARIABLES)
    stats = keyed.groupBy(*[f"key_{c}" for c in by]).agg(*moment_aggs(mask))
    key_fields = ", ".join(f"key_{c} {rows.schema[c].dataType.simpleString()}" for c in by)
    schema = f"{key_fields + ', ' if by else ''}term string, coefficient double, n bigint, status string"
    fitted = stats.mapInPandas(lambda it: fixed_fit_rows(it, lam), schema)
    return fitted.select(
        *[F.col(f"key_{c}").alias(c) for c in by], "term", "coefficient", "n", "status"
    )


def ridge_fixed_penalty(raw: DataFrame, lam: float = 1.0) -> DataFrame:
    """Ridge coefficients at `lam` over complete readings; empty if it cannot be fitted."""
    fits = ridge_by_key(clean_readings(raw), by=(), lam=lam)
    return fits.where(F.col("status") == "ok").select(
        "term", "coefficient", F.lit(float(lam)).alias("lambda"), "n"
    )


def _fold_moments(raw: DataFrame, folds: int = 10) -> DataFrame:
    rows_ = analysis_rows(raw).withColumn("fold", fold_of("station_id", folds))
    return moments(rows_, by=("fold",))


def ridge_cross_validation(raw: DataFrame, folds: int = 10) -> DataFrame:
    """Cross-validated error of every penalty on the path; the best is chosen."""
    return _fold_moments(raw, folds).groupBy(F.lit(0).alias("_all")).applyInPandas(
        cv_path_frame, PATH_SCHEMA
    )


def ridge_cv_fit(raw: DataFrame, folds: int = 10) -> DataFrame:
    """The model at the chosen penalty, with standardized coefficients."""
    return _fold_moments(raw, folds).groupBy(F.lit(0).alias("_all")).applyInPandas(
        cv_fit_frame, FIT_SCHEMA
    )


def ridge_coefficients(raw: DataFrame, folds: int = 10) -> DataFrame:
    return ridge_cv_fit(raw, folds).select("term", "coefficient", "lambda", "cv_error")


def ridge_effects(raw: DataFrame, folds: int = 10) -> DataFrame:
    """Direction, standardized size and strength rank of each predictor's effect."""
    from pyspark.sql import Window

    fit = ridge_cv_fit(raw, folds).where(F.col("term") != "intercept")
    position = F.array_position(F.array(*[F.lit(m) for m in MEASURES]), F.col("term"))
    order = Window.orderBy(F.desc_nulls_last(F.abs("standardized")), position)
    sign = F.signum("coefficient")
    return fit.select(
        F.col("term").alias("predictor"),
        "coefficient",
        F.when(sign > 0, "positive").when(sign < 0, "negative").otherwise("zero").alias(
            "direction"
        ),
        "standardized",
        F.row_number().over(order).alias("strength_rank"),
    )


def ridge_by_region(raw: DataFrame, stations: DataFrame, lam: float = 1.0) -> DataFrame:
    joined = with_region(clean_readings(raw), stations)
    return ridge_by_key(joined, by=("region_code",), lam=lam)


# ---- The same results in DuckDB SQL, used by the tests: correlation-form moments
# per group, then (R + (lambda / s_y) I) b = r solved by Cramer's rule, with 4x4
# determinants written out over the 24 permutations. Assumes no constant predictor. ----


def _det_sql(entry) -> str:
    from itertools import permutations

    terms = []
    for perm in permutations(range(4)):
        inversions = sum(1 for i in range(4) for j in range(i + 1, 4) if perm[i] > perm[j])
        sign = "-" if inversions % 2 else "+"
        terms.append(sign + " " + " * ".join(f"({entry(i, perm[i])})" for i in range(4)))
    return "(" + " ".join(terms) + ")"


def _ridge_sql(lam: float, by: str | None) -> str:
    from hazardlens.operators.readings import READINGS_CLEAN_SQL

    xs = list(MEASURES)
    key = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    source = (
        f"SELECT s.{by}, c.* FROM ({READINGS_CLEAN_SQL}) c JOIN weather_stations s USING (station_id)"
        if by
        else READINGS_CLEAN_SQL
    )
    ok = " AND ".join(f"{c} IS NOT NULL" for c in VARIABLES)
    stats = [f"count(*) FILTER (WHERE ok) AS n", "avg(y) AS my", "sqrt(var_pop(y)) AS sy"]
    for i, a in enumerate(xs):
        stats.append(f"avg({a}) AS m{i}")
        stats.append(f"sqrt(var_pop({a})) AS s{i}")
        stats.append(f"covar_pop({a}, y) / nullif(sqrt(var_pop({a}) * var_pop(y)), 0) AS r{i}")
        for j in range(i + 1, len(xs)):
            b = xs[j]
            stats.append(
                f"covar_pop({a}, {b}) / nullif(sqrt(var_pop({a}) * var_pop({b})), 0) AS c{i}{j}"
            )

    def a_entry(i, j):
        if i == j:
            return f"1.0 + {lam!r} / sy"
        return f"c{min(i, j)}{max(i, j)}"

    det = _det_sql(a_entry)
    solved = []
    for k in range(4):
        num = _det_sql(lambda i, j, k=k: f"r{i}" if j == k else a_entry(i, j))
        solved.append(f"{num} / {det} * sy / s{k} AS beta{k}")
    terms = [("intercept", "my - (" + " + ".join(f"beta{k} * m{k}" for k in range(4)) + ")")]
    terms += [(x, f"beta{k}") for k, x in enumerate(xs)]
    return f"""
WITH rows_ AS (
  SELECT {key}({ok}) AS ok,
    CASE WHEN {ok} THEN event_count::DOUBLE END AS y,
    {", ".join(f"CASE WHEN {ok} THEN {x} END AS {x}" for x in xs)}
  FROM ({source})),
m AS (SELECT {key}{", ".join(stats)} FROM rows_ {group}),
b AS (SELECT *, {", ".join(solved)} FROM m)
""" + "\nUNION ALL ".join(
        f"SELECT {key}'{t}' AS term, {expr} AS coefficient, n FROM b" for t, expr in terms
    )


RIDGE_FIXED_PENALTY_SQL = f"""
SELECT term, coefficient, 1.0 AS lambda, n::BIGINT AS n FROM ({_ridge_sql(1.0, None)})
WHERE n >= 2 AND coefficient IS NOT NULL"""

RIDGE_BY_REGION_SQL = f"""
SELECT region_code, term,
  CASE WHEN n >= 2 AND coefficient IS NOT NULL THEN coefficient END AS coefficient,
  n::BIGINT AS n,
  CASE WHEN n < 2 THEN 'too_few_rows' WHEN coefficient IS NULL THEN 'constant_response'
       ELSE 'ok' END AS status
FROM ({_ridge_sql(1.0, "region_code")})"""


def _moments_sql(xs: list[str]) -> list[str]:
    """Aggregates over analysis rows (y and the measures) in correlation form."""
    stats = ["count(*) AS n", "avg(y) AS my", "sqrt(var_pop(y)) AS sy"]
    for i, a in enumerate(xs):
        stats.append(f"avg({a}) AS m{i}")
        stats.append(f"sqrt(var_pop({a})) AS s{i}")
        stats.append(f"covar_pop({a}, y) / nullif(sqrt(var_pop({a}) * var_pop(y)), 0) AS r{i}")
        for j in range(i + 1, len(xs)):
            stats.append(
                f"covar_pop({a}, {xs[j]}) / nullif(sqrt(var_pop({a}) * var_pop({xs[j]})), 0) AS c{i}{j}"
            )
    return stats


def _betas_sql(lam: str) -> list[str]:
    """beta_k by Cramer's rule from correlation-form moments at penalty column `lam`."""

    def a_entry(i, j):
        return f"1.0 + {lam} / sy" if i == j else f"c{min(i, j)}{max(i, j)}"

    det = _det_sql(a_entry)
    return [
        f"{_det_sql(lambda i, j, k=k: f'r{i}' if j == k else a_entry(i, j))} / {det} * sy / s{k} AS beta{k}"
        for k in range(4)
    ]


def _cv_sql(source: str | None = None) -> str:
    """Cross-validation path over the analysis rows of `source` (cleaned readings)."""
    from hazardlens.operators.readings import READINGS_CLEAN_SQL

    source = source or READINGS_CLEAN_SQL
    xs = list(MEASURES)
    ok = " AND ".join(f"{c} IS NOT NULL" for c in VARIABLES)
    moments = ", ".join(_moments_sql(xs))
    fitted = " + ".join(f"f.beta{k} * r.{x}" for k, x in enumerate(xs))
    return f"""
WITH rows_ AS (
  SELECT station_id % 10 AS fold, event_count::DOUBLE AS y, {", ".join(xs)}
  FROM ({source}) WHERE {ok}),
folds AS (SELECT DISTINCT fold FROM rows_),
tm AS (
  SELECT f.fold AS held, {moments}
  FROM folds f JOIN rows_ ON rows_.fold <> f.fold GROUP BY f.fold),
allm AS (SELECT {moments} FROM rows_),
path AS (
  SELECT t.i AS lambda_index,
    greatest(abs(r0), abs(r1), abs(r2), abs(r3)) * sy / 0.001
      * pow(CASE WHEN n < 4 THEN 0.01 ELSE 0.0001 END, (t.i - 1) / 99.0) AS lam
  FROM allm CROSS JOIN range(1, 101) t(i)
  WHERE n >= 2 AND (SELECT count(*) FROM folds) >= 2),
fits AS (
  SELECT p.lambda_index, p.lam, tm.held, {", ".join(_betas_sql("p.lam"))}, tm.my,
    {", ".join(f"tm.m{k}" for k in range(4))}
  FROM path p CROSS JOIN tm),
scored AS (
  SELECT f.lambda_index, f.lam,
    sum(power(r.y - (f.my - ({" + ".join(f"f.beta{k} * f.m{k}" for k in range(4))})) - ({fitted}), 2))
      / count(*) AS cv_error
  FROM fits f JOIN rows_ r ON r.fold = f.held GROUP BY f.lambda_index, f.lam)
SELECT lambda_index::INT AS lambda_index, lam AS "lambda", cv_error,
  row_number() OVER (ORDER BY cv_error, lam DESC) = 1 AS chosen
FROM scored"""


RIDGE_CROSS_VALIDATION_SQL = _cv_sql()


def _chosen_fit_sql(source: str | None = None) -> str:
    """The model at the chosen penalty over the analysis rows of `source`."""
    xs = list(MEASURES)
    source = source or _clean_sql()
    return f"""
WITH cv AS ({_cv_sql(source)}),
pick AS (SELECT "lambda" AS lam, cv_error FROM cv WHERE chosen),
allm AS (
  SELECT {", ".join(_moments_sql(xs))}
  FROM (SELECT event_count::DOUBLE AS y, {", ".join(xs)} FROM ({source})
        WHERE {" AND ".join(f"{c} IS NOT NULL" for c in VARIABLES)})),
fit AS (SELECT pick.lam, pick.cv_error, allm.*, {", ".join(_betas_sql("pick.lam"))}
        FROM pick CROSS JOIN allm)"""


def _clean_sql() -> str:
    from hazardlens.operators.readings import READINGS_CLEAN_SQL

    return READINGS_CLEAN_SQL


RIDGE_COEFFICIENTS_SQL = _chosen_fit_sql() + "\n" + "\nUNION ALL ".join(
    [
        "SELECT 'intercept' AS term, my - ("
        + " + ".join(f"beta{k} * m{k}" for k in range(4))
        + ") AS coefficient, lam AS \"lambda\", cv_error FROM fit"
    ]
    + [f"SELECT '{x}', beta{k}, lam, cv_error FROM fit" for k, x in enumerate(MEASURES)]
)

RIDGE_EFFECTS_SQL = _chosen_fit_sql() + """,
eff AS (
""" + "\nUNION ALL ".join(
    f"SELECT '{x}' AS predictor, {k} AS pos, beta{k} AS coefficient, beta{k} * s{k} / sy AS standardized FROM fit"
    for k, x in enumerate(MEASURES)
) + """)
SELECT predictor, coefficient,
  CASE WHEN coefficient > 0 THEN 'positive' WHEN coefficient < 0 THEN 'negative' ELSE 'zero' END
    AS direction,
  standardized,
  row_number() OVER (ORDER BY abs(standardized) DESC NULLS LAST, pos)::INT AS strength_rank
FROM eff"""


def _report_sql() -> str:
    from hazardlens.operators.readings import CURRENT_READINGS_SQL

    best = (
        "CASE WHEN abs(r0) >= greatest(abs(r1), abs(r2), abs(r3)) THEN 0 "
        "WHEN abs(r1) >= greatest(abs(r2), abs(r3)) THEN 1 "
        "WHEN abs(r2) >= abs(r3) THEN 2 ELSE 3 END"
    )
    rows_ = [
        "SELECT 'intercept' AS term, NULL::DOUBLE AS r_with_response, false AS is_strongest, my - ("
        + " + ".join(f"beta{k} * m{k}" for k in range(4))
        + ') AS coefficient, lam AS "lambda", cv_error, n::BIGINT AS n FROM fit WHERE n >= 2'
    ] + [
        f"SELECT '{x}', r{k}, ({best}) = {k}, beta{k}, lam, cv_error, n::BIGINT FROM fit WHERE n >= 2"
        for k, x in enumerate(MEASURES)
    ]
    return _chosen_fit_sql(CURRENT_READINGS_SQL) + "\n" + "\nUNION ALL ".join(rows_)


CLIMATE_REGRESSION_REPORT_SQL = _report_sql()
