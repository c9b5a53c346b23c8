"""Every version of an incident, so that published figures can be restated as of any day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.operators.incidents import INCIDENT_COLUMNS

#: What a report says of its incident.
REPORT_COLUMNS = tuple(c for c in INCIDENT_COLUMNS if c not in ("incident_no", "reported_at"))


def incident_history(reports: DataFrame) -> DataFrame:
    """One row per incident and version, with its time of validity and what it changed.

    Reports are ordered by time, unknown times first. Among equal times the report that is
    current in the end (see `latest_reports`) comes last. A report that only repeats the one
    before it starts no version. Exact copies are reduced before rows meet, so an incident
    reported over and over does not fill a task.
    """
    in_order = Window.partitionBy("incident_no").orderBy(F.asc_nulls_first("reported_at"), *(F.desc_nulls_last(c) for c in REPORT_COLUMNS))
    before = F.lag(F.struct(*REPORT_COLUMNS)).over(in_order)
    rows = reports.select(*INCIDENT_COLUMNS).distinct().withColumn("_before", before)
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in REPORT_COLUMNS]
    changed = F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    started = rows.withColumn("changed", changed).where(F.col("_before").isNull() | (F.size("changed") > 0))
    # the last version has no next one; the next one's time may itself be unknown
    following = F.lead(F.struct("reported_at")).over(in_order)
    return started.withColumns({"version": F.row_number().over(in_order), "_next": following}).select(
        "incident_no", "version", *REPORT_COLUMNS, F.col("reported_at").alias("valid_from"),
        F.col("_next.reported_at").alias("valid_to"), F.col("_next").isNull().alias("is_current"), "changed",
    )


_DIFFERS_SQL = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in REPORT_COLUMNS)

INCIDENT_HISTORY_SQL = f"""
WITH marked AS (
  SELECT *, row_number() OVER w AS place, list_filter([{_DIFFERS_SQL}], lambda c: c IS NOT NULL) AS differs
  FROM (SELECT DISTINCT * FROM disaster_events)
  WINDOW w AS (PARTITION BY incident_no ORDER BY reported_at NULLS FIRST, {", ".join(f"{c} DESC NULLS LAST" for c in REPORT_COLUMNS)}))
SELECT incident_no, (row_number() OVER v)::INT AS version, {", ".join(REPORT_COLUMNS)}, reported_at AS valid_from,
  lead(reported_at) OVER v AS valid_to, lead(place) OVER v IS NULL AS is_current,
  CASE WHEN place = 1 THEN [] ELSE differs END AS changed
FROM marked WHERE place = 1 OR len(differs) > 0
WINDOW v AS (PARTITION BY incident_no ORDER BY place)"""
