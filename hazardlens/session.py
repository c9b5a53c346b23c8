"""A SparkSession configured for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "hazardlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Session with adaptive execution on and UTC as the session time zone.

    Adaptive execution re-plans joins from measured sizes (broadcasting a side only
    when its shuffle output is small), coalesces small shuffle partitions and splits
    skewed ones. On a cluster, leave `master` unset and size `shuffle_partitions`
    to the data (a few hundred MB per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
