"""Raw tables delivered as CSV files, each with its own headers and order of columns."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardlens.functions.values import nan_to_null
from hazardlens.sources.tables import CLIMATE_MONTHS, DISASTER_EVENTS, SCHEMAS, InputUnreadableError

#: Headers that the reporting offices use; other columns go by their own names.
HEADERS = {
    DISASTER_EVENTS: {
        "incident_no": "No.", "region_code": "ID Kabupaten", "month_raw": "BULAN", "hazard_type": "BENCANA", "region_name": "KABUPATEN",
    },
    CLIMATE_MONTHS: {
        "month_raw": "BULAN", "event_count": "JUMLAH BENCANA [Y]", "temperature": "SUHU [X1]", "humidity": "KELEMBAPAN [X2]",
        "wind_speed": "KECEPATAN ANGIN [X3]", "rainfall": "CURAH HUJAN [X4]",
    },
}
#: Columns that a file may have.
WIDEST = 64
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _typed(name: str, kind: T.DataType) -> Column:
    """The text of a field as its declared type; null if blank, NA or unreadable."""
    text = F.trim(F.col(name), F.lit(" \t"))
    text = F.when(~text.isin("", "NA"), text)
    if isinstance(kind, T.DoubleType):
        return nan_to_null(F.when(text.rlike(NUMBER), text.try_cast(kind)))
    return text if isinstance(kind, T.StringType) else text.try_cast(kind)


def read_csv_table(spark: SparkSession, path: str | list[str], name: str, headers: dict[str, str] | None = None) -> DataFrame:
    """Read the raw table `name` from CSV files with a header row each.

    Values are found by header in every file, so files may differ in the order of their
    columns and have more than needed. Quoted text may hold commas, doubled quotes and line
    breaks; a file is therefore read by one task, so large tables should come as many files.
    Text loses blanks and tabs at its ends; empty text and NA are null, and so is a number
    or time that cannot be read. A file without one of the headers stops the read with an
    error that names both.
    """
    headers = HEADERS.get(name, {}) if headers is None else headers
    wanted = [headers.get(f.name, f.name) for f in SCHEMAS[name]]
    fields = [f"c{i}" for i in range(WIDEST)]
    reader = spark.read.schema(", ".join(f"{c} string" for c in fields)).option("multiLine", True).option("escape", '"')
    try:
        cells = reader.csv(path).select(F.col("_metadata.file_path").alias("file"), *fields)
    except AnalysisException as exc:
        raise InputUnreadableError(f"cannot read CSV table {name!r} at {path}: {exc}") from exc

    def by_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task reads whole files in order, so a file's first row is its header."""
        current, places = None, []
        for batch in batches:
            runs = pa.compute.run_end_encode(batch["file"]) if batch.num_rows else None
            start = 0
            for file, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True) if runs else ():
                if file != current:
                    header = [(batch[c][start].as_py() or "").strip("\ufeff \t") for c in fields]
                    if missing := [h for h in wanted if h not in header]:
                        raise ValueError(f"{file} has no column {', '.join(map(repr, missing))}")
                    current, places, start = file, [header.index(h) for h in wanted], start + 1
                rows = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([rows[fields[i]] for i in places], SCHEMAS[name].names)
                start = end

    texts = cells.mapInArrow(by_header, ", ".join(f"{c} string" for c in SCHEMAS[name].names))
    return texts.select(*(_typed(f.name, f.dataType).alias(f.name) for f in SCHEMAS[name]))
