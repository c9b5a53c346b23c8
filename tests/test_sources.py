"""Readers: CSV deliveries with their own headers, and GeoJSON collections."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from hazardlens.sources import InputUnreadableError, read_csv_table, read_geojson_features, read_table
from hazardlens.sources.tables import CLIMATE_MONTHS, DISASTER_EVENTS
from tests.conftest import data_root
from tests.frames import assert_same_rows


def _folder():
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("name", [DISASTER_EVENTS, CLIMATE_MONTHS])
def test_csv_round_trip(spark, tmp_path, name):
    src = spark.read.parquet(f"{_folder()}/{name}.parquet")
    out = str(tmp_path / name)
    texts = src.select(*(src[c].cast("string").alias(c) for c in src.columns))
    texts.write.options(header=True, quoteAll=True, nullValue="NA", escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(out)
    back = read_csv_table(spark, out, name, headers={})
    assert [f.dataType for f in back.schema] == [f.dataType for f in src.schema]
    want = src.toPandas()
    for column in want.select_dtypes(["object", "string"]):
        want[column] = [v if not isinstance(v, str) else (v.strip(" \t") if v.strip(" \t") not in ("", "NA") else None) for v in want[column]]
    assert_same_rows(back.toPandas(), want)


def test_csv_values_are_found_by_header(spark, tmp_path):
    # made-up readings; the second file has other columns first, a line break, and bad numbers
    first = 'station_id,obs_year,BULAN,JUMLAH BENCANA [Y],SUHU [X1],KELEMBAPAN [X2],KECEPATAN ANGIN [X3],CURAH HUJAN [X4],submitted_at\n1,2020, MEI ,3,27.5,80,-,1e2,2020-06-01 00:00:00\n'
    second = 'note,submitted_at,CURAH HUJAN [X4],KECEPATAN ANGIN [X3],KELEMBAPAN [X2],SUHU [X1],JUMLAH BENCANA [Y],BULAN,obs_year,station_id\n"two\nlines, ""quoted""",never,12 mm,NaN,,2d,4.5,NA,2021,2\n'
    (tmp_path / "a.csv").write_text(first)
    (tmp_path / "b.csv").write_text("\ufeff" + second)
    rows = {r["station_id"]: tuple(r)[1:] for r in read_csv_table(spark, str(tmp_path), CLIMATE_MONTHS).collect()}
    assert rows == {1: (2020, "MEI", 3, 27.5, 80.0, None, 100.0, dt.datetime(2020, 6, 1)), 2: (2021, None, None, None, None, None, None, None)}


def test_a_missing_header_is_named(spark, tmp_path):
    (tmp_path / "short.csv").write_text("station_id,obs_year,BULAN\n1,2020,MEI\n")
    with pytest.raises(Exception, match=r"(?s)short\.csv has no column.*SUHU \[X1\]"):
        read_csv_table(spark, str(tmp_path), CLIMATE_MONTHS).collect()


def test_a_missing_table_column_is_named(spark, tmp_path):
    spark.range(1).withColumnRenamed("id", "station").write.parquet(str(tmp_path / f"{CLIMATE_MONTHS}.parquet"))
    with pytest.raises(InputUnreadableError, match="station_id"):
        read_table(spark, str(tmp_path), CLIMATE_MONTHS)


def _feature_collection(folder):
    rows = pq.read_table(f"{folder}/boundary_features.parquet").to_pylist()
    features = []
    for r in rows:
        try:
            geometry = json.loads(r["geometry_json"]) if r["geometry_json"] else None
        except json.JSONDecodeError:
            continue
        features.append({"type": "Feature", "id": r["feature_id"], "properties": {"NAMOBJ": r["namobj"]}, "geometry": geometry})
    return {"type": "FeatureCollection", "features": features}


def test_broken_geojson_fails_with_its_path(spark, tmp_path):
    broken, other = tmp_path / "broken.geojson", tmp_path / "other.geojson"
    # Deliberately truncated GeoJSON, made up for the test.
    broken.write_text('{"type": "FeatureCollection", "features": [ {"type": "Feat')
    other.write_text('{"no": "features"}')
    for file in (broken, other):
        with pytest.raises(Exception, match=file.name):
            read_geojson_features(spark, str(file)).collect()


def test_missing_input_is_named(spark, tmp_path):
    for read in (lambda p: read_geojson_features(spark, p), lambda p: read_csv_table(spark, p, CLIMATE_MONTHS)):
        with pytest.raises(InputUnreadableError, match="nowhere"):
            read(str(tmp_path / "nowhere.file"))
