"""Flat series, malformed boundaries, damaged manifests and written cubes."""

import os

import pandas as pd
import pytest
from hazardlens.plans import ingest
from hazardlens.sources.store import TableStore
from tests.conftest import data_root


def test_a_damaged_manifest_is_an_error(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.committed_parts("t") == {}
    os.makedirs(store.manifest_path)
    with open(f"{store.manifest_path}/part-0.parquet", "w") as file:
        file.write("not a table")  # damaged on purpose
    with pytest.raises(Exception):
        store.committed_parts("t")


def test_cubes_are_written_and_replaced(spark, out_dir):
    folder = os.path.join(data_root(), "sf0.001")
    for job, name in ((ingest.build_month_cube, ingest.MONTH_CUBE), (ingest.build_region_cube, ingest.REGION_CUBE)):
        for _ in range(2):
            rows = job(spark, folder, out_dir)
        written = ingest.store_for(spark, folder, out_dir).read(name)
        assert rows.count() > 0 and rows.exceptAll(written).isEmpty() and written.exceptAll(rows).isEmpty()
