"""Corrected shop stock, catalog changes and order traces on the small tables."""

import os

import pytest

from conftest import data_root
from parcelworks.plans import catalog
from parcelworks.sources.tables import Tables


def test_changed_items_are_written_to_one_file(spark, tmp_path):
    changes = catalog.export_catalog_changes_job(Tables(spark, os.path.join(data_root(), "sf0.001")), str(tmp_path / "out"))
    counts = {r.action: r["count"] for r in changes.groupBy("action").count().collect()}
    written = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(str(tmp_path / "out" / "changed.csv"))
    assert written.count() == counts.get("add", 0) + counts.get("change", 0) > 0
    assert len(written.columns) == 25
    assert spark.read.parquet(str(tmp_path / "out" / "removed")).count() == counts.get("remove", 0)
