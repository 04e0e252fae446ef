"""Streaming jobs fed in several deliveries, stopped and restarted between
them; the final tables must equal the batch queries over the whole table."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarmac import queries as q
from tarmac.sources.tables import read_table
from tarmac.streaming import jobs
from tests.compare import same_rows
from tests.conftest import tables_dir

FOLDER = "odd"
PARTS = 4


def split_table(name: str, order: str, parts: int = PARTS) -> list[str]:
    """Write a table as ``parts`` files in ``order``, into a staging folder."""
    table = pq.read_table(os.path.join(tables_dir(FOLDER), f"{name}.parquet")).sort_by(order)
    stage = tempfile.mkdtemp(prefix=f"stage-{name}-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(stage, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def deliver(paths, landing):
    for p in paths:
        os.link(p, os.path.join(landing, os.path.basename(p)))


@pytest.fixture(scope="module")
def flights(spark):
    return read_table(spark, tables_dir(FOLDER), "flight_records")


def _equal(a, b):
    ok, why = same_rows(a.collect(), b.collect())
    assert ok, why


def test_first_deliveries_of_a_large_table_take_several_batches(spark, flights, tmp_path, monkeypatch):
    flights.repartition(3, "loaded_at").write.parquet(str(tmp_path / "flight_records.parquet"))
    monkeypatch.setattr(q, "DEDUP_BATCH_BYTES", 1)
    before = spark.conf.getAll
    got = q.streaming_dedup(spark, str(tmp_path))
    assert len({os.path.basename(os.path.dirname(file)) for file in got.inputFiles()}) == 3
    assert spark.conf.getAll == before
    _equal(got, flights.groupBy("flight_id").agg(F.min("loaded_at").alias("loaded_at")).join(flights.distinct(), ["flight_id", "loaded_at"]).select(flights.columns))
