"""Streaming jobs: results over the whole table, and restarts that neither lose nor repeat rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from cohortlens.plans import tracking as T
from cohortlens.streaming import monitoring as M
from cohortlens.streaming import serving as SV
from tests.compare import assert_same_rows, duck


def _write_part(df, path):
    """Write ``df`` as one flat Parquet file, as a producer dropping files into the folder would."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    table = pa.Table.from_pandas(df.toPandas(), preserve_index=False)
    fields = [pa.field(f.name, pa.timestamp("us", tz="UTC")) if pa.types.is_timestamp(f.type) else f
              for f in table.schema]
    pq.write_table(table.cast(pa.schema(fields)), path)


def _parts(table, n, order_col):
    from pyspark.sql import Window

    ranked = table.withColumn("_part", F.ntile(n).over(Window.orderBy(order_col)))
    return [ranked.where(F.col("_part") == p).drop("_part") for p in range(1, n + 1)]


def test_hourly_counts_survive_restart(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/prediction_requests.parquet")
    src = tmp_path / "src"
    src.mkdir()
    parts = _parts(table, 4, "arrived_at")
    work = str(tmp_path / "work")
    for p in (0, 1):
        _write_part(parts[p], str(src / f"part-{p:03d}.parquet"))
    M.hourly_request_counts(spark, small_dir, source=str(src), work_dir=work, max_files_per_trigger=1)
    for p in (2, 3):
        _write_part(parts[p], str(src / f"part-{p:03d}.parquet"))
    src = str(src)
    result = M.hourly_request_counts(spark, small_dir, source=src, work_dir=work, max_files_per_trigger=1)
    expected = duck(small_dir).execute(M.HOURLY_REQUEST_COUNTS_SQL).df()
    assert_same_rows(result.toPandas(), expected)


def test_serving_scores_each_first_valid_request_once(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/prediction_requests.parquet")
    src = tmp_path / "src"
    src.mkdir()
    parts = _parts(table, 3, "arrived_at")
    work = str(tmp_path / "work")
    for p in (0, 1):
        _write_part(parts[p], str(src / f"part-{p:03d}.parquet"))
    SV.serve_prediction_requests(spark, small_dir, source=str(src), work_dir=work, max_files_per_trigger=1)
    _write_part(parts[2], str(src / "part-002.parquet"))
    out = SV.serve_prediction_requests(spark, small_dir, source=str(src), work_dir=work, max_files_per_trigger=1)
    got = [r.request_id for r in out.select("request_id").collect()]
    assert len(got) == len(set(got))
    classified = T.classify_requests(table)
    want = {r.request_id for r in classified.where("reason = 'ok'").select("request_id").collect()}
    assert set(got) == want
    rows = out.collect()
    assert all((r.prediction is None) == (r.class_name == "unknown") for r in rows)
    assert all(r.model_version is not None for r in rows)
