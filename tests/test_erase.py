"""Erased rows are in no file any more, and a stop at any step loses no other row."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flowgate.sinks import erase
from flowgate.sources import fs


def _files(folder):
    """All files under a folder but Spark's mark of success, hidden ones included."""
    return {name for _, _, names in os.walk(folder) for name in names if "_SUCCESS" not in name}


def test_erased_rows_leave_no_trace_and_a_stopped_erasure_can_go_on(spark, tmp_path, monkeypatch):
    # Made-up persons, and a hidden file as a stopped writer could leave it.
    rows = spark.createDataFrame([(i, f"person-{i % 5}" if i % 7 else None) for i in range(50)], "id int, who string").repartition(3)
    out, work = f"{tmp_path}/out", f"{tmp_path}/work"
    rows.write.parquet(out)
    (tmp_path / "out" / "_old.parquet").write_bytes(b"person-3")
    before = _files(out)
    gone = spark.createDataFrame([("PERSON-3",), (None,)], "who string")
    expected = {r.id for r in rows.where("who is null or who <> 'person-3'").collect()}
    real, steps = {name: getattr(fs, name) for name in ("rename", "write_bytes")}, 0
    while True:
        left = [steps]

        def stopping(name, left=left):
            def call(*args, **kwargs):
                if left[0] == 0:
                    raise KeyboardInterrupt
                left[0] -= 1
                return real[name](*args, **kwargs)

            return call

        with monkeypatch.context() as patch:
            for name in real:
                patch.setattr(fs, name, stopping(name))
            try:
                erase.erase_rows(out, gone, F.upper("who"), work)
                break
            except KeyboardInterrupt:
                steps += 1
                assert expected <= {r.id for r in spark.read.parquet(out).collect()}
    assert steps >= 3 and {r.id for r in spark.read.parquet(out).collect()} == expected
    assert "_old.parquet" in before and not before & _files(out)


def test_an_output_lost_while_overwriting_comes_back(spark, tmp_path, monkeypatch):
    out, work = f"{tmp_path}/out", f"{tmp_path}/work"
    spark.range(10).write.parquet(out)
    gone = spark.createDataFrame([(3,)], "id long")

    def lost(session, record, fmt):
        fs.delete_own(session, out)  # as if the run had ended after Spark removed the old files
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(erase, "_replace", lost)
        erase.erase_rows(out, gone, F.col("id"), work)
    erase.erase_rows(out, spark.createDataFrame([(4,)], "id long"), F.col("id"), work)
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == [0, 1, 2, 5, 6, 7, 8, 9]
