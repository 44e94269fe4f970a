"""Outputs that change together: a failure at any step leaves all old or all new ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flowgate.context import RunContext, SpecError
from flowgate.plans.dataflow import RunFailed
from flowgate.plans.spec import parse_spec
from flowgate.plans.together import run_together, settle
from flowgate.sources import fs


def _flow(folder, mode="overwrite"):
    return parse_spec({"dataflows": [{
        "name": "f", "sources": [{"name": "rows", "path": "", "format": "parquet"}],
        "transformations": [{"name": "v", "type": "validate_fields", "params": {"input": "rows", "validations": [{"field": "x", "validations": ["notNull"]}]}}],
        "sinks": [
            {"input": "validation_ok", "name": "ok", "paths": [f"{folder}/a", f"{folder}/b/"], "format": "parquet", "saveMode": "OVERWRITE"},
            {"input": "validation_ko", "name": "bad", "paths": [f"{folder}/a"], "format": "json", "saveMode": mode, "singleFile": True},
        ],
    }]}).dataflows[0]


def _rows(spark, version):
    """Made-up rows of one version, of which every third is rejected."""
    return {"rows": spark.range(9).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("x"), F.lit(version).alias("version"))}


def _versions(spark, folder):
    """The versions that plain reads of all three outputs find, with their rows."""
    found = []
    for path, fmt in (("a/ok", "parquet"), ("b/ok", "parquet"), ("a/STANDARD_KO.json", "json")):
        exists = os.path.exists(f"{folder}/{path}")
        found.append({(r.version, r["count"]) for r in spark.read.format(fmt).load(f"{folder}/{path}").groupBy("version").count().collect()} if exists else None)
    return found


def _expected(version):
    return [{(version, 6)}, {(version, 6)}, {(version, 3)}]


def test_a_stop_at_any_step_leaves_all_old_or_all_new_outputs(spark, tmp_path, monkeypatch):
    flow, records = _flow(tmp_path), f"{tmp_path}/runs"
    calls = {"left": None}
    real = {name: getattr(fs, name) for name in ("rename", "write_bytes")}

    def stopping(name):
        def call(*args, **kwargs):
            if calls["left"] == 0:
                raise KeyboardInterrupt
            if calls["left"]:
                calls["left"] -= 1
            return real[name](*args, **kwargs)

        return call

    for name in real:
        monkeypatch.setattr(fs, name, stopping(name))
    settled, version, steps = None, 0, 0
    while True:
        version, calls["left"] = version + 1, steps
        try:
            reports = run_together(spark, flow, records, None, _rows(spark, version))
        except KeyboardInterrupt:
            calls["left"] = None
            # The next start completes what was recorded as ready.
            done = settle(spark, records)
            settled = version if done else settled
            assert _versions(spark, tmp_path) == (_expected(settled) if settled else [None] * 3), steps
            steps += 1
        else:
            break
    assert steps > 6 and _versions(spark, tmp_path) == _expected(version)
    assert [(r.status, r.rows, r.target) for r in reports] == [
        ("written", 6, f"{tmp_path}/a/ok"), ("written", 6, f"{tmp_path}/b/ok"), ("written", 3, f"{tmp_path}/a/STANDARD_KO.json")]


def test_a_failed_write_changes_nothing_and_is_raised(spark, tmp_path):
    flow, records = _flow(tmp_path), f"{tmp_path}/runs"
    broken = {"rows": _rows(spark, 2)["rows"].where(F.when(F.col("x").isNull(), F.raise_error(F.lit("bad row")).isNull()).otherwise(True))}
    with pytest.raises(RunFailed, match="bad row"):
        run_together(spark, flow, records, RunContext(), broken)
    assert _versions(spark, tmp_path) == [None] * 3
    run_together(spark, flow, records, RunContext(), _rows(spark, 1))
    with pytest.raises(RunFailed, match="bad row"):
        run_together(spark, flow, records, RunContext(), broken)
    assert _versions(spark, tmp_path) == _expected(1)
    assert not [name for _, folders, _ in os.walk(tmp_path) for name in folders if name.startswith("_next")]
    with pytest.raises(SpecError, match="bad"):
        run_together(spark, _flow(tmp_path, "append"), records, RunContext(), _rows(spark, 3))
