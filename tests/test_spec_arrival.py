"""Whole specs on files as they land: rules, labels, formats and paths of the spec, restarts and replays."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from flowgate.context import RunContext, SpecError
from flowgate.plans import dataflow
from flowgate.plans.spec import parse_spec
from flowgate.sinks.writers import write_dataset
from flowgate.streaming.spec_arrival import run_spec_on_arrival

SCHEMA = "name STRING, age BIGINT, address STRUCT<city: STRING>, _corrupt_record STRING"


def _flow(folder):
    """A spec made up for the test, with a nested check, a label, two formats and two destinations."""
    return parse_spec({"dataflows": [{
        "name": "people", "sources": [{"name": "people", "path": f"{folder}/land/person/*", "format": "JSON"}],
        "transformations": [
            {"name": "check", "type": "validate_fields", "params": {"input": "people", "validations": [{"field": "address.city", "validations": ["notEmpty"]}]}},
            {"name": "ok_with_date", "type": "add_fields", "params": {"input": "validation_ok", "addFields": [{"name": "label", "function": "label"}]}},
        ],
        "sinks": [
            {"input": "ok_with_date", "name": "ok", "paths": [f"{folder}/a", f"{folder}/b"], "format": "orc", "saveMode": "overwrite"},
            {"input": "validation_ko", "name": "ko", "paths": [f"{folder}/a"], "format": "Parquet", "saveMode": "error"},
        ],
    }]}).dataflows[0]


def _land(folder, name, *people):
    path = folder / "land" / "person" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(json.dumps({"name": n, "address": {"city": city}}) + "\n" for n, city in people))


def _names(df):
    return sorted(r.name for r in df.collect())


def test_every_sink_gets_each_arrival_once_through_failures_and_restarts(spark, tmp_path, monkeypatch):
    flow, ctx = _flow(tmp_path), RunContext(functions={"label": lambda _: F.lit("L")})
    _land(tmp_path, "1.json", ("Ana", "Bonn"), ("Bo", " "))
    run_spec_on_arrival(spark, flow, SCHEMA, f"{tmp_path}/progress", ctx)
    _land(tmp_path, "2.json", ("Cy", "Bern"), ("Di", None))

    def broken(df, target, *args, **kwargs):
        if "STANDARD_KO" in target:
            raise OSError("no space left")
        return write_dataset(df, target, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException, match="no space left"):
        patch.setattr(dataflow, "write_dataset", broken)
        run_spec_on_arrival(spark, flow, SCHEMA, f"{tmp_path}/progress", ctx)
    for _ in range(2):
        run_spec_on_arrival(spark, flow, SCHEMA, f"{tmp_path}/progress", ctx)
    for copy in "ab":
        accepted = spark.read.orc(f"{tmp_path}/{copy}/STANDARD_OK")
        assert _names(accepted) == ["Ana", "Cy"] and {r.label for r in accepted.collect()} == {"L"}
    rejected = spark.read.parquet(f"{tmp_path}/a/STANDARD_KO")
    assert _names(rejected) == ["Bo", "Di"]
    stamps = accepted.select("microbatch", "dt").union(rejected.select("microbatch", "dt")).distinct()
    assert stamps.count() == 2


def test_unsafe_and_unwatchable_dataflows_are_refused(spark, tmp_path):
    flow = _flow(tmp_path)
    with pytest.raises(SpecError, match="overlaps"):
        run_spec_on_arrival(spark, replace(flow, sources=(replace(flow.sources[0], path=f"{tmp_path}/a/*"),)), SCHEMA, f"{tmp_path}/p")
    with pytest.raises(SpecError, match="single JSON source"):
        run_spec_on_arrival(spark, replace(flow, sources=flow.sources * 2), SCHEMA, f"{tmp_path}/p")
