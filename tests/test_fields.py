"""add_fields: case-insensitive names, unknown and registered functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowgate.context import RunContext, SpecError
from flowgate.functions.field_functions import register_function, unregister_function
from flowgate.operators.fields import add_fields


def test_case_variants_merge_and_replace_in_place(spark):
    df = spark.createDataFrame([(1, "A1")], "id BIGINT, office STRING")
    ctx = RunContext()
    fields = [
        {"name": "dt", "function": "current_timestamp"},
        {"name": "DT", "function": "current_timestamp"},
        {"name": "ingest_ts", "function": "current_timestamp"},
        {"name": "OFFICE", "function": "now_utc"},
    ]
    with pytest.warns(UserWarning):
        out = add_fields(df, fields, ctx)
    assert out.columns == ["id", "OFFICE", "DT", "ingest_ts"]
    assert dict(out.dtypes)["OFFICE"] == "string"
    row = out.first()
    assert row.OFFICE is None and row.DT == row.ingest_ts


def test_unknown_function_is_refused_in_strict_mode(spark):
    df = spark.createDataFrame([(1,)], "id BIGINT")
    with pytest.raises(SpecError):
        add_fields(df, [{"name": "x", "function": "nope"}], RunContext(strict=True))


def test_registered_function_reads_run_options(spark):
    df = spark.createDataFrame([(1,), (2,)], "id BIGINT")
    register_function("run_label", lambda ctx: F.lit(ctx.options["run_label"]))
    try:
        out = add_fields(df, [{"name": "tag", "function": "run_label"}], RunContext(options={"run_label": "n1"}))
        assert {r.tag for r in out.collect()} == {"n1"}
    finally:
        unregister_function("run_label")


def test_empty_field_list_only_aliases(spark):
    df = spark.createDataFrame([(1,)], "id BIGINT")
    assert add_fields(df, []) is df
