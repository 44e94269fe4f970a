"""Reading sources and writing sinks, on small files made up for the test."""

from __future__ import annotations

import gzip
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowgate.context import SpecError
from flowgate.sinks.writers import SinkSpec, sink_stem, write_dataset
from flowgate.sources.landing import classify_lines, read_pattern
from flowgate.sources.readers import CORRUPT_COLUMN, SourceSpec, corrupt_flag, file_inventory, read_source

# Made-up JSON Lines, malformed on purpose: blank lines, trailing junk, truncated objects, bare values.
LINES = [
    '{"a":1,"b":"x"}', "", "   ", "\t", "{}}", '{"a":2} junk', '{"a":3}{"a":4}', '{"a":', "hello", "42", "null",
    '[{"a":5},{"a":6}]', "[]", "[1,2]", "{", '  "a": 7,', "}", '{"a": 9, "b": {"c":', '[null]',
]


def _write(path, text, gz=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode()
    with open(path, "wb") as f:
        f.write(gzip.compress(data) if gz else data)


def test_reader_cases_and_line_classifier_agree(spark, scratch):
    _write(f"{scratch}/land/person/a.json", "\n".join(LINES) + "\n")
    df = read_source(spark, SourceSpec("p", f"{scratch}/land/person/*", "JSON"))
    rows = df.collect()
    lines = spark.createDataFrame([(t,) for t in LINES], "text string").select(classify_lines(F.col("text")).alias("k"))
    kinds = lines.agg(F.sum("k.records").alias("records"), F.sum(F.col("k.corrupt").cast("int")).alias("corrupt")).first()
    assert len(rows) == kinds.records
    corrupt = [r for r in rows if r[CORRUPT_COLUMN] is not None]
    assert len(corrupt) == kinds.corrupt
    # A malformed line is an all-null row, even when Spark parsed some fields before the error.
    assert all(r.a is None and r.b is None for r in corrupt)
    assert df.where(corrupt_flag(df)).count() == len(corrupt)


def test_glob_reads_one_level_below_and_skips_hidden(spark, scratch):
    base = f"{scratch}/land/person"
    _write(f"{base}/a.json", '{"a":1}\n')
    _write(f"{base}/b.txt", '{"a":2}\n')
    _write(f"{base}/c.json.gz", '{"a":3}\n', gz=True)
    _write(f"{base}/late/d.json", '{"a":4}\n')
    _write(f"{base}/archive/2026/e.json", '{"a":5}\n')
    _write(f"{base}/_tmp.json", '{"a":6}\n')
    _write(f"{base}/.hidden.json", '{"a":7}\n')
    _write(f"{base}/empty.json", "")
    df = read_source(spark, SourceSpec("p", f"{base}/*", "json"))
    assert sorted(r.a for r in df.collect()) == [1, 2, 3, 4]
    inventory = {os.path.basename(r.file_path): r.rows for r in file_inventory(df).collect()}
    assert inventory == {"a.json": 1, "b.txt": 1, "c.json.gz": 1, "d.json": 1}


def test_missing_source_names_the_source(spark, scratch):
    with pytest.raises(SpecError, match="people"):
        read_source(spark, SourceSpec("people", f"{scratch}/nothing/*", "json"))


def test_a_source_of_bare_nulls_keeps_their_text(spark, tmp_path):
    (tmp_path / "nulls").mkdir()
    (tmp_path / "nulls" / "a.json").write_text("null\n\nnull\n")
    rows = read_source(spark, SourceSpec("p", f"{tmp_path}/nulls/*", "json")).collect()
    assert [r[CORRUPT_COLUMN] for r in rows] == ["null", "null"]
    (tmp_path / "none").mkdir()
    (tmp_path / "none" / "a.json").write_text("\n")
    assert read_source(spark, SourceSpec("p", f"{tmp_path}/none/*", "json")).columns == []


def test_a_pattern_reads_folders_with_hidden_names_but_no_hidden_files(spark, tmp_path):
    names = ["person/a.json", "person/_x/b.json", "person/.x/c.json", "person/_d.json", "person/x/.e.json", "person/x/y/f.json", "other/g.json"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(f'{{"file": "{name}"}}\n')
    read = {r.file for r in read_source(spark, SourceSpec("p", f"{tmp_path}/person/*", "json")).collect()}
    listed = spark.createDataFrame([(n,) for n in names], "name string").where(read_pattern(F.col("name"), "person/*"))
    assert read == {r.name for r in listed.collect()} == set(names[:3])


def test_declared_format_and_schema(spark, scratch):
    spark.createDataFrame([(1, "x")], "id BIGINT, s STRING").write.parquet(f"{scratch}/p")
    df = read_source(spark, SourceSpec("p", f"{scratch}/p", "PARQUET"))
    assert df.collect()[0].s == "x"
    _write(f"{scratch}/j/a.json", '{"id": "7", "s": 3}\n')
    typed = read_source(spark, SourceSpec("j", f"{scratch}/j", "json", schema="id BIGINT, s STRING"))
    assert typed.collect()[0].s == "3"


def test_sink_naming():
    assert sink_stem(SinkSpec("ok_with_date", "raw-ok")) == "STANDARD_OK"
    assert sink_stem(SinkSpec("validation_ko", "raw-ko")) == "STANDARD_KO"
    assert sink_stem(SinkSpec("other", "mine")) == "mine"
    assert sink_stem(SinkSpec("other")) == ""


def test_save_modes_on_the_real_destination(spark, scratch):
    df = spark.createDataFrame([(i,) for i in range(5)], "i BIGINT")
    target = f"{scratch}/out/STANDARD_KO"
    os.makedirs(f"{scratch}/out/sibling")
    assert write_dataset(df, target, "json", "OVERWRITE").rows == 5
    assert write_dataset(df, target, "json", "append").status == "written"
    assert spark.read.json(target).count() == 10
    assert write_dataset(df, target, "json", "Ignore").status == "ignored"
    with pytest.raises(FileExistsError):
        write_dataset(df, target, "json", "errorifexists")
    assert spark.read.json(target).count() == 10
    write_dataset(df, target, "json", "overwrite")
    assert spark.read.json(target).count() == 5
    assert os.path.isdir(f"{scratch}/out/sibling")


def test_single_file_and_refusals(spark, scratch):
    df = spark.createDataFrame([(i,) for i in range(20)], "i BIGINT").repartition(4)
    res = write_dataset(df, f"{scratch}/single/STANDARD_KO", "json", "overwrite", single_file=True)
    assert res.target.endswith("STANDARD_KO.json") and os.path.isfile(res.target)
    assert [f for f in os.listdir(f"{scratch}/single") if not f.startswith(".")] == ["STANDARD_KO.json"]
    assert spark.read.json(res.target).count() == 20
    empty = write_dataset(df.where("i < 0"), f"{scratch}/single/EMPTY", "json", "overwrite", single_file=True)
    assert os.path.getsize(empty.target) == 0 and empty.rows == 0
    with pytest.raises(SpecError):
        write_dataset(df, f"{scratch}/single/X", "json", "append", single_file=True)
    with pytest.raises(SpecError):
        write_dataset(df, f"{scratch}/single/", "json", "overwrite")


def test_csv_takes_codes_as_text_but_refuses_nested(spark, scratch):
    flat = spark.createDataFrame([(1, ["A", "B"])], "i BIGINT, arraycoderrorbyfield ARRAY<STRING>")
    write_dataset(flat, f"{scratch}/csv/ok", "csv", "overwrite", {"header": "true"})
    assert spark.read.option("header", "true").csv(f"{scratch}/csv/ok").first()[1] == "A, B"
    nested = flat.withColumn("tags", F.array(F.lit("x")))
    res = write_dataset(nested, f"{scratch}/csv/bad", "csv", "overwrite")
    assert res.status == "failed" and not os.path.exists(f"{scratch}/csv/bad")


# Made-up line shapes a landing file can hold, valid and malformed.
SHAPES = [
    '{"a":1}', '{"a":"x","b":[1,2]}', "{}}", '{"a":2} junk', '{"a":3}{"a":4}', '[{"a":5},{"a":6}]', "[]",
    "[1,2]", "[null]", '{"a":', "hello", "42", "null", "true", '"q"', "", "   ", "{", '  "a": 7,', "}",
    '{"a": {"c": [1, {"d": 2}]}}', '[{"a":1}, 3]',
]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.sampled_from(SHAPES), min_size=1, max_size=30))
def test_line_classifier_agrees_with_the_reader(spark, tmp_path_factory, lines):
    folder = tmp_path_factory.mktemp("lines")
    with open(folder / "f.json", "w") as f:
        f.write("\n".join(lines) + "\n")
    kinds = spark.createDataFrame([(t,) for t in lines], "text string").select(
        classify_lines(F.col("text")).alias("k")).agg(
        F.sum("k.records").alias("records"), F.sum(F.col("k.corrupt").cast("int")).alias("corrupt")).first()
    try:
        df = read_source(spark, SourceSpec("p", str(folder / "f.json"), "json"))
    except Exception:
        assert kinds.records == 0  # nothing to infer a schema from
        return
    rows = df.collect()
    assert len(rows) == kinds.records
    if CORRUPT_COLUMN in df.columns:
        # Without any other malformed line, a bare null reads as an all-null row and Spark adds
        # no corrupt-record column, so the corrupt counts are compared only when it exists.
        assert sum(1 for r in rows if r[CORRUPT_COLUMN] is not None) == kinds.corrupt
