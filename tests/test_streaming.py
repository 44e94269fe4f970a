"""On-arrival ingestion: each file once, restarts, replays and running counts."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from flowgate.operators.validation import STANDARD_CHECKS
from flowgate.results import read_output
from flowgate.streaming.arrival import (
    ArrivalOutputs,
    _handle_batch,
    latest_counts,
    read_audit,
    run_on_arrival,
    run_rejection_counts,
)

SCHEMA = "name STRING, age BIGINT, office STRING, _corrupt_record STRING"
OK_SCHEMA = SCHEMA + ", dt TIMESTAMP"
KO_SCHEMA = SCHEMA + ", arraycoderrorbyfield ARRAY<STRING>, dt TIMESTAMP"


def _put(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    tmp = path + ".part"
    with open(tmp, "w") as f:
        f.write(text)
    os.replace(tmp, path)


def test_each_file_is_taken_once_across_restarts(spark, scratch):
    land = f"{scratch}/land"
    out = ArrivalOutputs(f"{scratch}/ok", f"{scratch}/ko", f"{scratch}/audit")
    pattern = f"{land}/person/*"
    # Invented person lines.
    _put(f"{land}/person/a.json", '{"name":"Ana","age":30,"office":"X1"}\n{"name":"Bo","office":"X1"}\n')
    run_on_arrival(spark, pattern, SCHEMA, STANDARD_CHECKS, out, f"{scratch}/ck")
    run_rejection_counts(spark, pattern, SCHEMA, STANDARD_CHECKS, f"{scratch}/counts", f"{scratch}/ck2")
    _put(f"{land}/person/a.json", '{"name":"Replaced","age":1,"office":"Z"}\n')
    _put(f"{land}/person/late/b.json", '{"name":"Cy","age":"old","office":" "}\n42\n')
    _put(f"{land}/person/empty.json", "")
    run_on_arrival(spark, pattern, SCHEMA, STANDARD_CHECKS, out, f"{scratch}/ck")
    run_rejection_counts(spark, pattern, SCHEMA, STANDARD_CHECKS, f"{scratch}/counts", f"{scratch}/ck2")
    run_on_arrival(spark, pattern, SCHEMA, STANDARD_CHECKS, out, f"{scratch}/ck")

    ok = read_output(spark, out.ok, OK_SCHEMA, recursive=True).collect()
    ko = read_output(spark, out.ko, KO_SCHEMA, recursive=True).collect()
    assert [r.name for r in ok] == ["Ana"]
    assert sorted((r.name, tuple(r.arraycoderrorbyfield)) for r in ko if r.name) == [
        ("Bo", ("ERR_AGE_NULL",)), ("Cy", ("ERR_OFFICE_EMPTY", "ERR_AGE_NULL"))]
    corrupt = [r for r in ko if r._corrupt_record is not None]
    assert sorted(r._corrupt_record for r in corrupt) == ['42', '{"name":"Cy","age":"old","office":" "}']
    assert sorted((r.name or "", r.age, r.office) for r in corrupt) == [("", None, None), ("Cy", None, " ")]

    audit = {os.path.basename(r.file_path): (r.rows, r.accepted, r.rejected, r.batch)
             for r in read_audit(spark, out.audit).collect()}
    assert audit == {"a.json": (2, 1, 1, 0), "b.json": (2, 0, 2, 1), "empty.json": (0, 0, 0, 1)}

    counts = {r.code: r.rows for r in latest_counts(spark, f"{scratch}/counts").collect()}
    assert counts == {"ERR_AGE_NULL": 3, "ERR_OFFICE_EMPTY": 2, "ERR_NAME_NULL": 1}


def test_a_file_with_an_old_date_is_read_and_audited(spark, scratch):
    out = ArrivalOutputs(f"{scratch}/ok", f"{scratch}/ko", f"{scratch}/audit")
    # Invented person lines; the second file was last changed long before the first one.
    for name, age_days in (("new", 0), ("old", 400)):
        _put(f"{scratch}/land/{name}.json", f'{{"name":"{name}","age":3,"office":"X"}}\n')
        changed = time.time() - age_days * 86400
        os.utime(f"{scratch}/land/{name}.json", (changed, changed))
        run_on_arrival(spark, f"{scratch}/land/*", SCHEMA, STANDARD_CHECKS, out, f"{scratch}/ck")
    assert {r.name for r in read_output(spark, out.ok, OK_SCHEMA, recursive=True).collect()} == {"new", "old"}
    assert {(os.path.basename(r.file_path), r.rows) for r in read_audit(spark, out.audit).collect()} == {("new.json", 1), ("old.json", 1)}


def test_audit_holds_each_file_once_when_a_backlog_takes_many_micro_batches(spark, scratch):
    out = ArrivalOutputs(f"{scratch}/ok", f"{scratch}/ko", f"{scratch}/audit")
    # Invented person lines, one to a file, and one file without any.
    for name in "abc":
        _put(f"{scratch}/land/{name}.json", f'{{"name":"{name}","age":3,"office":"X"}}\n')
    _put(f"{scratch}/land/none.json", "")
    for _ in range(2):
        run_on_arrival(spark, f"{scratch}/land/*", SCHEMA, STANDARD_CHECKS, out, f"{scratch}/ck", max_files=1)
    audit = read_audit(spark, out.audit).collect()
    assert sorted((os.path.basename(r.file_path), r.rows) for r in audit) == [("a.json", 1), ("b.json", 1), ("c.json", 1), ("none.json", 0)]
    assert len({r.batch for r in audit if r.rows}) == 3


def test_replayed_micro_batch_adds_nothing(spark, scratch):
    out = ArrivalOutputs(f"{scratch}/ok", f"{scratch}/ko", f"{scratch}/audit")
    # A made-up micro-batch: one valid and one invalid person row from one file.
    batch = spark.createDataFrame(
        [("Ana", 3, "X", None, "file:/x/a.json"), (None, None, "", None, "file:/x/a.json")],
        SCHEMA + ", source_file STRING")
    for _ in range(2):
        _handle_batch(STANDARD_CHECKS, out, batch, 7)
    assert read_output(spark, out.ok, OK_SCHEMA, recursive=True).count() == 1
    assert read_output(spark, out.ko, KO_SCHEMA, recursive=True).count() == 1
    assert read_audit(spark, out.audit).agg(F.sum("rows")).first()[0] == 2


def test_stream_equals_batch_when_files_are_only_added(spark, scratch):
    from collections import Counter

    from flowgate.operators.validation import validate
    from flowgate.sources.readers import SourceSpec, read_source

    land = f"{scratch}/land"
    out = ArrivalOutputs(f"{scratch}/ok", f"{scratch}/ko", f"{scratch}/audit")
    pattern = f"{land}/person/*"
    # Invented person lines in three files arriving in two waves, including odd lines.
    waves = [
        {"a.json": '{"name":"A","age":1,"office":"O1"}\n{"name":"B","office":""}\n\n[{"name":"C","age":3}]\n'},
        {"b.json": 'oops\n{"name":"D","age":4,"office":"O2"} tail\n', "sub/c.json": '{"age":5,"office":" "}\n'},
    ]
    for files in waves:
        for name, text in files.items():
            _put(f"{land}/person/{name}", text)
        run_on_arrival(spark, pattern, SCHEMA, STANDARD_CHECKS, out, f"{scratch}/ck")
    streamed = read_output(spark, out.ok, OK_SCHEMA, recursive=True).drop("dt").collect()
    streamed += read_output(spark, out.ko, KO_SCHEMA, recursive=True).drop("dt").collect()
    batch = validate(read_source(spark, SourceSpec("p", pattern, "json", schema=SCHEMA)), STANDARD_CHECKS)
    expected = batch.accepted.drop("dt").collect() + batch.rejected.drop("dt").collect()

    def key(r):
        d = r.asDict()
        d["arraycoderrorbyfield"] = tuple(d.get("arraycoderrorbyfield") or ())
        return tuple(sorted(d.items()))

    assert Counter(map(key, streamed)) == Counter(map(key, expected))
