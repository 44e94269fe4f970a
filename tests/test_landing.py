"""The landing area rebuilt from the upload log, and the jobs that read it."""

from __future__ import annotations

import gzip
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from flowgate.jobs import landing_jobs
from flowgate.operators.validation import STANDARD_CHECKS, with_outcome
from flowgate.plans import dataflow
from flowgate.sinks.writers import write_dataset
from flowgate.sources.landing import classify_lines, present_files, read_pattern


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW uploads AS SELECT * FROM read_parquet('{data_dir}/uploads.parquet')")
    con.execute(f"CREATE VIEW upload_lines AS SELECT * FROM read_parquet('{data_dir}/upload_lines.parquet')")
    return con.execute(sql).fetchall()


def _present(data_dir):
    return _duck(data_dir, """
        SELECT file_name, upload_id, compression FROM (
          SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, upload_id DESC) rk FROM uploads)
        WHERE rk = 1 AND deleted_at IS NULL""")


def _reads(name: str) -> bool:
    if not name.startswith("person/"):
        return False
    parts = name[len("person/"):].split("/")
    return len(parts) <= 2 and not parts[-1].startswith(("_", ".")) and parts[-1] != ""


@pytest.mark.parametrize("folder", ["tiny", "small"])
def test_landed_files_hold_their_latest_upload(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    root = landing_jobs.landing_root(spark, data_dir).removeprefix("file:")
    lines = Counter()
    for upload_id, line_no, text in _duck(data_dir, "SELECT upload_id, line_no, text FROM upload_lines ORDER BY 1, 2"):
        lines[upload_id] += 0
    by_upload = {}
    for upload_id, line_no, text in _duck(data_dir, "SELECT upload_id, line_no, text FROM upload_lines ORDER BY 1, 2"):
        by_upload.setdefault(upload_id, []).append(text)
    for name, upload_id, compression in _present(data_dir):
        with open(f"{root}/{name}", "rb") as f:
            data = f.read()
        if compression == "gzip":
            data = gzip.decompress(data)
        expected = "".join(t + "\n" for t in by_upload.get(upload_id, []))
        assert data.decode("utf-8") == expected, name


@pytest.mark.parametrize("folder", ["tiny", "small", "odd"])
def test_glob_files_follow_the_pattern_rule(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = {n for n, _u, _c in _present(data_dir) if _reads(n)}
    assert {r.file_name for r in landing_jobs.glob_files(spark, data_dir).collect()} == want


def test_scan_counts_equal_line_classification(spark, small):
    present = present_files(spark.read.parquet(f"{small}/uploads.parquet")).where(
        read_pattern(F.col("file_name"), "person/*"))
    lines = spark.read.parquet(f"{small}/upload_lines.parquet").join(present.select("upload_id"), "upload_id")
    kinds = lines.select(classify_lines(F.col("text")).alias("k")).agg(
        F.sum("k.records").alias("records"), F.sum(F.col("k.corrupt").cast("int")).alias("corrupt")).first()
    scanned = landing_jobs.scan_json(spark, small)
    assert scanned.count() == kinds.records
    assert landing_jobs.corrupt_records(spark, small).count() == kinds.corrupt
    assert landing_jobs.corrupt_lines(spark, small).count() == kinds.corrupt
    per_file = landing_jobs.rejection_rate_by_file(spark, small).agg(F.sum("rows"), F.sum("corrupt")).first()
    assert tuple(per_file) == (kinds.records, kinds.corrupt)


def test_a_run_that_loses_one_side_fails(spark, tiny, monkeypatch):
    def only_accepted(df, target, *args, **kwargs):
        if target.endswith("STANDARD_KO"):
            raise OSError("no space left")
        return write_dataset(df, target, *args, **kwargs)

    monkeypatch.setattr(dataflow, "write_dataset", only_accepted)
    for job in (landing_jobs.person_ingest_run, landing_jobs.results_read):
        with pytest.raises(dataflow.RunFailed, match="no space left"):
            job(spark, tiny)
    assert {r.stem: r.status for r in landing_jobs.run_audit(spark, tiny).collect()} == {"STANDARD_OK": "written", "STANDARD_KO": "failed"}


def test_ingest_run_routes_every_row_once(spark, small):
    result = landing_jobs.person_ingest_run(spark, small)
    scanned = landing_jobs.scan_json(spark, small)
    judged = with_outcome(scanned, STANDARD_CHECKS).select("outcome", "codes", "name", "age", "office", "email",
                                                           "_corrupt_record")
    assert Counter(map(tuple, result.collect())) == Counter(map(tuple, judged.collect()))
    read = landing_jobs.results_read(spark, small)
    assert Counter((r.side, r.name, r.age, r.office, r.email, r.error_text) for r in read.collect()) == Counter(
        (r.outcome, r.name, r.age, r.office, r.email, r.codes) for r in result.collect())


def test_audit_and_reconciliation(spark, small):
    audit = {r.stem: r for r in landing_jobs.run_audit(spark, small).collect()}
    result = Counter(r.outcome for r in landing_jobs.person_ingest_run(spark, small).collect())
    assert audit["STANDARD_OK"].rows == result["OK"] and audit["STANDARD_KO"].rows == result["KO"]
    assert audit["STANDARD_OK"].path == "${output}/events/person"
    rec = landing_jobs.output_reconciliation(spark, small).first()
    assert rec.balanced and rec.rejected_again == 0


def test_inferred_schema_of_person_files(spark, small):
    got = dict((r.column_path, r.data_type) for r in landing_jobs.inferred_schema(spark, small).collect())
    assert got["address"] == "STRUCT<city: STRING, postcode: STRING, street: STRING>"
    assert got["age"] == "BIGINT" and got["tags"] == "ARRAY<STRING>" and got["address.postcode"] == "STRING"
    assert landing_jobs.scan_json(spark, small).columns == sorted(got_key for got_key in got if "." not in got_key)


def test_file_inventory_sizes(spark, small):
    root = landing_jobs.landing_root(spark, small).removeprefix("file:")
    import os

    for r in landing_jobs.source_file_inventory(spark, small).collect():
        assert r.size_bytes == os.path.getsize(f"{root}/{r.file_name}")
        assert r.rows > 0


def test_all_stored_specs_run(spark, tiny):
    rows = landing_jobs.run_all_specs(spark, tiny).collect()
    by_key = {(r.spec_name, r.sink_name, r.path): r for r in rows}
    outcomes = Counter(r.outcome for r in landing_jobs.person_ingest_run(spark, tiny).collect())
    assert by_key[("person-standard", "raw-ok", "${output}/events/person")].rows == outcomes["OK"]
    assert by_key[("person-standard", "raw-ko", "${output}/discards/person")].rows == outcomes["KO"]
    assert by_key[("unresolved-steps", "deduped", "${output}/unresolved")].status == "skipped"
    assert by_key[("append-and-ignore", "no-stamp", None)].status == "skipped"
    assert by_key[("add-fields-overrides", "ok", "${output}/overrides")].status == "failed"
    assert not any(r.spec_name == "empty" for r in rows)
    has_contractors = any(
        r.file_name.startswith("contractor/") for r in spark.read.parquet(f"{tiny}/uploads.parquet").collect())
    if not has_contractors:
        assert {r.status for r in rows if r.spec_name == "no-rules"} == {"failed"}


def test_schema_changes_by_day_match_per_day_reads(spark, small):
    root = landing_jobs.landing_root(spark, small)
    present = _duck(small, """
        SELECT file_name, CAST(timezone('UTC', uploaded_at) AS DATE) AS day FROM (
          SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, upload_id DESC) rk FROM uploads)
        WHERE rk = 1 AND deleted_at IS NULL""")
    by_day = {}
    for name, day in present:
        if _reads(name):
            by_day.setdefault(day, []).append(f"{root}/{name}")

    def paths(schema, prefix=""):
        out = set()
        for f in schema.fields:
            if f.name == "_corrupt_record":
                continue
            out.add(prefix + f.name)
            if hasattr(f.dataType, "fields"):
                out |= paths(f.dataType, prefix + f.name + ".")
        return out

    want, previous = set(), set()
    for day in sorted(by_day):
        now = paths(spark.read.json(by_day[day]).schema)
        if not now:
            continue
        want |= {(day, p, "appeared") for p in now - previous}
        want |= {(day, p, "disappeared") for p in previous - now}
        previous = now
    got = {(r.day, r.column_path, r.change) for r in landing_jobs.schema_changes_by_day(spark, small).collect()}
    assert got == want
