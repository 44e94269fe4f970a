"""Both sides of a validation written in one pass."""

from collections import Counter

import pytest

from flowgate.jobs import landing_jobs
from flowgate.operators.validation import STANDARD_CHECKS, validate
from flowgate.sinks.split import split_rows, write_split


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_one_write_holds_both_sides(spark, tiny, tmp_path, fmt):
    records = spark.read.parquet(f"{tiny}/person_records.parquet")
    counts = write_split(records, STANDARD_CHECKS, f"{tmp_path}/out", fmt)
    split = validate(records, STANDARD_CHECKS)
    for side, rows, count in (("OK", split.accepted, counts.accepted), ("KO", split.rejected, counts.rejected)):
        found = spark.read.schema(rows.schema).format(fmt).load(f"{tmp_path}/out/outcome={side}")
        columns = ["batch_id", "name", "age", "office", *(["arraycoderrorbyfield"] if side == "KO" else [])]
        assert Counter(map(str, found.select(*columns).collect())) == Counter(map(str, rows.select(*columns).collect()))
        assert count == found.count()
    assert spark.read.format(fmt).load(f"{tmp_path}/out").count() == records.count()


def test_the_source_is_scanned_once(spark, tiny):
    plan = split_rows(spark.read.parquet(f"{tiny}/person_records.parquet"), STANDARD_CHECKS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "InMemoryTableScan" not in plan and "Exchange" not in plan


def test_single_pass_ingest_equals_the_standard_run(spark, tiny):
    runs = [Counter(map(tuple, job(spark, tiny).collect())) for job in (landing_jobs.single_pass_ingest, landing_jobs.person_ingest_run)]
    assert runs[0] == runs[1] and runs[0]
