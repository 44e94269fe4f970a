"""Session limits lose no rows, failures end a run that asks for it, and UTC times hold in any time zone."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from flowgate import RunContext, parse_spec, run
from flowgate.reports.quality import utc_wall_clock
from flowgate.sinks.writers import write_dataset
from flowgate.sources.landing import land_files


@pytest.fixture()
def setting(spark):
    """Session settings for one test."""
    before = {}

    def put(key, value):
        before.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield put
    for key, value in before.items():
        spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def test_single_file_and_landed_files_keep_all_rows_under_a_record_limit(spark, scratch, setting):
    setting("spark.sql.files.maxRecordsPerFile", "10")
    result = write_dataset(spark.range(25), f"{scratch}/all", "json", "overwrite", {}, single_file=True)
    assert result.rows == 25 and spark.read.json(result.target).count() == 25
    files = spark.createDataFrame([(1, "person/a.json", None)], "upload_id long, file_name string, compression string")
    lines = spark.range(25).select(F.lit(1).cast("long").alias("upload_id"), F.col("id").cast("int").alias("line_no"), F.col("id").cast("string").alias("text"))
    land_files(spark, files, lines, f"{scratch}/landing")
    assert spark.read.text(f"{scratch}/landing/person/a.json").count() == 25


def test_a_failed_write_is_reported_and_can_end_the_run(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/in")
    sinks = ",".join(
        f'{{"input": "rows", "name": "{name}", "paths": {paths}, "format": "{fmt}", "saveMode": "OVERWRITE"}}'
        for name, paths, fmt in (("bad", f'["{scratch}/out"]', "nosuchformat"), ("good", f'["{scratch}/out"]', "parquet"), ("nowhere", "[]", "json"))
    )
    spec = parse_spec(f'{{"dataflows": [{{"name": "f", "sources": [{{"name": "rows", "path": "{scratch}/in", "format": "parquet"}}], "transformations": [], "sinks": [{sinks}]}}]}}')
    with pytest.warns(UserWarning, match="no destination paths"):
        reports = {r.sink_name: r for r in run(spark, spec, RunContext())}
    assert {name: r.status for name, r in reports.items()} == {"bad": "failed", "good": "written", "nowhere": "skipped"}
    assert reports["bad"].message
    with pytest.warns(UserWarning), pytest.raises(RuntimeError, match="1 of 3 writes failed"):
        run(spark, spec, RunContext(), raise_on_failure=True)


def test_utc_times_hold_in_the_repeated_hour(spark, setting):
    setting("spark.sql.session.timeZone", "Australia/Sydney")
    seconds = [1775314800 + 1800 * i for i in range(6)]
    rows = spark.createDataFrame([(s,) for s in seconds], "s long").select("s", utc_wall_clock(F.timestamp_seconds("s")).cast("string").alias("utc"))
    assert all(r.utc == str(datetime.fromtimestamp(r.s, UTC))[:19] for r in rows.collect())
