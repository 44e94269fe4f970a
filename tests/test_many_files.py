"""Landing folders of many small files. All names and lines are made up for the tests."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flowgate.operators.validation import STANDARD_CHECKS
from flowgate.sources import fs, landing
from flowgate.sources.inference import per_file_schemas
from flowgate.sources.readers import SourceSpec, read_source
from flowgate.streaming.arrival import latest_counts, run_rejection_counts


def most_tasks(spark, group, work):
    """The number of tasks of the largest stage that ``work`` starts."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        work()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    return max(tracker.getStageInfo(s).numTasks for s in stages)


def test_a_source_of_many_files_is_listed_in_few_tasks(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    folder = Path(scratch) / "many"
    folder.mkdir(parents=True)
    for i in range(8 * cores + 40):
        (folder / f"{i}.json").write_text('{"a": 1}\n')
    before = spark.conf.get(fs.LISTING_TASKS)
    source = SourceSpec("many", f"{folder}/*", "json", "a long")
    assert most_tasks(spark, "listing", lambda: read_source(spark, source)) <= 4 * cores
    assert spark.conf.get(fs.LISTING_TASKS) == before


@pytest.mark.parametrize("by_tasks", [True, False])
def test_landed_files_hold_their_lines_in_order(spark, scratch, monkeypatch, by_tasks):
    monkeypatch.setattr(landing, "_tasks_can_write", lambda folder: by_tasks)
    files = spark.createDataFrame(
        [(1, "a/x y%20.json", None), (2, "a/b/z.json.gz", "gzip"), (3, "a/none.json", None), (4, "none.gz", "gzip")],
        "upload_id long, file_name string, compression string")
    lines = spark.range(300).select(
        (F.col("id") % 2 + 1).alias("upload_id"), (300 - F.col("id")).cast("int").alias("line_no"), F.concat(F.lit("é"), "id").alias("text"))
    root = Path(scratch) / "landed"
    landing.land_files(spark, files, lines, str(root))
    expected = ["".join(f"é{i}\n" for i in range(299, -1, -1) if i % 2 == odd).encode() for odd in (0, 1)]
    assert (root / "a/x y%20.json").read_bytes() == expected[0]
    assert gzip.decompress((root / "a/b/z.json.gz").read_bytes()) == expected[1]
    assert (root / "a/none.json").read_bytes() == b"" == gzip.decompress((root / "none.gz").read_bytes())
    assert len([f for f in root.rglob("*") if f.is_file() and not f.name.endswith(".crc")]) == 4


def test_schemas_by_file_are_inferred_from_few_written_files(spark, scratch, monkeypatch):
    lines = spark.range(400, numPartitions=40).select(
        (F.col("id") % 10).cast("string").alias("file"), F.concat(F.lit('{"a'), F.col("id") % 10, F.lit('": 1}')).alias("text"))
    written, delete = [], fs.delete_own

    def count_and_delete(session, path):
        written.extend(Path(path.removeprefix("file:")).glob("batch=*/part-*"))
        delete(session, path)

    monkeypatch.setattr(fs, "delete_own", count_and_delete)
    schemas = per_file_schemas(spark, lines, f"{scratch}/schemas", files_per_job=2)
    assert {file: schema.names for file, schema in schemas.items()} == {str(i): [f"a{i}"] for i in range(10)}
    assert 0 < len(written) <= 10


def test_a_backlog_of_small_files_is_taken_in_one_micro_batch(spark, scratch):
    folder = Path(scratch) / "backlog"
    folder.mkdir()
    for i in range(1100):
        (folder / f"{i}.json").write_text('{"name": "a", "age": 1}\n')
    counts = f"{scratch}/counts"
    run_rejection_counts(spark, f"{folder}/*", "name string, age long, office string, _corrupt_record string", STANDARD_CHECKS, counts, f"{scratch}/checkpoint")
    assert [(r.code, r.rows) for r in latest_counts(spark, counts).collect()] == [("ERR_OFFICE_EMPTY", 1100)]
    assert len(fs.list_dir(spark, counts)) == 1
