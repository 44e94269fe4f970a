"""Jobs whose result must equal another computation exactly."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from flowgate.jobs import delivery, record_checks


def test_csv_export_reads_back_exactly(spark, small):
    back = delivery.rejected_csv_export(spark, small).collect()
    rejected = record_checks.rejected_records(spark, small).select(
        "batch_id", "name", "age", "office", "email", F.array_join("arraycoderrorbyfield", ", ").alias("error_text"))
    assert Counter(map(tuple, back)) == Counter(map(tuple, rejected.collect()))


def test_json_sink_round_trip_keeps_values(spark, small):
    back = delivery.json_round_trip(spark, small).drop("dt", "landed_at", "updated_at").collect()
    rejected = record_checks.rejected_records(spark, small).drop("dt", "landed_at", "updated_at").collect()

    def key(r):
        return tuple(str(v) for v in r)

    assert Counter(map(key, back)) == Counter(map(key, rejected))
