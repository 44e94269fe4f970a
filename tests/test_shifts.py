"""Runs compared over time: a planted jump is reported, normal variation isn't, and a repeated run counts once."""

from __future__ import annotations

from datetime import datetime, timedelta

from flowgate.operators.validation import Check
from flowgate.reports.shifts import record_runs, rejection_shifts


def test_only_the_planted_jump_is_reported(spark, tmp_path):
    # Made-up runs of 400 rows, of which about a tenth lack x; the eighth run lacks twice as many. y is hardly ever missing.
    lacking = [40, 48, 35, 44, 31, 42, 46, 80, 39, 50]
    rows = [
        (run, datetime(2026, 1, 1) + timedelta(days=run), None if i < lacking[run] else 1, None if i == 0 else 1)
        for run in range(10) for i in range(400)
    ]
    df = spark.createDataFrame(rows, "run int, at timestamp, x int, y int")
    checks = [Check("x", "notNull"), Check("y", "notNull")]
    # Recorded in two parts, out of order and partly twice.
    for part in ("run >= 5", "run < 6", "run = 9"):
        record_runs(df.where(part), "run", "at", checks, f"{tmp_path}/audit")
    found = {(r.run, r.code): r for r in rejection_shifts(spark, "run", "int", f"{tmp_path}/audit").collect()}
    assert len(found) == 20 and all(r.rows == 400 for r in found.values())
    assert [run for run in range(10) if found[run, "ERR_X_NULL"].changed] == [7]
    assert found[0, "ERR_X_NULL"].earlier_share is None and found[0, "ERR_X_NULL"].changed is None
    assert {found[run, "ERR_Y_NULL"].changed for run in range(10)} == {None}
    assert found[3, "ERR_X_NULL"].failed == lacking[3] and found[3, "ERR_X_NULL"].earlier_share == sum(lacking[:3]) / 1200


def test_files_do_not_grow_in_number_with_the_runs(spark, tmp_path):
    rows = spark.range(400).selectExpr("id % 40 AS run", "timestamp_seconds(id % 40) AS started", "CAST(id AS string) AS name")
    for _ in range(2):
        record_runs(rows, "run", "started", [Check("name", "notNull")], f"{tmp_path}/audit")
    assert len(list(tmp_path.glob("audit/**/part-*"))) == 2
    assert {(r.run, r.rows) for r in rejection_shifts(spark, "run", "bigint", f"{tmp_path}/audit").collect()} == {(run, 10) for run in range(40)}
