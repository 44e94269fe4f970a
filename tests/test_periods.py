"""Values as of a day: brute force over random periods, overlaps and open ends."""

from __future__ import annotations

import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F

from flowgate.operators.periods import add_as_of

DAY = date(2026, 1, 1)


def _as_of(periods, key, day):
    """The value of the last begun of the periods that hold; made-up periods never begin on one day twice."""
    holding = [(start or date.min, name) for k, start, end, name in periods if key and k == key and day and (start or date.min) <= day and not _ended(periods, k, start, end, day)]
    return max(holding)[1] if holding else None


def _ended(periods, key, start, end, day):
    later = [s for k, s, e, _ in periods if k == key and s and s > (start or date.min) and (e is None or e >= s)]
    return end is not None and end < day or any(s <= day for s in later)


def test_matches_brute_force_without_a_nested_loop(spark):
    rng = random.Random(2)
    periods = {}
    for i in range(120):
        start = rng.choice([None, *[DAY + timedelta(days=rng.randrange(-900, 900))] * 6])
        end = rng.choice([None, (start or DAY) + timedelta(days=rng.randrange(-5, 400))])
        periods[rng.choice("abcdefgh"), start] = (end, f"name {i}")
    periods = [(key, start, end, name) for (key, start), (end, name) in periods.items()]
    rows = [(i, rng.choice(["a", "a", "b", "c", "h", "z", None]), rng.choice([None, *[DAY + timedelta(days=rng.randrange(-1500, 1500))] * 9])) for i in range(600)]
    df = spark.createDataFrame(rows, "id int, k string, day date")
    known = spark.createDataFrame(periods, "k string, start date, finish date, name string")
    found = add_as_of(df, known, "k", "k", "day", "start", "finish", ["name"])
    assert found.columns == ["id", "k", "day", "name"]
    assert Counter(map(tuple, found.collect())) == Counter((i, k, day, _as_of(periods, k, day)) for i, k, day in rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_days_of_timestamps_are_utc_and_empty_periods_lose_no_row(spark):
    late = datetime(2026, 3, 31, 23, 59, 59, tzinfo=UTC)
    df = spark.createDataFrame([("a", late), ("a", late + timedelta(seconds=1))], "k string, at timestamp")
    schema = "k string, start date, finish date, name string"
    known = spark.createDataFrame([("A", None, date(2026, 3, 31), "old"), ("A", date(2026, 4, 1), None, "new")], schema)
    assert [r.name for r in add_as_of(df, known, "k", "k", "at", "start", "finish", ["name"], F.upper).orderBy("at").collect()] == ["old", "new"]
    assert [r.name for r in add_as_of(df, spark.createDataFrame([], schema), "k", "k", "at", "start", "finish", ["name"]).collect()] == [None, None]
