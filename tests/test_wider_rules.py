"""Rules that compare rows with each other, and rules inside arrays."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from flowgate import RunContext, SpecError, parse_spec
from flowgate.functions.rules import lookup_rule, unique_rule
from flowgate.operators.validation import CODES_COLUMN, Check, validate, with_outcome
from flowgate.plans.dataflow import build


def test_a_unique_rule_in_a_spec_with_one_value_in_half_of_all_rows(spark):
    rng = random.Random(1)
    # Made-up deliveries; "a@b" fills half of them, and some rows lack a batch.
    rows = [(rng.choice([1, 2, None]), rng.choice(["a@b", rng.choice(["", None, "A@b", *map(str, range(40))])]), rng.choice(["x", None])) for _ in range(400)]
    rows += rows[:5]
    spec = parse_spec({"dataflows": [{
        "name": "f", "sources": [{"name": "rows", "path": ""}], "sinks": [],
        "transformations": [{"name": "v", "type": "validate_fields", "params": {"input": "rows", "validations": [
            {"field": "email", "validations": ["uniqueInBatch"]}, {"field": "name", "validations": ["notNull"]}]}}],
    }]})
    ctx = RunContext(rules={"uniqueInBatch": unique_rule("uniqueInBatch", ["batch"], "ERR_{FIELD}_REPEATED")})
    df = spark.createDataFrame(rows, "batch int, email string, name string").repartition(4)
    found = build(spark, spec.dataflows[0], ctx, {"rows": df}).datasets
    counts = Counter((batch, email) for batch, email, _ in rows)
    expected = Counter()
    for batch, email, name in rows:
        codes = [*(["ERR_EMAIL_REPEATED"] if email is not None and counts[batch, email] > 1 else []), *(["ERR_NAME_NULL"] if name is None else [])]
        expected[batch, email, name, tuple(codes)] += 1
    rejected = Counter((r.batch, r.email, r.name, tuple(r[CODES_COLUMN])) for r in found["validation_ko"].collect())
    accepted = Counter((r.batch, r.email, r.name, ()) for r in found["validation_ok"].collect())
    assert rejected + accepted == expected and accepted and all(codes for *_, codes in rejected)
    assert found["validation_ko"].columns == ["batch", "email", "name", CODES_COLUMN, "dt"]


def test_checks_reach_into_arrays_and_name_the_place(spark):
    # Made-up orders with null arrays, elements and members.
    rows = [
        ("null", None, None), ("empty", [], []), ("fine", [("X", 1)], ["a"]), ("blank", [("X", 1), (" ", None)], ["a", ""]),
        ("holes", [None, ("Y", 2), (None, 3)], [None]),
    ]
    df = spark.createDataFrame(rows, "id string, lines array<struct<city: string, n: int>>, tags array<string>")
    checks = [Check("lines[].city", "notEmpty"), Check("lines[].n", "notNull"), Check("tags[]", "notEmpty"), Check("lines", "notNull")]
    found = {r.id: r.codes for r in with_outcome(df, checks).collect()}
    assert found == {
        "null": "ERR_LINES[].CITY_EMPTY, ERR_LINES[].N_NULL, ERR_TAGS[]_EMPTY, ERR_LINES_NULL", "empty": "", "fine": "",
        "blank": "ERR_LINES[1].CITY_EMPTY, ERR_LINES[1].N_NULL, ERR_TAGS[1]_EMPTY",
        "holes": "ERR_LINES[0].CITY_EMPTY, ERR_LINES[2].CITY_EMPTY, ERR_LINES[0].N_NULL, ERR_TAGS[0]_EMPTY",
    }
    split = validate(df, checks)
    assert {r.id for r in split.accepted.collect()} == {"empty", "fine"} and split.rejected.count() == 3
    known = lookup_rule("known", df, "id", "ERR_{FIELD}_UNKNOWN")
    for check in (Check("id[].x", "notNull"), Check("lines[].a[].b", "notNull"), Check("tags[]", "known")):
        with pytest.raises(SpecError):
            validate(df, [check], RunContext(rules={"known": known}))
