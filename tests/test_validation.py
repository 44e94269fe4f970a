"""Rules, the accepted/rejected split, and the shape of the plan."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowgate.context import RunContext, SpecError
from flowgate.functions.rules import register_rule, unregister_rule
from flowgate.operators.validation import CODES_COLUMN, STANDARD_CHECKS, Check, validate, with_outcome

SCHEMA = "id BIGINT, s STRING, n BIGINT, d DOUBLE, b BOOLEAN, tags ARRAY<STRING>, address STRUCT<city: STRING>"

# Made-up values covering nulls, blanks, white space other than U+0020, NaN and nested values.
ROWS = [
    (1, None, None, None, None, None, None),
    (2, "", 0, 0.0, False, [], {"city": None}),
    (3, "   ", -1, math.nan, True, ["a"], {"city": ""}),
    (4, "\t", 999, 1.5, False, [None], {"city": " "}),
    (5, "\n", 1, -0.0, True, ["x", "x"], {"city": "Lotor"}),
    (6, " ", 2, 2.0, None, None, {"city": "\t"}),
    (7, " x ", 3, 3.0, False, ["b"], {"city": "a b"}),
]


@pytest.fixture(scope="module")
def sample(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _failing_ids(df, checks):
    rejected = validate(df, checks).rejected
    return sorted(r.id for r in rejected.select("id").collect())


def test_not_null_fails_only_on_null(sample):
    assert _failing_ids(sample, [Check("s", "notNull")]) == [1]
    assert _failing_ids(sample, [Check("d", "notNull")]) == [1]
    assert _failing_ids(sample, [Check("tags", "notNull")]) == [1, 6]
    assert _failing_ids(sample, [Check("address", "notNull")]) == [1]


def test_not_empty_fails_on_null_empty_and_spaces_only(sample):
    assert _failing_ids(sample, [Check("s", "notEmpty")]) == [1, 2, 3]
    assert _failing_ids(sample, [Check("n", "notEmpty")]) == [1]
    assert _failing_ids(sample, [Check("b", "notEmpty")]) == [1, 6]


def test_nested_field_null_parent_fails(sample):
    assert _failing_ids(sample, [Check("address.city", "notNull")]) == [1, 2]
    assert _failing_ids(sample, [Check("address.city", "notEmpty")]) == [1, 2, 3, 4]
    codes = validate(sample, [Check("address.city", "notEmpty"), Check("address.city", "notNull")]).rejected
    by_id = {r.id: list(r[CODES_COLUMN]) for r in codes.collect()}
    assert by_id[1] == ["ERR_ADDRESS.CITY_EMPTY", "ERR_ADDRESS.CITY_NULL"]
    assert by_id[4] == ["ERR_ADDRESS.CITY_EMPTY"]


def test_not_empty_refuses_nested_targets(sample):
    with pytest.raises(TypeError):
        validate(sample, [Check("tags", "notEmpty")])


def test_missing_field_is_an_analysis_error(sample):
    with pytest.raises(Exception):
        validate(sample, [Check("nope", "notNull")])


def test_codes_keep_declared_order_without_dedup(sample):
    checks = [Check("s", "notNull"), Check("s", "notEmpty"), Check("n", "notNull"), Check("s", "notNull")]
    rejected = validate(sample, checks).rejected
    row = rejected.where(F.col("id") == 1).first()
    assert list(row[CODES_COLUMN]) == ["ERR_S_NULL", "ERR_S_EMPTY", "ERR_N_NULL", "ERR_S_NULL"]


def test_unknown_rule_never_fails_and_field_is_not_resolved(sample):
    checks = [Check("does_not_exist", "isSomething"), Check("s", "notNull")]
    with pytest.warns(UserWarning):
        split = validate(sample, checks)
    assert split.rejected.count() == 1
    with pytest.raises(SpecError):
        validate(sample, checks, RunContext(strict=True))


def test_one_stamp_shared_by_both_sides(sample):
    ctx = RunContext()
    split = validate(sample, [Check("s", "notEmpty")], ctx)
    stamps = {r.dt for r in split.accepted.select("dt").union(split.rejected.select("dt")).distinct().collect()}
    assert len(stamps) == 1
    assert next(iter(stamps)).replace(tzinfo=None) == ctx.run_ts.replace(tzinfo=None)


def test_existing_dt_is_replaced_in_place(spark):
    df = spark.createDataFrame([(1, "old", None)], "id BIGINT, dt STRING, s STRING")
    split = validate(df, [Check("s", "notNull")])
    assert split.rejected.columns == ["id", "dt", "s", CODES_COLUMN]
    assert dict(split.rejected.dtypes)["dt"] == "timestamp"


def test_null_returning_custom_rule_counts_as_passing(sample):
    # A rule whose predicate is null for some rows must not drop them from both sides.
    register_rule("isShort", lambda c, t: F.length(c) < 2, "ERR_{FIELD}_LONG")
    try:
        split = validate(sample, [Check("s", "isShort")])
        assert split.accepted.count() + split.rejected.count() == sample.count()
    finally:
        unregister_rule("isShort")


def test_accepted_plan_has_no_exchange_or_python(spark, tiny):
    records = spark.read.parquet(f"{tiny}/person_records.parquet")
    plan = validate(records, STANDARD_CHECKS).accepted._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    assert "IsNotNull(age)" in plan and "IsNotNull(name)" in plan


values = st.one_of(st.none(), st.sampled_from(["", " ", "  ", "\t", "a", " a ", " "]))
ages = st.one_of(st.none(), st.integers(-1, 999))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(values, ages, values), min_size=0, max_size=25))
def test_split_is_a_partition_of_the_input(spark, rows):
    df = spark.createDataFrame(rows, "office STRING, age BIGINT, name STRING")
    split = validate(df, STANDARD_CHECKS)
    ok = [tuple(r) for r in split.accepted.select("office", "age", "name").collect()]
    ko = [tuple(r) for r in split.rejected.select("office", "age", "name").collect()]
    assert sorted(ok + ko, key=repr) == sorted(rows, key=repr)
    assert validate(split.accepted.drop("dt"), STANDARD_CHECKS).rejected.count() == 0
    forward = {tuple(r[:3]): list(r[3]) for r in split.rejected.select("office", "age", "name", CODES_COLUMN).collect()}
    backward = validate(df, list(reversed(STANDARD_CHECKS))).rejected
    for r in backward.select("office", "age", "name", CODES_COLUMN).collect():
        assert sorted(r[3]) == sorted(forward[tuple(r[:3])])


def test_outcome_and_text_codes(sample):
    rows = with_outcome(sample, [Check("s", "notEmpty"), Check("n", "notNull")]).collect()
    by_id = {r.id: (r.outcome, r.codes) for r in rows}
    assert by_id[1] == ("KO", "ERR_S_EMPTY, ERR_N_NULL")
    assert by_id[2] == ("KO", "ERR_S_EMPTY")
    assert by_id[4] == ("OK", "")


def test_run_scoped_rules_stay_in_their_run(sample):
    from flowgate.functions.rules import column_rule, get_rule

    ctx = RunContext(rules={"isShort": column_rule("isShort", lambda c, t: F.length(c) < 2, "ERR_{FIELD}_SHORT")})
    rejected = validate(sample, [Check("s", "isShort")], ctx).rejected
    assert rejected.count() > 0
    assert get_rule("isShort") is None
    with pytest.warns(UserWarning):
        assert validate(sample, [Check("s", "isShort")]).rejected.count() == 0
