"""Field validation: split a dataset into accepted and rejected rows.

Every declared (field, rule) pair becomes a failure predicate.  A row is
rejected when any predicate holds; its ``arraycoderrorbyfield`` lists the codes
of every failed pair in declared order (field order, then rule order), with no
short circuit and no de-duplication.

The split is two filters over one lazy plan.  The accepted side filters on the
negated predicates only, so Catalyst can push ``IsNotNull`` to the scan and keep
the filter in whole-stage codegen; the error array is built for rejected rows
alone.  Predicates are wrapped in ``coalesce(p, false)`` so a rule that yields
null passes and no row can fall through both filters.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from flowgate.context import RunContext, SpecError
from flowgate.functions.rules import Rule, get_rule

CODES_COLUMN = "arraycoderrorbyfield"
STAMP_COLUMN = "dt"


@dataclass(frozen=True)
class Check:
    """One rule applied to one field, in declared order."""

    field: str
    rule: str


STANDARD_CHECKS: tuple[Check, ...] = (
    Check("office", "notEmpty"),
    Check("age", "notNull"),
    Check("name", "notNull"),
)
"""The standard person rules: office notEmpty, age notNull, name notNull."""


def checks_from_spec(validations: Iterable[dict]) -> list[Check]:
    """Flatten ``[{"field": f, "validations": [rule, ...]}, ...]`` in declared order."""
    return [Check(v["field"], r) for v in validations for r in v.get("validations", [])]


class Split(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class Failure:
    """A resolved check: its error code and its null-safe failure predicate.

    A check of array elements can fail several times; ``places`` then holds the code of every failing element.
    """

    code: str
    predicate: Column
    places: Column | None = None


def _field_type(df: DataFrame, field: str, schema=None):
    """Type of a (possibly dotted) field, resolved case-insensitively like Spark does."""
    current = schema if schema is not None else df.schema
    for part in field.split("."):
        if not isinstance(current, StructType):
            break
        matches = [f for f in current.fields if f.name.lower() == part.lower()]
        if len(matches) != 1:
            break
        current = matches[0].dataType
    else:
        return current
    # Anything unusual (arrays of structs, ambiguity, missing names) goes through Spark's analyzer.
    return df.select(F.col(field)).schema.fields[0].dataType


def _element_failure(df: DataFrame, check: Check, rule: Rule, schema: StructType) -> Failure:
    """A check of ``array[].member``: the rule applied to that member of every element, or to the elements of ``array[]``.

    Codes carry the failing element's position, counted from 0. A null array fails once, without a position, if null
    fails the rule; an empty one passes.
    """
    array, member = check.field.split("[]", 1)
    if rule.fails is None or "[]" in member:
        raise SpecError(f"rule {check.rule!r} cannot check {check.field!r}: only rules on single values reach into arrays, one array deep")
    array_type = _field_type(df, array, schema)
    if not isinstance(array_type, ArrayType):
        raise SpecError(f"{array!r} in {check.field!r} is no array but {array_type.simpleString()}")
    names = member.lstrip(".").split(".") if member else []
    value_type = _field_type(df, member.lstrip("."), array_type.elementType) if names else array_type.elementType
    code = rule.code_for(check.field)
    before, after = code.split("[]", 1)

    def value(element: Column) -> Column:
        for name in names:
            element = element[name]
        return element

    def fails(element: Column) -> Column:
        return F.coalesce(rule.fails(value(element), value_type), F.lit(False))

    def failed_code(element: Column, place: Column) -> Column:
        return F.when(fails(element), F.concat(F.lit(f"{before}["), place.cast("string"), F.lit(f"]{after}")))

    missing = F.col(array).isNull()
    null_fails = F.coalesce(rule.fails(F.lit(None).cast(value_type), value_type), F.lit(False))
    without_place = F.when(null_fails, F.array(F.lit(code))).otherwise(F.array().cast("array<string>"))
    places = F.when(missing, without_place).otherwise(F.array_compact(F.transform(array, failed_code)))
    return Failure(code, F.when(missing, null_fails).otherwise(F.exists(array, fails)), places)


def _repeated(df: DataFrame, column: Column, within: Sequence[str], flag: str) -> DataFrame:
    """``df`` with ``flag`` true on rows whose ``column`` holds a value that other rows with equal ``within`` columns hold too."""
    names = [f"{flag}_{i}" for i in range(len(within))]
    value = f"{flag}_value"
    groups = [F.col(c).alias(name) for c, name in zip(within, names, strict=True)]
    counts = df.select(*groups, column.alias(value)).where(F.col(value).isNotNull()).groupBy(*names, value).agg(F.count(F.lit(1)).alias(flag))
    repeated = counts.where(F.col(flag) > 1).withColumn(flag, F.lit(True))
    same = column == F.col(value)
    for c, name in zip(within, names, strict=True):
        same = same & F.col(c).eqNullSafe(F.col(name))
    return df.join(repeated, same, "left").drop(*names, value)


def prepare(
    df: DataFrame, checks: Sequence[Check], ctx: RunContext | None = None
) -> tuple[DataFrame, list[Failure], list[str]]:
    """Resolve ``checks`` against ``df``.

    Returns the frame to filter (with helper columns for lookup rules), the
    failures in declared order, and the helper column names to drop afterwards.
    Unknown rules are skipped with a warning and their field is never resolved.
    """
    ctx = ctx or RunContext()
    failures: list[Failure] = []
    helpers: list[str] = []
    schema = df.schema if checks else None
    for check in checks:
        rule = get_rule(check.rule, ctx.rules)
        if rule is None:
            ctx.warn(f"unknown rule {check.rule!r} on field {check.field!r} never fails")
            continue
        if "[]" in check.field:
            failures.append(_element_failure(df, check, rule, schema))
            continue
        column = F.col(check.field)
        if rule.lookup is not None:
            flag = f"__known_{uuid.uuid4().hex[:12]}"
            key = f"{flag}_key"
            keys = (
                rule.lookup.keys.select(rule.lookup.normalize(F.col(rule.lookup.key_column)).alias(key))
                .where(F.col(key).isNotNull())
                .distinct()
                .withColumn(flag, F.lit(True))
            )
            df = df.join(keys, rule.lookup.normalize(column) == F.col(key), "left").drop(key)
            helpers.append(flag)
            predicate = column.isNotNull() & F.col(flag).isNull()
        elif rule.within is not None:
            flag = f"__repeated_{uuid.uuid4().hex[:12]}"
            df = _repeated(df, column, rule.within, flag)
            helpers.append(flag)
            predicate = F.col(flag)
        else:
            predicate = rule.fails(column, _field_type(df, check.field, schema))
        failures.append(Failure(rule.code_for(check.field), F.coalesce(predicate, F.lit(False))))
    return df, failures, helpers


def any_failed(failures: Sequence[Failure]) -> Column:
    """True when at least one check fails (false when there are no checks)."""
    result = F.lit(False)
    for f in failures:
        result = result | f.predicate
    return result


def error_codes(failures: Sequence[Failure]) -> Column:
    """Array of the failed codes, in declared order, repeats kept."""
    if not failures:
        return F.array().cast("array<string>")
    if any(f.places is not None for f in failures):
        none = F.array().cast("array<string>")
        return F.flatten(F.array(*[f.places if f.places is not None else F.when(f.predicate, F.array(F.lit(f.code))).otherwise(none) for f in failures]))
    return F.array_compact(F.array(*[F.when(f.predicate, F.lit(f.code)) for f in failures]))


def error_text(failures: Sequence[Failure], sep: str = ", ") -> Column:
    """The failed codes joined by ``sep``; ``""`` when none failed."""
    if not failures:
        return F.lit("")
    if any(f.places is not None for f in failures):
        return F.array_join(error_codes(failures), sep)
    return F.concat_ws(sep, *[F.when(f.predicate, F.lit(f.code)) for f in failures])


def validate(
    df: DataFrame,
    checks: Sequence[Check],
    ctx: RunContext | None = None,
    *,
    codes_column: str = CODES_COLUMN,
    stamp_column: str = STAMP_COLUMN,
) -> Split:
    """Split ``df`` into accepted and rejected rows under ``checks``.

    Accepted rows keep their input columns and get ``stamp_column`` (the run
    time); rejected rows also carry ``codes_column`` before the stamp.  An input
    column with either name is replaced in place.  Each input row lands in
    exactly one side, repeats kept.
    """
    ctx = ctx or RunContext()
    prepared, failures, helpers = prepare(df, checks, ctx)
    failed = any_failed(failures)
    accepted = prepared.where(~failed).drop(*helpers).drop(codes_column).withColumn(stamp_column, ctx.stamp())
    rejected = (
        prepared.where(failed)
        .withColumn(codes_column, error_codes(failures))
        .drop(*helpers)
        .withColumn(stamp_column, ctx.stamp())
    )
    return Split(accepted, rejected)


def replay(rejected: DataFrame, checks: Sequence[Check], ctx: RunContext | None = None) -> DataFrame:
    """Rejected rows that pass ``checks``, with their original codes and run time."""
    prepared, failures, helpers = prepare(rejected, checks, ctx)
    return prepared.where(~any_failed(failures)).drop(*helpers)


def with_outcome(
    df: DataFrame,
    checks: Sequence[Check],
    ctx: RunContext | None = None,
    *,
    outcome_column: str = "outcome",
    codes_column: str = "codes",
) -> DataFrame:
    """Every row of ``df`` with ``outcome`` ('OK' or 'KO') and its codes as text.

    One pass, no split: the form used by reports and by run results.
    """
    prepared, failures, _ = prepare(df, checks, ctx)
    return prepared.select(
        F.when(any_failed(failures), F.lit("KO")).otherwise(F.lit("OK")).alias(outcome_column),
        error_text(failures).alias(codes_column),
        *[F.col(c) for c in df.columns],
    )
