"""Validation rules.

A rule turns one field into a *failure predicate*: a Boolean column that is true
when the row breaks the rule.  Predicates stay plain Catalyst expressions, so the
accepted-row filter is pushed to the scan and kept inside whole-stage codegen.

Built-in rules:

* ``notNull``  fails when the value is null.  ``""``, ``0``, ``false``, NaN, empty
  arrays and structs with null members all pass.  Code ``ERR_<FIELD>_NULL``.
* ``notEmpty`` fails on text that is null, ``""`` or made only of U+0020 spaces;
  tab, newline and no-break space pass and nothing is trimmed.  Numbers,
  booleans, dates and timestamps fail only when null.  Arrays, maps and structs
  are not valid targets.  Code ``ERR_<FIELD>_EMPTY``.

``<FIELD>`` is the field as written in the spec, upper-cased, dots kept
(``ERR_ADDRESS.CITY_NULL``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

Predicate = Callable[[Column, DataType], Column]


@dataclass(frozen=True)
class Rule:
    """A named check.

    ``fails(column, data_type)`` returns the failure predicate.  ``code`` is a
    template where ``{FIELD}`` is replaced by the upper-cased field name.  A
    lookup rule (``lookup`` set) instead compares the field with a lookup
    table; see :func:`register_lookup_rule`.  A uniqueness rule (``within`` set)
    compares it with the other rows; see :func:`unique_rule`.
    """

    name: str
    code: str
    fails: Predicate | None = None
    lookup: Lookup | None = None
    within: tuple[str, ...] | None = None

    def code_for(self, field: str) -> str:
        return self.code.replace("{FIELD}", field.upper()).replace("{field}", field)


@dataclass(frozen=True)
class Lookup:
    """Membership test against the key column of a lookup DataFrame.

    ``normalize`` is applied to the checked field and to the keys alike.  A null
    field passes; a non-null field whose normal form is not a key fails.
    """

    keys: DataFrame
    key_column: str
    normalize: Callable[[Column], Column]


def _not_null(c: Column, _t: DataType) -> Column:
    return c.isNull()


def _not_empty(c: Column, t: DataType) -> Column:
    if isinstance(t, (ArrayType, MapType, StructType)):
        raise TypeError(f"notEmpty cannot check a {t.simpleString()} field")
    if isinstance(t, StringType):
        # Spark's trim removes U+0020 only, so tab and no-break space count as content.
        return c.isNull() | (F.trim(c) == F.lit(""))
    return c.isNull()


_RULES: dict[str, Rule] = {
    "notNull": Rule("notNull", "ERR_{FIELD}_NULL", fails=_not_null),
    "notEmpty": Rule("notEmpty", "ERR_{FIELD}_EMPTY", fails=_not_empty),
}

BUILTIN_RULES = frozenset(_RULES)


def column_rule(name: str, fails: Predicate, code: str) -> Rule:
    """A rule whose ``fails(column, data_type)`` returns the failure predicate.

    A predicate that yields null counts as passing, never as both passing and failing.
    """
    return Rule(name, code, fails=fails)


def lookup_rule(
    name: str,
    keys: DataFrame,
    key_column: str,
    code: str,
    normalize: Callable[[Column], Column] = lambda c: c,
) -> Rule:
    """A rule that fails when a non-null field matches no key of ``keys``.

    The check runs as a left join against the distinct normalised keys, so the
    lookup table may be of any size; Spark broadcasts it when its measured size
    allows and shuffles otherwise.
    """
    return Rule(name, code, lookup=Lookup(keys, key_column, normalize))


def unique_rule(name: str, within: Sequence[str], code: str) -> Rule:
    """A rule that fails every row whose value another row with equal ``within`` columns holds too.

    Null passes, and any difference makes values different. All input rows are compared, whatever other rules say
    of them. The rows are joined with the repeated values alone, each of which is counted before the shuffle, so a value that
    fills much of the data costs one row for each partition.
    """
    return Rule(name, code, within=tuple(within))


def register_unique_rule(name: str, within: Sequence[str], code: str) -> Rule:
    """Make a uniqueness rule (see :func:`unique_rule`) available to every spec of the session."""
    rule = _RULES[name] = unique_rule(name, within, code)
    return rule


def register_rule(name: str, fails: Predicate, code: str) -> Rule:
    """Make a column rule (see :func:`column_rule`) available to every spec of the session."""
    rule = _RULES[name] = column_rule(name, fails, code)
    return rule


def register_lookup_rule(
    name: str,
    keys: DataFrame,
    key_column: str,
    code: str,
    normalize: Callable[[Column], Column] = lambda c: c,
) -> Rule:
    """Make a lookup rule (see :func:`lookup_rule`) available to every spec of the session."""
    rule = _RULES[name] = lookup_rule(name, keys, key_column, code, normalize)
    return rule


def unregister_rule(name: str) -> None:
    if name in BUILTIN_RULES:
        raise ValueError(f"cannot remove built-in rule {name}")
    _RULES.pop(name, None)


def get_rule(name: str, extra: dict | None = None) -> Rule | None:
    """The rule of that exact name (case matters), from ``extra`` first, or None when unknown."""
    if extra and name in extra:
        return extra[name]
    return _RULES.get(name)


def known_rules() -> frozenset[str]:
    return frozenset(_RULES)
