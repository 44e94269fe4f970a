"""``add_fields``: add computed columns named in a spec.

Each entry is ``{"name": column, "function": registered name}``.  Names that differ
only in case are one column (Spark resolves names case-insensitively): the last
entry gives its spelling and value, the first gives its position.  A column that
already exists is replaced in place.  An unknown function gives a null STRING
column, so formats that refuse an untyped null column can still be written.
All new columns are added in one projection.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgate.context import RunContext
from flowgate.functions.field_functions import field_function


def resolve_fields(fields: Iterable[dict], ctx: RunContext) -> dict[str, tuple[str, Column]]:
    """Merge entries by lower-cased name: ``{lower: (spelling, expression)}`` in first-seen order."""
    merged: dict[str, tuple[str, Column]] = {}
    for entry in fields:
        name, function = entry["name"], entry["function"]
        fn = ctx.functions.get(function) or field_function(function)
        if fn is None:
            ctx.warn(f"unknown field function {function!r} gives null text in column {name!r}")
            expr = F.lit(None).cast("string")
        else:
            expr = fn(ctx)
        merged[name.lower()] = (name, expr)
    return merged


def add_fields(df: DataFrame, fields: Iterable[dict], ctx: RunContext | None = None) -> DataFrame:
    """Return ``df`` with the spec's fields added or replaced in one ``select``."""
    ctx = ctx or RunContext()
    merged = resolve_fields(fields, ctx)
    if not merged:
        return df
    out: list[Column] = []
    used: set[str] = set()
    for c in df.columns:
        key = c.lower()
        if key in merged and key not in used:
            name, expr = merged[key]
            out.append(expr.alias(name))
            used.add(key)
        elif key not in merged:
            out.append(F.col(f"`{c}`"))
    out.extend(expr.alias(name) for key, (name, expr) in merged.items() if key not in used)
    return df.select(*out)
