"""Field functions: named, argument-free column builders for ``add_fields``.

Each function receives the :class:`~flowgate.context.RunContext` and returns a
``Column``.  ``current_timestamp`` is the run time, one value for the whole run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column

from flowgate.context import RunContext

FieldFunction = Callable[[RunContext], Column]

_FUNCTIONS: dict[str, FieldFunction] = {
    "current_timestamp": lambda ctx: ctx.stamp(),
}

BUILTIN_FUNCTIONS = frozenset(_FUNCTIONS)


def register_function(name: str, fn: FieldFunction) -> None:
    """Make ``fn`` available to specs as ``{"function": name}``."""
    _FUNCTIONS[name] = fn


def unregister_function(name: str) -> None:
    if name in BUILTIN_FUNCTIONS:
        raise ValueError(f"cannot remove built-in function {name}")
    _FUNCTIONS.pop(name, None)


def field_function(name: str) -> FieldFunction | None:
    return _FUNCTIONS.get(name)


def known_functions() -> frozenset[str]:
    return frozenset(_FUNCTIONS)
