"""Transformation steps, looked up by their ``type``.

A step function takes the step, the datasets published so far in the dataflow
and the run context, and returns the datasets it publishes.  It may publish
several.  Built-in steps:

* ``validate_fields`` publishes ``validation_ok`` and ``validation_ko`` (names
  that always follow the latest validation) and ``<name>_ok`` / ``<name>_ko``.
  ``codesColumn`` and ``stampColumn`` in its params name the added columns.
* ``add_fields`` publishes its own name.
* ``add_as_of`` publishes its own name: the input with columns of a second dataset, ``periods``, as they held on each
  row's day (see :func:`flowgate.operators.periods.add_as_of`).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from flowgate.context import RunContext, SpecError
from flowgate.functions.text import code_form
from flowgate.operators.fields import add_fields
from flowgate.operators.periods import add_as_of
from flowgate.operators.validation import CODES_COLUMN, STAMP_COLUMN, checks_from_spec, validate
from flowgate.plans.spec import StepSpec

StepFunction = Callable[[StepSpec, Mapping[str, DataFrame], RunContext], dict[str, DataFrame]]


def _validate_fields(step: StepSpec, datasets: Mapping[str, DataFrame], ctx: RunContext) -> dict[str, DataFrame]:
    split = validate(
        datasets[step.input], checks_from_spec(step.params.get("validations", [])), ctx,
        codes_column=step.params.get("codesColumn", CODES_COLUMN), stamp_column=step.params.get("stampColumn", STAMP_COLUMN),
    )
    out = {"validation_ok": split.accepted, "validation_ko": split.rejected}
    if step.name:
        out[f"{step.name}_ok"] = split.accepted
        out[f"{step.name}_ko"] = split.rejected
    return out


def _add_fields(step: StepSpec, datasets: Mapping[str, DataFrame], ctx: RunContext) -> dict[str, DataFrame]:
    return {step.name: add_fields(datasets[step.input], step.params.get("addFields", []), ctx)}


def _add_as_of(step: StepSpec, datasets: Mapping[str, DataFrame], ctx: RunContext) -> dict[str, DataFrame]:
    p = step.params
    if p["periods"] not in datasets:
        raise SpecError(f"step {step.name!r} reads unknown dataset {p['periods']!r}")
    form = {"form": code_form} if p.get("ignoreCase") else {}
    return {step.name: add_as_of(datasets[step.input], datasets[p["periods"]], p["key"], p["periodKey"], p["day"], p["from"], p["to"], p["add"], **form)}


_STEPS: dict[str, StepFunction] = {"validate_fields": _validate_fields, "add_fields": _add_fields, "add_as_of": _add_as_of}
BUILTIN_STEPS = frozenset(_STEPS)


def register_transformation(type_name: str, fn: StepFunction) -> None:
    """Make a table-level step available to specs as ``{"type": type_name}``."""
    _STEPS[type_name] = fn


def unregister_transformation(type_name: str) -> None:
    if type_name in BUILTIN_STEPS:
        raise ValueError(f"cannot remove built-in step {type_name}")
    _STEPS.pop(type_name, None)


def step_function(type_name: str) -> StepFunction | None:
    return _STEPS.get(type_name)


def known_steps() -> frozenset[str]:
    return frozenset(_STEPS)
