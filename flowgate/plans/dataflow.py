"""Running specs: read sources, apply steps in order, write every sink.

Each dataflow has its own namespace of datasets and runs after the previous
one's writes have finished, so a later dataflow sees an earlier one only
through its files.  All of a dataflow's datasets are resolved (planned, not
executed) before its first write.  A step of unknown type is skipped with a
warning; a sink whose input was never published, or whose path list is empty,
is reported as skipped while every other sink is still written.  In strict
mode those warnings stop the run before anything is written.

A text source (JSON, CSV) that feeds two or more writes is persisted for the
duration of its dataflow, so it is parsed once rather than once per
destination (columnar sources are re-scanned instead); a sink with
several paths persists its input.  Both are released in a ``finally`` block.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from flowgate.context import RunContext, SpecError
from flowgate.operators.validation import CODES_COLUMN
from flowgate.plans.spec import DataflowSpec, Spec
from flowgate.plans.steps import step_function
from flowgate.sinks.writers import sink_file, sink_stem, write_dataset
from flowgate.sources import fs
from flowgate.sources.readers import read_source

FIXED_NAMES = ("validation_ok", "validation_ko")
TEXT_FORMATS = ("json", "csv", "text")


@dataclass
class SinkReport:
    """One row of a run's audit: what a sink did for one of its paths."""

    dataflow: str
    sink_name: str
    input: str
    stem: str
    path: str | None
    target: str | None
    status: str  # written | ignored | skipped | failed
    rows: int | None
    message: str = ""


AUDIT_SCHEMA = StructType(
    [
        StructField("dataflow", StringType()),
        StructField("sink_name", StringType()),
        StructField("input", StringType()),
        StructField("stem", StringType()),
        StructField("path", StringType()),
        StructField("target", StringType()),
        StructField("status", StringType()),
        StructField("rows", LongType()),
        StructField("message", StringType()),
    ]
)


@dataclass
class Built:
    """The planned datasets of one dataflow and the sources each depends on."""

    datasets: dict[str, DataFrame]
    origins: dict[str, frozenset[str]]
    sources: dict[str, DataFrame]


def build(
    spark: SparkSession,
    flow: DataflowSpec,
    ctx: RunContext | None = None,
    bindings: Mapping[str, DataFrame] | None = None,
) -> Built:
    """Plan every dataset of ``flow``; ``bindings`` supplies sources by name instead of reading them."""
    ctx = ctx or RunContext()
    bindings = bindings or {}
    datasets: dict[str, DataFrame] = {}
    origins: dict[str, frozenset[str]] = {}
    sources: dict[str, DataFrame] = {}
    for src in flow.sources:
        df = bindings[src.name] if src.name in bindings else read_source(spark, src)
        datasets[src.name] = sources[src.name] = df
        origins[src.name] = frozenset([src.name])
    for step in flow.steps:
        fn = ctx.steps.get(step.type) or step_function(step.type)
        if fn is None:
            ctx.warn(f"dataflow {flow.name!r}: step {step.name!r} of unknown type {step.type!r} skipped")
            continue
        if step.input is not None and step.input not in datasets:
            raise SpecError(f"dataflow {flow.name!r}: step {step.name!r} reads unknown dataset {step.input!r}")
        published = fn(step, datasets, ctx)
        for name in published:
            if name in FIXED_NAMES and name in datasets:
                warnings.warn(f"dataflow {flow.name!r}: step {step.name!r} replaces {name}", stacklevel=2)
        origin = origins.get(step.input, frozenset()) if step.input else frozenset().union(*origins.values())
        for name, df in published.items():
            datasets[name] = df
            origins[name] = origin
    return Built(datasets, origins, sources)


def overlaps(spark: SparkSession, target: str, source_path: str) -> bool:
    """Whether writing ``target`` could replace files that ``source_path``, a path or pattern, reads."""
    target = fs.qualify(spark, target).rstrip("/")
    source = fs.qualify(spark, source_path)
    fixed = re.split(r"[*?\[{]", source, maxsplit=1)[0]
    if fixed != source:
        # Everything that starts like the pattern may match it.
        return target.startswith(fixed) or f"{target}/".startswith(fixed) or fixed.startswith(f"{target}/")
    source = source.rstrip("/")
    return target == source or target.startswith(f"{source}/") or source.startswith(f"{target}/")


def run_dataflow(
    spark: SparkSession,
    flow: DataflowSpec,
    ctx: RunContext | None = None,
    bindings: Mapping[str, DataFrame] | None = None,
    part: str | None = None,
) -> tuple[list[SinkReport], Built]:
    """Run one dataflow; returns one report per sink and path, in spec order.

    With ``part`` (such as ``microbatch=7``) every sink writes only that partition folder of its destination and
    replaces what the folder held, whatever the sink's save mode.
    """
    ctx = ctx or RunContext()
    built = build(spark, flow, ctx, bindings)
    plan: list[tuple] = []
    for sink in flow.sinks:
        stem = sink_stem(sink)
        if sink.input not in built.datasets:
            ctx.warn(f"dataflow {flow.name!r}: sink {sink.name!r} reads unknown dataset {sink.input!r}; skipped")
            for p in sink.paths or (None,):
                plan.append((sink, stem, p, "skipped", f"input {sink.input!r} was never published"))
            continue
        if not sink.paths:
            ctx.warn(f"dataflow {flow.name!r}: sink {sink.name!r} has no destination paths; skipped")
            plan.append((sink, stem, None, "skipped", "no destination paths"))
            continue
        for p in sink.paths:
            plan.append((sink, stem, p, "write", ""))

    writes_per_source: dict[str, int] = {}
    paths_per_input: dict[str, int] = {}
    for sink, _stem, _p, action, _m in plan:
        if action == "write":
            paths_per_input[sink.input] = paths_per_input.get(sink.input, 0) + 1
            for origin in built.origins.get(sink.input, ()):
                writes_per_source[origin] = writes_per_source.get(origin, 0) + 1
    persisted: list[DataFrame] = []
    source_paths = [s.path for s in flow.sources if s.name not in (bindings or {})]
    codes_columns = {CODES_COLUMN, *(s.params["codesColumn"] for s in flow.steps if "codesColumn" in s.params)}
    reports: list[SinkReport] = []
    try:
        text_sources = {s.name for s in flow.sources if (s.format or "json").lower() in TEXT_FORMATS}
        for name, n in writes_per_source.items():
            # Parsing text twice costs more than caching it; columnar sources are cheaper to re-scan.
            if n >= 2 and name in built.sources and name in text_sources:
                persisted.append(built.sources[name].persist(StorageLevel.MEMORY_AND_DISK))
        for name, n in paths_per_input.items():
            if n >= 2 and name not in built.sources:
                persisted.append(built.datasets[name].persist(StorageLevel.MEMORY_AND_DISK))
        for sink, stem, p, action, message in plan:
            target = f"{p.rstrip('/')}/{stem}" if p is not None else None
            if action != "write":
                reports.append(SinkReport(flow.name, sink.name, sink.input, stem, p, target, "skipped", None, message))
                continue
            if any(overlaps(spark, sink_file(sink, target), sp) for sp in source_paths):
                reports.append(SinkReport(flow.name, sink.name, sink.input, stem, p, target, "failed", None,
                                          "destination overlaps a source of the same dataflow"))
                continue
            try:
                df, folder, mode, single = built.datasets[sink.input], target, sink.save_mode, sink.single_file
                if part:
                    # One file for each partition is the most that a single-file sink can keep to.
                    df, folder, mode, single = df.repartition(1) if single else df, f"{target}/{part}", "overwrite", False
                res = write_dataset(df, folder, sink.format, mode, sink.options, single_file=single, path=p, codes_columns=codes_columns)
                reports.append(SinkReport(flow.name, sink.name, sink.input, stem, p, res.target, res.status,
                                          res.rows, res.message))
            except Exception as exc:  # a failed write is reported; the other sinks are still written
                reports.append(SinkReport(flow.name, sink.name, sink.input, stem, p, target, "failed", None,
                                          str(exc) or type(exc).__name__))
    finally:
        for df in persisted:
            df.unpersist()
    return reports, built


def raise_failures(reports: list[SinkReport]) -> None:
    """End with :class:`RunFailed` if any write failed."""
    if any(r.status == "failed" for r in reports):
        raise RunFailed(reports)


class RunFailed(RuntimeError):
    """The end of a run of which some writes failed; ``reports`` tells of every sink."""

    def __init__(self, reports: list[SinkReport]):
        failed = [f"{r.dataflow}, {r.sink_name}: {r.message}" for r in reports if r.status == "failed"]
        super().__init__(f"{len(failed)} of {len(reports)} writes failed\n" + "\n".join(failed))
        self.reports = reports


def unplanned(flow: DataflowSpec, error: Exception) -> list[SinkReport]:
    """Reports of a dataflow that could not be planned: none of its sinks is written."""
    message = str(error) or type(error).__name__
    return [SinkReport(flow.name, s.name, s.input, sink_stem(s), p, None, "failed", None, message)
            for s in flow.sinks for p in (s.paths or (None,))]


def run(
    spark: SparkSession,
    spec: Spec,
    ctx: RunContext | None = None,
    bindings: Mapping[str, DataFrame] | None = None,
    raise_on_failure: bool = False,
) -> list[SinkReport]:
    """Run every dataflow of ``spec`` in order, one after the other.

    Failed writes are reported, and the other sinks are still written. A dataflow that cannot be planned, for
    example because a rule names a missing column, has all its sinks reported as failed; strict mode raises
    instead. With ``raise_on_failure`` the run ends with a :class:`RunFailed` that names every failure.
    """
    ctx = ctx or RunContext()
    reports: list[SinkReport] = []
    for flow in spec.dataflows:
        try:
            reports += run_dataflow(spark, flow, ctx, bindings)[0]
        except (SpecError, AnalysisException) as exc:
            if ctx.strict:
                raise
            reports += unplanned(flow, exc)
    if raise_on_failure:
        raise_failures(reports)
    return reports


def audit_frame(spark: SparkSession, reports: list[SinkReport]) -> DataFrame:
    """The run's audit as a DataFrame (one small row per sink and path)."""
    rows = [
        (r.dataflow, r.sink_name, r.input, r.stem, r.path, r.target, r.status, r.rows, r.message) for r in reports
    ]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)
