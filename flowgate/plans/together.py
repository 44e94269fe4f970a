"""Replacing all outputs of a dataflow together or not at all.

Every sink first writes beside its destination, into ``<path>/_next-<run>/<stem>``. Only when all of them are
complete does a record of the run say so. From then on the new outputs count: each old one is moved to
``<path>/_before-<run>/<stem>`` and the new one into its place. A run that stops before the record leaves the old
outputs as they were; one that stops after it is completed by the next start, from the record.

Moves are renames of folders, so the outputs belong on storage where those are atomic, such as HDFS. The replaced
outputs are kept for the caller to check against or remove; readers skip their folders, as names starting with ``_``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from flowgate.context import RunContext, SpecError
from flowgate.plans.dataflow import SinkReport, raise_failures, run_dataflow
from flowgate.plans.spec import DataflowSpec
from flowgate.sinks.writers import sink_file, sink_stem
from flowgate.sources import fs

READY, DONE = ".ready", ".done"


def settle(spark: SparkSession, records: str) -> int:
    """Complete every replacement that was recorded as ready but not as done; returns how many there were."""
    ready = sorted(f.path for f in fs.list_dir(spark, records) if f.path.endswith(READY))
    for record in ready:
        for move in json.loads(fs.read_bytes(spark, record)):
            if not fs.exists(spark, move["new"]):
                continue  # moved before the stop
            if fs.exists(spark, move["target"]):
                fs.rename(spark, move["target"], move["old"])
            fs.rename(spark, move["new"], move["target"])
        fs.rename(spark, record, record.removesuffix(READY) + DONE)
    return len(ready)


def run_together(
    spark: SparkSession,
    flow: DataflowSpec,
    records: str,
    ctx: RunContext | None = None,
    bindings: Mapping[str, DataFrame] | None = None,
) -> list[SinkReport]:
    """Run one dataflow so that its outputs, all of save mode ``overwrite``, change together.

    ``records`` is a folder for the records of runs, the same one every time; runs that share outputs must follow one
    another. A run that an earlier one left half replaced is completed first. If any write fails, no output changes
    and :class:`RunFailed` tells why. Sinks without an input or a path are skipped, as in any run.
    """
    settle(spark, records)
    run = uuid.uuid4().hex
    refused = [s.name for s in flow.sinks if s.save_mode.lower() != "overwrite"]
    if refused:
        raise SpecError(f"dataflow {flow.name!r}: only overwritten outputs can change together, not those of {', '.join(refused)}")
    places = {f"{p.rstrip('/')}/_next-{run}": p.rstrip("/") for sink in flow.sinks for p in sink.paths}
    staged = replace(flow, sinks=tuple(
        replace(s, save_mode="error", paths=tuple(f"{p.rstrip('/')}/_next-{run}" for p in s.paths)) for s in flow.sinks))
    try:
        reports, _ = run_dataflow(spark, staged, ctx, bindings)
        raise_failures(reports)
        names = {(s.name, f"{p}/{sink_stem(s)}"): sink_file(s, sink_stem(s)) for s in staged.sinks for p in s.paths}
        moves = []
        for r in reports:
            if r.status == "written":
                name, path = names[r.sink_name, f"{r.path}/{r.stem}"], places[r.path]
                moves.append({"new": f"{r.path}/{name}", "target": f"{path}/{name}", "old": f"{path}/_before-{run}/{name}"})
        draft = f"{records}/{run}.draft"
        fs.write_bytes(spark, draft, json.dumps(moves).encode())
    except BaseException:
        for place in places:
            fs.delete_own(spark, place)
        raise
    fs.rename(spark, draft, f"{records}/{run}{READY}")
    settle(spark, records)
    for place in places:
        fs.delete_own(spark, place)
    return [r if r.path is None else replace(r, path=places[r.path], target=r.target.replace(r.path, places[r.path], 1)) for r in reports]
