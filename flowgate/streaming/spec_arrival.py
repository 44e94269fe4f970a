"""Running a whole dataflow spec on files as they land.

The dataflow's source becomes a file stream. Every micro-batch goes through all of the dataflow's steps and sinks,
with one run time. Each sink adds a partition folder ``microbatch=<n>`` to its destination, so an ordinary read of
the destination finds all rows that have arrived, and a replayed micro-batch replaces its own folder.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowgate.context import RunContext, SpecError
from flowgate.plans.dataflow import overlaps, raise_failures, run_dataflow
from flowgate.plans.spec import DataflowSpec
from flowgate.sinks.writers import sink_targets
from flowgate.streaming.arrival import FILE_COLUMN, MAX_FILES_PER_TRIGGER, arrival_stream, take_landed


def run_spec_on_arrival(
    spark: SparkSession,
    flow: DataflowSpec,
    schema: StructType | str,
    checkpoint: str,
    ctx: RunContext | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> None:
    """Take every file that has landed in the dataflow's JSON source since the last run through its steps and sinks, then stop.

    ``schema`` declares the records. Rules, field functions and steps come from ``ctx`` and the session's registries;
    the run time is that of each micro-batch. All sinks add to their destinations, whatever their save mode. A failed
    write ends the run with an error, and the next run takes the same files again. Streams have one source, so a
    dataflow of several is refused.
    """
    ctx = ctx or RunContext()
    if len(flow.sources) != 1 or (flow.sources[0].format or "json").lower() != "json":
        raise SpecError(f"dataflow {flow.name!r}: only a single JSON source can be watched")
    source = flow.sources[0]
    for target in (t for sink in flow.sinks for t in sink_targets(sink)):
        if overlaps(spark, target, source.path):
            raise SpecError(f"dataflow {flow.name!r}: {target!r} overlaps the watched source {source.path!r}")

    def take(batch: DataFrame, batch_id: int) -> None:
        now = replace(ctx, run_ts=datetime.now(UTC))
        reports, _ = run_dataflow(spark, flow, now, {source.name: batch.drop(FILE_COLUMN)}, part=f"microbatch={batch_id}")
        raise_failures(reports)

    stream = arrival_stream(spark, source.path, schema, max_files)
    take_landed(spark, stream.writeStream.foreachBatch(take), checkpoint)
