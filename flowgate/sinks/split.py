"""Writing accepted and rejected rows in a single pass over their source."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flowgate.context import RunContext
from flowgate.operators.validation import CODES_COLUMN, STAMP_COLUMN, Check, any_failed, error_codes, prepare
from flowgate.sinks.writers import for_format

OUTCOME_COLUMN = "outcome"


class SplitCounts(NamedTuple):
    accepted: int
    rejected: int


def split_rows(
    df: DataFrame, checks: Sequence[Check], ctx: RunContext | None = None, *, codes_column: str = CODES_COLUMN, stamp_column: str = STAMP_COLUMN
) -> DataFrame:
    """Every row of ``df`` with its error codes (null when accepted), the run time and ``outcome``, 'OK' or 'KO'."""
    ctx = ctx or RunContext()
    prepared, failures, helpers = prepare(df, checks, ctx)
    failed = any_failed(failures)
    judged = prepared.withColumns({codes_column: F.when(failed, error_codes(failures)), OUTCOME_COLUMN: F.when(failed, "KO").otherwise("OK")})
    return judged.drop(*helpers).withColumn(stamp_column, ctx.stamp())


def write_split(
    df: DataFrame, checks: Sequence[Check], folder: str, fmt: str = "json", mode: str = "error", ctx: RunContext | None = None, **names: str
) -> SplitCounts:
    """Write both sides into the partition folders ``outcome=OK`` and ``outcome=KO`` of ``folder``; returns their row counts.

    The source is read once, without caching it, so this suits sources too large to keep or costly to parse. A plain read
    of ``folder`` gives all rows, one of a partition folder gives one side. JSON leaves the null codes of accepted rows out.
    """
    rows = for_format(split_rows(df, checks, ctx, **names), fmt.lower(), (names.get("codes_column", CODES_COLUMN),))
    counts = Observation(f"split-{uuid.uuid4().hex[:8]}")
    rejected = F.count_if(F.col(OUTCOME_COLUMN) == "KO")
    observed = rows.observe(counts, F.count(F.lit(1)).alias("all"), rejected.alias("rejected"))
    observed.write.format(fmt.lower()).mode(mode.lower()).partitionBy(OUTCOME_COLUMN).save(folder)
    return SplitCounts(counts.get["all"] - counts.get["rejected"], counts.get["rejected"])
