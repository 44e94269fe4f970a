"""Per-run settings shared by every step of a dataflow run."""

from __future__ import annotations

import warnings
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


class SpecWarning(UserWarning):
    """A spec names something that does not resolve; the run goes on without it."""


class SpecError(ValueError):
    """A spec cannot run as written (raised for warnings too when ``strict`` is set)."""


@dataclass
class RunContext:
    """Settings fixed for one run (or one streaming micro-batch).

    ``run_ts`` is the single processing time stamped on every output of the run,
    so the accepted and rejected sets of one run always agree.  ``options`` carries
    caller values that registered field functions may read (for example a run label).
    """

    run_ts: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    strict: bool = False
    options: dict = field(default_factory=dict)
    rules: dict = field(default_factory=dict)
    functions: dict = field(default_factory=dict)
    steps: dict = field(default_factory=dict)
    messages: list = field(default_factory=list)

    def stamp(self) -> Column:
        """The run time as a zoned timestamp literal."""
        return F.lit(self.run_ts).cast("timestamp")

    def warn(self, message: str) -> None:
        """Record a skipped name; in strict mode refuse the run instead."""
        if self.strict:
            raise SpecError(message)
        if message not in self.messages:
            self.messages.append(message)
            warnings.warn(message, SpecWarning, stacklevel=3)
