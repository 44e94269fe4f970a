"""flowgate: spec-driven ingestion, validation and quarantine on Apache Spark.

A JSON spec names file sources, field checks, added columns and destinations.
flowgate turns it into ordinary DataFrame jobs that split each dataset into
accepted rows and rejected rows with error codes, stamp both with one
processing time, and write them out in parallel, as a batch or as new files
land (Structured Streaming).
"""

from flowgate.context import RunContext, SpecError, SpecWarning
from flowgate.functions import register_function, register_lookup_rule, register_rule
from flowgate.operators import STANDARD_CHECKS, Check, Split, add_fields, validate, with_outcome
from flowgate.plans.dataflow import audit_frame, build, run, run_dataflow
from flowgate.plans.spec import parse_spec, substitute
from flowgate.plans.steps import register_transformation
from flowgate.sinks import SinkSpec, write_dataset
from flowgate.sources.readers import SourceSpec, read_source

__all__ = [
    "STANDARD_CHECKS",
    "Check",
    "RunContext",
    "SinkSpec",
    "SourceSpec",
    "SpecError",
    "SpecWarning",
    "Split",
    "add_fields",
    "audit_frame",
    "build",
    "parse_spec",
    "read_source",
    "register_function",
    "register_lookup_rule",
    "register_rule",
    "register_transformation",
    "run",
    "run_dataflow",
    "substitute",
    "validate",
    "with_outcome",
    "write_dataset",
]
