"""Destinations: format, save mode, naming and single-file delivery."""

from flowgate.sinks.writers import (
    EXTENSIONS,
    STEMS,
    SinkSpec,
    WriteResult,
    for_format,
    sink_stem,
    sink_targets,
    write_dataset,
)

__all__ = [
    "EXTENSIONS",
    "STEMS",
    "SinkSpec",
    "WriteResult",
    "for_format",
    "sink_stem",
    "sink_targets",
    "write_dataset",
]
