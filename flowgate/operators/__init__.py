"""Dataset operators used by dataflow steps."""

from flowgate.operators.fields import add_fields
from flowgate.operators.validation import (
    CODES_COLUMN,
    STAMP_COLUMN,
    STANDARD_CHECKS,
    Check,
    Split,
    checks_from_spec,
    error_codes,
    error_text,
    prepare,
    validate,
    with_outcome,
)

__all__ = [
    "CODES_COLUMN",
    "STAMP_COLUMN",
    "STANDARD_CHECKS",
    "Check",
    "Split",
    "add_fields",
    "checks_from_spec",
    "error_codes",
    "error_text",
    "prepare",
    "validate",
    "with_outcome",
]
