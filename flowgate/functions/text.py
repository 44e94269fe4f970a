"""Text normal forms used to compare names and addresses.

Spark has no Unicode normalisation function, so NFC runs as an Arrow-batched
pandas UDF; everything else (case, spacing) stays in JVM expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each value (composed accents); nulls stay null."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def trim_spaces(c: Column) -> Column:
    """Remove U+0020 spaces (only) from both ends."""
    return F.trim(c)


def collapse_spaces(c: Column) -> Column:
    """Replace each run of U+0020 spaces by one space."""
    return F.regexp_replace(c, " {2,}", " ")


def name_form(c: Column) -> Column:
    """NFC, lower case, U+0020 runs collapsed, U+0020 trimmed from both ends."""
    return trim_spaces(collapse_spaces(F.lower(nfc(c))))


def email_form(c: Column) -> Column:
    """U+0020 trimmed from both ends, lower case."""
    return F.lower(trim_spaces(c))


def code_form(c: Column) -> Column:
    """An office-style code as typed: U+0020 trimmed from both ends, upper case."""
    return F.upper(trim_spaces(c))
