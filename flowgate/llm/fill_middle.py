"""Move a middle span of each text to its end, so that a model learns to fill it in.

A text is cut at two word ends. A mark goes in front of each of its three parts, and two neighbouring
parts change places: either the middle and the suffix, or everything before the suffix and the suffix.
Reversing both parts and then both together swaps them inside the buffer, and doing it again restores
the text exactly.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgate.llm.blocks import documents

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
#: Percentage of texts that are rearranged, and of those that start with the suffix.
RATE, SUFFIX_FIRST = 50, 80
SEED = 42
SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
ARRANGED = pa.struct([
    ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.large_string()),
])


class Draw(NamedTuple):
    """Four even random numbers of a document, the same on every run."""

    first_cut: int
    second_cut: int
    rearrange: int
    order: int


def _draw(seed: int, doc_id: int | None) -> Draw:
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return Draw(*(int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)))


def _unit_ends(text: bytes) -> np.ndarray:
    """Where each unit ends: a word with the white space before it, or white space at the end of the text."""
    spaces = SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~spaces & np.append(spaces[1:], True)) + 1 if text else np.empty(0, np.int64)
    return np.append(ends, len(text)) if text and spaces[-1] else ends


def _characters(part: bytes | bytearray) -> int:
    return int(np.count_nonzero((np.frombuffer(part, np.uint8) & 0xC0) != 0x80))


def _swap(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the neighbouring parts start:middle and middle:end by three reversals."""
    for first, last in ((start, middle), (middle, end), (start, end)):
        part = buffer[first:last]
        part.reverse()
        buffer[first:last] = part


def _arrange(text: bytes, draw: Draw, rate: int, suffix_first: int) -> dict:
    ends = _unit_ends(text)
    plain = {"n": len(ends), "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    if not text or draw.rearrange % 100 >= rate or any(mark in text for mark in MARKS):
        return plain
    low, high = sorted(cut % (len(ends) + 1) for cut in (draw.first_cut, draw.second_cut))
    low, high = (int(ends[units - 1]) if units else 0 for units in (low, high))
    buffer = bytearray(text)
    counts = {"prefix_chars": _characters(buffer[:low]), "middle_chars": _characters(buffer[low:high])}
    for at, mark in ((high, SUFFIX), (low, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    middle, suffix = low + len(PREFIX), high + len(PREFIX) + len(MIDDLE)
    if draw.order % 100 < suffix_first:
        # Prefix, middle, suffix become suffix, prefix, middle.
        _swap(buffer, 0, suffix, len(buffer))
        return plain | counts | {"form": "spm", "output": bytes(buffer)}
    _swap(buffer, middle, suffix, len(buffer))
    return plain | counts | {"form": "psm", "output": bytes(buffer)}


def _restore(output: bytes, form: str | None) -> bytes:
    if form not in ("psm", "spm"):
        return output
    buffer = bytearray(output)
    if form == "spm":
        _swap(buffer, 0, output.index(PREFIX), len(buffer))
    else:
        _swap(buffer, output.index(SUFFIX), output.index(MIDDLE), len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(mark)
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def _as_text(parts: list[bytes]) -> pa.Array:
    return pa.array(parts, pa.large_binary()).cast(pa.large_string())


def rearrange(docs: DataFrame, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Documents with the column `arranged`: n, form, prefix_chars, middle_chars and output.

    `rate` percent of the texts are rearranged, of these `suffix_first` percent into the form `spm` (suffix,
    prefix, middle) and the others into `psm`. Texts that are empty or already hold a mark stay `plain`, with null
    lengths. n counts the units between which cuts can fall: words with the white space before them, and white
    space at the end. A null text counts as empty. The cuts depend on seed and doc_id alone, so repeated rows
    come out alike; a null doc_id has its own draw. All other columns stay, and an existing `arranged` is replaced.
    """

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def arrange(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = [
            _arrange(text or b"", _draw(seed, doc_id), rate, suffix_first)
            for doc_id, text in zip(ids.to_pylist(), texts.cast(pa.large_binary()).to_pylist(), strict=True)
        ]
        columns = {field.name: [row[field.name] for row in rows] for field in ARRANGED}
        arrays = [_as_text(columns[f.name]) if f.name == "output" else pa.array(columns[f.name], f.type) for f in ARRANGED]
        return pa.StructArray.from_arrays(arrays, fields=list(ARRANGED))

    return docs.withColumn("arranged", arrange("doc_id", "text"))


def restore(arranged: DataFrame) -> DataFrame:
    """Add `restored`, the original text rebuilt from `arranged.output` and `arranged.form` alone; null output gives null."""

    @F.arrow_udf("string")
    def rebuild(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        pairs = zip(outputs.cast(pa.large_binary()).to_pylist(), forms.to_pylist(), strict=True)
        return _as_text([None if output is None else _restore(output, form) for output, form in pairs])

    return arranged.withColumn("restored", rebuild("arranged.output", "arranged.form"))


def fill_middle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the form of its training text, the lengths of its parts, and digests of that text and of the one restored from it."""
    rows = restore(rearrange(documents(spark, data_dir).select("doc_id", "text")))
    digests = [F.sha2("arranged.output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256")]
    return rows.select("doc_id", *(f"arranged.{name}" for name in ("n", "form", "prefix_chars", "middle_chars")), *digests)
