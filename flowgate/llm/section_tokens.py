"""Token counts of a document's fields and sections, from one encoding of the whole document.

Encoding sections one by one would count tokens that no training run sees, because tokens can cross a
boundary. Here the whole document is encoded once, and its tokens' character spans are joined to the
sections' spans. A token that crosses a boundary belongs to the section that holds its first character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Encoding

from flowgate.llm.blocks import documents
from flowgate.llm.word_tokens import read_vocabulary, tokenizer

VOCABULARY = "byte_bpe_50k.json"
SECTION_END = r"\n"
#: Up to so many section edges, asking for the token at each is faster than listing all tokens.
FEW_EDGES = 50
COUNTS = "doc_id long, field string, section int, first int, end int, n_tokens long"


def _sections(values: list[str | None], fields: tuple[str, ...], section_end: re.Pattern) -> tuple[str, list[tuple[str, int, int, int]]]:
    """The document made of a row's fields, one after another, and its sections (field, number, first, end)."""
    at, sections = 0, []
    for field, value in zip(fields, values, strict=True):
        ends = [*(m.end() for m in section_end.finditer(value or "")), len(value or "")]
        starts = [0, *ends[:-1]]
        sections += [(field, n, at + a, at + b) for n, (a, b) in enumerate(zip(starts, ends, strict=True)) if a < b or n == 0]
        at += len(value or "")
    return "".join(v or "" for v in values), sections


def _tokens_before(encoding: Encoding, edges: list[int]) -> list[int] | np.ndarray:
    """How many tokens start before each character of `edges`, which ascend from 0 to the end of the text.

    Listing the offsets of all tokens takes long, so the encoder is asked for the tokens at a few edges instead. It
    looks for each from the start, which doesn't pay for many edges, and it knows none for characters outside tokens.
    """
    if len(edges) <= FEW_EDGES:
        found = [encoding.char_to_token(edge) for edge in edges[1:-1]]
        if None not in found:
            return [0, *(token + (encoding.token_to_chars(token)[0] < edge) for token, edge in zip(found, edges[1:-1], strict=True)), len(encoding)]
    return np.searchsorted(np.fromiter((first for first, _ in encoding.offsets), np.int64), edges)


def count_section_tokens(docs: DataFrame, vocabulary: str, fields: tuple[str, ...] = ("text",), section_end: str = SECTION_END) -> DataFrame:
    """Tokens (doc_id, field, section, first, end, n_tokens) of every section of every document.

    A document is its text `fields`, one after another. A section ends behind each match of `section_end` and
    at the end of its field; `first` and `end` count the document's characters. Null and empty fields are one
    empty section without tokens. A document's counts add up to its tokens. Repeated rows and null doc_ids
    stay, and other columns are ignored.
    """
    pattern = re.compile(section_end)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                rows = [_sections(list(values), fields, pattern) for values in zip(*(c.to_pylist() for c in part.columns[1:]), strict=True)]
                ids, columns = [], [[], [], [], []]
                counts = [np.empty(0, np.int64)]
                encodings = encoder.encode_batch([text for text, _ in rows], add_special_tokens=False)
                for doc_id, (_, sections), encoding in zip(part.columns[0].to_pylist(), rows, encodings, strict=True):
                    counts.append(np.diff(_tokens_before(encoding, [first for *_, first, _ in sections] + [sections[-1][3]])))
                    ids += [doc_id] * len(sections)
                    for column, values in zip(columns, zip(*sections, strict=True), strict=True):
                        column += values
                kinds = (pa.string(), pa.int32(), pa.int32(), pa.int32())
                arrays = [pa.array(ids, pa.int64()), *map(pa.array, columns, kinds), pa.array(np.concatenate(counts))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "field", "section", "first", "end", "n_tokens"])

    return docs.select("doc_id", *fields).mapInArrow(count, COUNTS)


def line_tokens(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Tokens of every line of every document."""
    return count_section_tokens(documents(spark, data_dir), read_vocabulary(vocabulary_path, VOCABULARY))
