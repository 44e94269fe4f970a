"""Remove long word spans that an earlier document already holds.

Runs of `width` words are the edges of a De Bruijn graph whose nodes are runs of one word less. Every
edge learns the smallest doc_id it occurs in. Consecutive edges of a document that lead back to the same
earlier document form one path and come out as one span with its source.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgate.llm.blocks import answered, ask, bucket_bits, combine, documents, pack_documents, unpack
from flowgate.llm.words import text_bytes, window_hashes, word_hashes

WIDTH = 13
LAST = np.iinfo(np.int64).max
SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<first:int,last:int,source:long>>, text string"


def _edges(table: pa.Table, width: int) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    texts = text_bytes(table["text"])
    hashes, bounds = word_hashes(texts, fold_case=False)
    edges, starts = window_hashes(hashes, bounds, width)
    ids = table["doc_id"].fill_null(LAST).to_numpy()
    return texts, bounds, edges, starts, np.repeat(ids, np.maximum(np.diff(bounds) - width + 1, 0))


def remove_repeated_spans(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Documents without the words of any `width`-word window that also starts in a smaller doc_id.

    Returns doc_id, n_words, n_removed, spans (first and last word removed, counted from 0, and the
    earlier document) and text: the kept words joined by one space. Windows are judged on the input.
    Words are unchanged runs of characters other than ASCII white space. A null text has no words. A
    null doc_id counts as the largest. Rows of one doc_id never remove each other's words. Other
    columns are ignored.
    """
    bits = bucket_bits(docs)
    blocks = pack_documents(docs)

    def first_seen(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        _, _, edges, _, ids = _edges(table, width)
        order = np.lexsort((ids, edges))
        edges, ids = edges[order], ids[order]
        first = np.append(True, edges[1:] != edges[:-1]) if len(edges) else np.empty(0, bool)
        return edges[first], ids[first]

    def remove(body: bytes, sources: np.ndarray) -> pa.Table:
        table = unpack(body)
        texts, bounds, edges, starts, ids = _edges(table, width)
        source = sources[np.unique(edges, return_inverse=True)[1]] if len(edges) else ids
        repeated = source < ids
        starts, source = starts[repeated], source[repeated]
        change = np.zeros(bounds[-1] + 1, np.int32)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + width, -1)
        removed = np.cumsum(change[:-1]) > 0
        counts = np.add.reduceat(np.append(removed, False), bounds[:-1], dtype=np.int64) * (np.diff(bounds) > 0)
        new_path = np.append(True, (np.diff(starts) != 1) | (np.diff(source) != 0)) if len(starts) else np.empty(0, bool)
        heads = np.flatnonzero(new_path)
        tails = np.append(heads, len(starts))[1:] - 1
        owner = np.searchsorted(bounds, starts[heads], side="right") - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(starts[heads] - bounds[owner], pa.int32()), pa.array(starts[tails] + width - 1 - bounds[owner], pa.int32()), pa.array(source[heads])],
            ["first", "last", "source"],
        )
        kept = []
        for text, first, last, count in zip(texts, bounds[:-1], bounds[1:], counts, strict=True):
            words = text.split()
            kept.append(b" ".join(words if not count else [words[i] for i in np.flatnonzero(~removed[first:last])]))
        return pa.table({
            "doc_id": table["doc_id"],
            "n_words": pa.array(np.diff(bounds), pa.int64()),
            "n_removed": pa.array(counts, pa.int64()),
            "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()), spans),
            "text": pa.array(kept, pa.binary()).cast(pa.string()),
        })

    return answered(blocks, combine(ask(blocks, first_seen, bits), np.minimum), remove, SCHEMA)


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many an earlier document already holds, and a digest of the rest."""
    found = remove_repeated_spans(documents(spark, data_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), F.size("spans").alias("n_spans"))
