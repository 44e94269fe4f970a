"""Language-model scores from a probabilistic suffix tree over words.

The tree's root knows how often each word occurs. Its other states are contexts: the last one to
`depth` words before a position. A context becomes a state if it occurs at least `least` times in the
training texts and if the words after it diverge from the words after its shorter context. A position is
scored by the longest state that ends there.

The number of states grows with the corpus, so no process holds them all: each block of documents looks up
the contexts that it holds itself.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgate.llm.blocks import REQUEST, answered, ask, block_name, brief_shuffles, bucket_bits, combine, documents, pack_documents, requests, saved, unpack
from flowgate.llm.words import text_bytes, window_hashes, word_hashes

DEPTH = 3
LEAST = 20
#: Text in a block of documents; its counts and contexts take many times as much memory.
BLOCK_BYTES = 4 << 20
DIVERGENCE = 0.05
END = np.uint64(0x5BD1E995)
#: The key of numbers about the whole corpus; no window has it.
CORPUS = np.uint64(0)
#: Sums of fractions are exchanged as integers of these units. A block adds a gain only with an occurrence, so
#: rounding changes a context's gain by less than 0.00001 for each of its occurrences.
KIND_UNITS, GAIN_UNITS = 2.0**20, 2.0**16
#: Contexts are told apart by these bits of their hash. Another bit sets the key of the gain apart: as its neighbour, it takes next to no room.
CONTEXT_BITS = np.uint64(0xFFFFFFFFFFFFFF00)
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Tokens(NamedTuple):
    """Word windows of a block by width: hash of the window that ends at each token, 0 where there is none."""

    bounds: np.ndarray
    training: np.ndarray
    windows: list[np.ndarray]


def _tokens(table: pa.Table, depth: int) -> Tokens:
    hashes, bounds = word_hashes(text_bytes(table["text"]), fold_case=True)
    hashes = np.insert(hashes, bounds[1:], END)
    bounds = bounds + np.arange(len(bounds))
    windows = []
    for width in range(1, depth + 2):
        values, starts = window_hashes(hashes, bounds, width)
        windows.append(np.zeros(len(hashes), np.uint64))
        windows[-1][starts + width - 1] = values
    return Tokens(bounds, np.repeat(~table["held_out"].to_numpy(), np.diff(bounds)), windows)


def _before(values: np.ndarray) -> np.ndarray:
    """The value of the token before each token; windows never cross documents, as callers check."""
    return np.append(values.dtype.type(0), values[:-1])


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`np.unique` with the inverse. Hashes are sorted with their places in their low bits, which is several times as fast."""
    bits = np.uint64(len(values).bit_length())
    places = (np.sort(values >> bits << bits | np.arange(len(values), dtype=np.uint64)) & ((np.uint64(1) << bits) - np.uint64(1))).view(np.int64)
    ordered = values[places]
    if (ordered[1:] < ordered[:-1]).any():  # different hashes with the same high bits
        return np.unique(values, return_inverse=True)
    new = np.append(True, ordered[1:] != ordered[:-1])
    which = np.empty(len(values), np.int64)
    which[places] = np.cumsum(new) - 1
    return ordered[new], which


def _next_windows(tokens: Tokens, counts: list[np.ndarray], least: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Places of the windows to count next: of one and two words, then longer ones after a frequent pair of words.
    Other pairs have no frequent context that ends with them.

    Then the sorted distinct keys of `CORPUS` and these windows, and which key each of them has.
    """
    windows = tokens.windows[2:] if counts else tokens.windows[:2]
    wanted = _before(counts[1]) >= least if counts else True
    places = [np.flatnonzero(wanted & (w != 0)) for w in windows]
    return places, *_distinct(np.concatenate([[CORPUS], *(w[at] for w, at in zip(windows, places, strict=True))]))


def _counts_asked(tokens: Tokens, counts: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys to count next with their number in this block's training texts. The amount of `CORPUS` is first
    the number of training tokens, then this block's share of the distinct ones."""
    places, keys, which = _next_windows(tokens, counts, least)
    whole = (1 / counts[0][tokens.training]).sum() * KIND_UNITS if counts else tokens.training.sum()
    learned = np.concatenate([[whole], *(tokens.training[at] for at in places)])
    return keys, np.rint(np.bincount(which, weights=learned, minlength=len(keys))).astype(np.int64)


class Counts(NamedTuple):
    """What the answers tell a block, by width of its windows: how often the window that ends at each token occurs, and
    its place among the sorted `keys`. `wholes` are the amounts of `CORPUS`."""

    counts: list[np.ndarray]
    which: list[np.ndarray]
    keys: list[np.ndarray]
    wholes: list[int]


def _counts_found(tokens: Tokens, found: np.ndarray, least: int) -> tuple[Counts, np.ndarray]:
    """Counts as far as `found` answers them, and the answers left over."""
    known = Counts([], [], [], [])
    while len(found) and len(known.wholes) < 2:
        places, keys, which = _next_windows(tokens, known.counts, least)
        own, found = found[: len(keys)], found[len(keys) :]
        known.wholes.append(int(own[which[0]]))
        start = 1
        for at in places:
            part = which[start : start + len(at)]
            start += len(at)
            for values, filled in ((known.counts, own[part]), (known.which, part)):
                values.append(np.zeros(len(tokens.training), np.int64))
                values[-1][at] = filled
            known.keys.append(keys)
    return known, found


def _contexts(tokens: Tokens, known: Counts, least: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """By width: the places after a frequent context, and which context it is. Then the sorted keys of all these
    contexts, each followed by the key of its gain, and the order that sorts the contexts."""
    places, contexts = [], [np.empty(0, np.uint64)]
    for count, which, keys, here in zip(known.counts, known.which, known.keys, tokens.windows[1:], strict=False):
        at = np.flatnonzero((_before(count) >= least) & (here != 0))
        which = _before(which)[at]
        used = np.zeros(len(keys), bool)
        used[which] = True
        places.append((at, (np.cumsum(used) - 1)[which] + sum(map(len, contexts))))
        contexts.append(keys[used])
    every = np.concatenate(contexts) & CONTEXT_BITS
    order = np.argsort(every, kind="stable")
    return places, np.repeat(every[order], 2) + np.tile(np.array([0, 1], np.uint64), len(every)), order


def score_texts(docs: DataFrame, held_out: Column, depth: int = DEPTH, least: int = LEAST, divergence: float = DIVERGENCE) -> DataFrame:
    """Log10 probability of every text under a tree learned from the documents that are not `held_out`.

    Words are runs of characters other than ASCII white space, in lower case for A-Z; an end follows the
    last one. The root gives a word with count c the probability (c + 1) / (N + V + 1), for N tokens and V
    distinct tokens; `base_score` uses it alone. A state with n tokens and t distinct next words adds t times
    its shorter context's probability to a word's count and divides by n + t. Null and empty texts are one
    end. A null condition counts as not held out. Repeated rows count again. Other columns are ignored.
    `depth` and `least` are 1 or more.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    bits = bucket_bits(docs)

    def first_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _counts_asked(_tokens(table, depth), [], least)

    def longer_counts(body: bytes, found: np.ndarray) -> pa.Table:
        tokens = _tokens(unpack(body), depth)
        known, _ = _counts_found(tokens, found, least)
        return pa.Table.from_batches([requests(block_name(body), *_counts_asked(tokens, known.counts, least), bits)])

    def context_sums(body: bytes, found: np.ndarray) -> pa.Table:
        """Sums over training tokens by context: distinct next words, and gain over the shorter context."""
        tokens = _tokens(unpack(body), depth)
        known, _ = _counts_found(tokens, found, least)
        counts, total = known.counts, known.wholes[0]
        places, keys, order = _contexts(tokens, known, least)
        kinds, gains = np.zeros((2, len(order)))
        for level, (at, which) in enumerate(places):
            learned = tokens.training[at]
            at, which = at[learned], which[learned]
            whole = _before(counts[level - 1])[at] if level else total
            gain = np.log(counts[level + 1][at] / _before(counts[level])[at] * whole / counts[level][at])
            kinds += np.bincount(which, weights=1 / counts[level + 1][at], minlength=len(kinds))
            gains += np.bincount(which, weights=gain, minlength=len(gains))
        sums = np.rint(np.stack([kinds[order] * KIND_UNITS, gains[order] * GAIN_UNITS], axis=1)).astype(np.int64)
        return pa.Table.from_batches([requests(block_name(body), keys, sums.ravel(), bits)])

    def score(body: bytes, found: np.ndarray) -> pa.Table:
        table = unpack(body)
        tokens = _tokens(table, depth)
        known, found = _counts_found(tokens, found, least)
        counts, (total, vocabulary) = known.counts, known.wholes
        places, _, order = _contexts(tokens, known, least)
        kinds, gains = np.empty((2, len(order)))
        kinds[order], gains[order] = np.rint(found[::2] / KIND_UNITS), found[1::2] / GAIN_UNITS
        base = (counts[0] + 1) / (total + round(vocabulary / KIND_UNITS) + 1)
        chance = base.copy()
        for level, (at, which) in enumerate(places):
            n = _before(counts[level])[at]
            state = gains[which] >= divergence * n
            at, n, after = at[state], n[state], kinds[which[state]]
            chance[at] = (counts[level + 1][at] + after * chance[at]) / (n + after)
        first = tokens.bounds[:-1]
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": pa.array(np.diff(tokens.bounds), pa.int64()),
            "n_known": pa.array(np.add.reduceat((counts[0] > 0).astype(np.int64), first)), "train_tokens": pa.array([total] * table.num_rows, pa.int64()),
            "base_score": pa.array(np.add.reduceat(np.log10(base), first)), "score": pa.array(np.add.reduceat(np.log10(chance), first)),
        })

    # Every step reads the texts again and works out its counts from all answers so far: counts of every token would
    # take more room than the texts.
    with brief_shuffles(docs.sparkSession):
        blocks = saved(pack_documents(docs, "held_out", block_bytes=BLOCK_BYTES, level=3))
        answers = saved(combine(ask(blocks, first_counts, bits), np.add))
        for step, asked in enumerate((longer_counts, context_sums), 1):
            more = saved(combine(answered(blocks, answers, asked, REQUEST), np.add))
            answers = answers.union(more.withColumn("bucket", F.col("bucket") + (step << bits)))
    return answered(blocks, answers, score, SCORES)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned from the six sevenths of them that a checksum of doc_id picks."""
    return score_texts(documents(spark, data_dir), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
