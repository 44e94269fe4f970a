"""Near-duplicate documents: MinHash bands propose pairs, full shingle sets confirm them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgate.llm.blocks import answered, ask, bucket_bits, combine, documents, pack_documents, saved, unpack
from flowgate.llm.components import connected_components
from flowgate.llm.words import mix, text_bytes, window_hashes, word_hashes

WORDS = 5
SIMILARITY = 0.85
#: Minima in each band of a signature.
ROWS = 5
#: Share of pairs just similar enough that may have no band in common: one in two million.
MISSED = 5e-7
#: Standard errors by which signatures may differ more than those of a pair just similar enough.
ERRORS = 6.3
PORTION = 1 << 16
#: Text in a block of documents that look up their rarest shingles; each shingle takes several times its text.
BLOCK_BYTES = 4 << 20


class Limits(NamedTuple):
    """What pairs of at least `percent` similarity have in common, and how long signatures must be to tell."""

    percent: int
    bands: int
    #: Least share of equal minima.
    agreement: float
    #: Most differing low bits of the minima.
    most_bits: int

    @property
    def minima(self) -> int:
        return self.bands * ROWS


def limits_for(similarity: float) -> Limits:
    """Limits for a similarity above 0 and up to 1, in whole hundredths."""
    percent = round(100 * similarity)
    if not 0 < percent <= 100 or not math.isclose(percent, 100 * similarity):
        raise ValueError(f"similarity must be one of 0.01, 0.02, ... 1, not {similarity}")
    share = percent / 100
    bands = math.ceil(math.log(MISSED) / math.log1p(-(share**ROWS))) if share < 1 else 1
    minima, differing = bands * ROWS, (1 - share) / 2
    agreement = share - ERRORS * math.sqrt(share * (1 - share) / minima)
    return Limits(percent, bands, agreement, int(minima * differing + ERRORS * math.sqrt(minima * differing * (1 - differing))))


def _shingles(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    hashes, bounds = word_hashes(texts, fold_case=True)
    windows, starts = window_hashes(hashes, bounds, WORDS)
    cuts = np.searchsorted(starts, bounds)
    sets = []
    for first, last, low, high in zip(bounds[:-1], bounds[1:], cuts[:-1], cuts[1:], strict=True):
        short = 0 < last - first < WORDS
        sets.append(window_hashes(hashes[first:last], np.array([0, last - first]), int(last - first))[0] if short else np.unique(windows[low:high]))
    return sets


def _minima(sets: list[np.ndarray], count: int) -> np.ndarray:
    """Signatures of non-empty sets: the least value of each of `count` universal hash functions."""
    draw = np.random.default_rng(97)
    factors, terms = (draw.integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))
    out = np.empty((len(sets), count), np.uint32)
    sizes = np.cumsum([len(s) for s in sets])
    at = 0
    while at < len(sets):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + PORTION)))
        values, starts = np.concatenate(sets[at:end]), np.cumsum([0, *(len(s) for s in sets[at : end - 1])])
        for i, (factor, term) in enumerate(zip(factors, terms, strict=True)):
            out[at:end, i] = np.minimum.reduceat(values * factor + term, starts) >> np.uint64(32)
        at = end
    return out


def _low_bits(minima: np.ndarray) -> np.ndarray:
    """The lowest bit of every minimum, 64 to an integer."""
    return np.packbits(np.append(minima & 1, np.zeros(-len(minima) % 64)).astype(bool)).view(np.int64)


def _sign(limits: Limits) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = _shingles(text_bytes(part["text"]))
                filled = np.flatnonzero([len(s) for s in sets])
                minima = dict(zip(filled.tolist(), _minima([sets[i] for i in filled], limits.minima), strict=True))
                identity = [s.tobytes() and (int(s.sum()) ^ len(s)).to_bytes(8, "big") + int(mix(s).sum()).to_bytes(8, "big") for s in sets]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "same": pa.array([i or None for i in identity], pa.binary()),
                    "signature": pa.array([minima[i].tobytes() if i in minima else None for i in range(len(sets))], pa.binary()),
                    "bits": pa.array([_low_bits(minima[i]) if i in minima else None for i in range(len(sets))], pa.list_(pa.int64())),
                })

    return sign


def _bands(limits: Limits) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    weights = mix(np.arange(1, limits.minima + 1, dtype=np.uint64)) | np.uint64(1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                minima = np.frombuffer(b"".join(part["signature"].to_pylist()), np.uint32).reshape(part.num_rows, -1)
                keys = mix((mix(minima + np.uint64(1)) * weights).reshape(part.num_rows, limits.bands, ROWS).sum(axis=2))
                yield pa.RecordBatch.from_pydict({"doc": pa.array(np.repeat(part["doc_id"].to_numpy(), limits.bands)), "band": pa.array(keys.ravel().view(np.int64))})

    return cut


def _similar(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = zip(_shingles(text_bytes(part["text_a"])), _shingles(text_bytes(part["text_b"])), strict=True)
                shared = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in sets]
                yield part.select(["a", "b"]).filter(pa.array([100 * n >= percent * (both - n) for n, both in shared], pa.bool_()))

    return compare


def _confirm(pairs: DataFrame, signed: DataFrame, docs: DataFrame, limits: Limits) -> DataFrame:
    """Pairs (a, b) that pass the signature check and then the exact check on full shingle sets."""
    for side in "ab":
        pairs = pairs.join(signed.select(F.col("doc_id").alias(side), F.col("signature").alias(f"minima_{side}"), F.col("n_shingles").alias(f"n_{side}")), side)

    @F.pandas_udf("double")
    def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
        left, right = (np.frombuffer(b"".join(column), np.uint32).reshape(-1, limits.minima) for column in (a, b))
        return pd.Series((left == right).mean(axis=1))

    sizes = 100 * F.least("n_a", "n_b") >= limits.percent * F.greatest("n_a", "n_b")
    likely = saved(pairs.where(sizes).where(agreement("minima_a", "minima_b") >= limits.agreement).select("a", "b"))
    for side in "ab":
        likely = likely.join(docs.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return saved(likely.select("a", "b", "text_a", "text_b").mapInArrow(_similar(limits.percent), "a long, b long"))


def _rare_shingles(docs: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles (doc, key, place) of each document: a linked pair of documents shares at least one.

    Shingles are ranked from rare to common, the same way in all documents. Of two linked sets, each has at
    least `percent` of its shingles in common with the other, so the rarest of the remaining share and one more
    can't all be missing there. Shingles that one document alone has are left out.
    """

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.concatenate(_shingles(text_bytes(table["text"]))), return_counts=True)

    def rank(body: bytes, counts: np.ndarray) -> pa.Table:
        table = unpack(body)
        sets = _shingles(text_bytes(table["text"]))
        keys = np.unique(np.concatenate(sets))
        parts = []
        for doc, own in zip(table["doc_id"].to_pylist(), sets, strict=True):
            common = counts[np.searchsorted(keys, own)]
            places = np.lexsort((own, common))[: len(own) - (percent * len(own) + 99) // 100 + 1]
            found = np.flatnonzero(common[places] > 1)
            parts.append(pa.table({"doc": pa.array([doc] * len(found), pa.int64()), "key": own[places[found]].view(np.int64), "place": found}))
        return pa.concat_tables(parts)

    blocks = saved(pack_documents(docs, block_bytes=BLOCK_BYTES))
    return answered(blocks, combine(ask(blocks, keys_of, bucket_bits(docs)), np.add), rank, "doc long, key long, place long")


def group_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Groups of documents whose sets of five-word shingles have at least this Jaccard similarity.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by such links) and kept (whether
    that is the document itself). Words are runs of characters other than ASCII white space, in lower case
    for A-Z. Null, empty and blank texts link with nothing. Doc_ids are expected to be unique; a row without
    one is kept unless another document has its set. Other columns are ignored.

    Equal sets are grouped first. In every band's bucket each document is compared with the smallest one.
    Documents of buckets that still hold several components may have further links. These are found by the
    rarest shingles, so documents that merely share a long common passage don't all meet each other.
    """
    limits = limits_for(similarity)
    percent = limits.percent
    docs = docs.select("doc_id", "text")
    every = saved(docs.mapInArrow(_sign(limits), "doc_id long, n_shingles long, same binary, signature binary, bits array<long>"))
    first = saved(every.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("first")))
    signed = every.join(first.where("first is not null").select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    bands = saved(signed.select("doc_id", "signature").mapInArrow(_bands(limits), "doc long, band long"))
    leaders = saved(bands.groupBy("band").agg(F.min("doc").alias("leader"), F.max("doc").alias("last")).where("leader < last").select("band", "leader"))
    shared = saved(bands.join(leaders, "band"))
    links = _confirm(shared.where("doc <> leader").select(F.col("doc").alias("a"), F.col("leader").alias("b")).distinct(), signed, docs, limits)
    components = saved(connected_components(links))

    component = F.coalesce("component", "doc").alias("component")
    placed = saved(shared.join(components, shared.doc == components.node, "left").select("band", "doc", component))
    mixed = placed.groupBy("band").agg(F.min("component").alias("main"), F.max("component").alias("last")).where("main < last")
    unsure = saved(placed.join(mixed, "band").select("doc", "component").distinct())
    rare = saved(_rare_shingles(docs.join(unsure.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi"), percent))
    sketches = signed.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), "bits")
    rare = saved(rare.join(unsure, "doc").join(sketches, "doc").withColumn("left", F.col("n") - F.col("place")))
    sizes = rare.groupBy("key", "component").count().groupBy("key")
    main = sizes.agg(F.max_by("component", "count").alias("main"), F.count("*").alias("components")).where("components > 1")
    rare = saved(rare.join(main.select("key", "main"), "key"))
    others = rare.where("component <> main").select("key", *(F.col(c).alias(f"{c}_a") for c in ("doc", "component", "n", "left", "bits")))
    differing = " + ".join(f"bit_count(bits_a[{i}] ^ bits[{i}])" for i in range(-(-limits.minima // 64)))
    close = f"""component_a <> component and (component = main or doc_a > doc)
        and {100 + percent} * least(left_a, left) >= {percent} * (n_a + n)
        and {differing} <= {limits.most_bits}"""
    crossing = others.join(rare, "key").where(close).select(F.col("doc_a").alias("a"), F.col("doc").alias("b"))
    more = _confirm(crossing.distinct(), signed, docs, limits)
    if not more.isEmpty():
        components = saved(connected_components(links.union(more)))

    found = every.join(first, "same", "left").join(components, F.col("first") == F.col("node"), "left")
    component = F.coalesce("component", "first", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of shingles, its near-duplicate group, and whether it stands for the group."""
    return group_near_duplicates(documents(spark, data_dir))
