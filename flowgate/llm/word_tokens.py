"""Encode and decode texts with a BPE vocabulary by way of a table of distinct words.

A text's white space only separates words, so its ids are its words' ids in order. Each distinct word of
the corpus is encoded once. Its ids then return to every position that holds it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from flowgate.llm.blocks import bucket_bits, documents, pack_documents, unpack
from flowgate.llm.words import text_bytes, word_hashes

VOCABULARY = "word_bpe_49k.json"
ENCODED = "doc_id long, ids array<int>"
IDS = pa.list_(pa.int32())
#: Words handed to the encoder at once; its results take far more memory than their ids.
ENCODED_AT_ONCE = 2000


@cache
def tokenizer(vocabulary: str) -> Tokenizer:
    """The encoder of a tokenizer file's content, loaded once in each process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    loaded = Tokenizer.from_str(vocabulary)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def _distinct_words(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts' bounds, hashes of distinct words in order, a position of each, and each position's word."""
    hashes, bounds = word_hashes(text_bytes(table["text"]), fold_case=False)
    return bounds, *np.unique(hashes, return_index=True, return_inverse=True)


def _spell(texts: list[bytes], bounds: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The words at some places, one text's words in memory at a time."""
    order = np.argsort(places)
    cuts = np.searchsorted(places[order], bounds)
    words = np.empty(len(places), object)
    for text, start, low, high in zip(texts, bounds[:-1], cuts[:-1], cuts[1:], strict=True):
        if low < high:
            own = text.split()
            for i in order[low:high]:
                words[i] = own[places[i] - start]
    return words


def _words(packed: bytes) -> list[str]:
    return zstandard.decompress(packed).decode().split(" ")


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids (doc_id, ids) of every text, as the vocabulary's own encoder gives without special tokens.

    `vocabulary` is the content of a tokenizer file that splits at white space. Null, empty and blank texts
    have no ids. Repeated rows and null doc_ids keep their rows. Other columns are ignored.
    """
    bits = bucket_bits(docs)
    blocks = pack_documents(docs)

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, body in zip(batch["block"].to_pylist(), batch["body"].to_pylist(), strict=True):
                table = unpack(body)
                bounds, hashes, first, _ = _distinct_words(table)
                words = _spell(text_bytes(table["text"]), bounds, first)
                owner = (hashes >> np.uint64(64 - bits)).astype(np.int64)
                buckets, cuts = np.unique(owner, return_index=True)
                lists = [b" ".join(part) for part in np.split(words, cuts[1:])] if len(words) else []
                packed = [zstandard.compress(part, 1) for part in lists]
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(buckets, pa.int32()), "block": pa.array([block] * len(buckets), pa.int64()), "words": pa.array(packed, pa.binary()),
                })

    def encode_words(group: pa.Table) -> pa.Table:
        packed_lists = group["words"].to_pylist()
        places: dict[str, int] = {}
        for packed in packed_lists:
            for word in _words(packed):
                places.setdefault(word, len(places))
        encoder = tokenizer(vocabulary)
        encoded = (encoder.encode_batch(part, add_special_tokens=False) for part in batched(places, ENCODED_AT_ONCE))
        ids = pa.chunked_array([pa.array([word.ids for word in part], IDS) for part in encoded], IDS).combine_chunks()
        answers = []
        for packed in packed_lists:
            own = ids.take(pa.array([places[word] for word in _words(packed)]))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, pa.schema([("ids", IDS)]), options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(pa.table({"ids": own}))
            answers.append(sink.getvalue().to_pybytes())
        return pa.table({"block": group["block"], "bucket": group["bucket"], "ids": pa.array(answers, pa.binary())})

    def place(bodies: pa.Table, answers: pa.Table) -> pa.Table:
        answers = dict(zip(answers["bucket"].to_pylist(), answers["ids"].to_pylist(), strict=True))
        lists = pa.chunked_array([c for b in sorted(answers) for c in unpack(answers[b])["ids"].chunks], IDS).combine_chunks()
        parts = []
        for body in bodies["body"].to_pylist():
            table = unpack(body)
            bounds, _, _, inverse = _distinct_words(table)
            for at in range(0, table.num_rows, 500):
                edges = bounds[at : at + 501]
                found = lists.take(pa.array(inverse[edges[0] : edges[-1]]))
                ends = np.cumsum(np.append(0, pc.list_value_length(found).to_numpy(zero_copy_only=False)))[edges - edges[0]]
                parts.append(pa.table({"doc_id": table["doc_id"].slice(at, 500), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.flatten())}))
        return pa.concat_tables(parts)

    words = blocks.mapInArrow(list_words, "bucket int, block long, words binary")
    encoded = words.groupBy("bucket").applyInArrow(encode_words, "block long, bucket int, ids binary")
    return blocks.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(place, ENCODED)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add `decoded`: the pieces of `ids`, looked up by id and put together as the vocabulary's decoder does.

    Null ids decode to an empty text, and ids outside the vocabulary are left out.
    """
    pieces_by_id = {i: piece for piece, i in Tokenizer.from_str(vocabulary).get_vocab(with_added_tokens=True).items()}
    pieces = pa.array([pieces_by_id.get(i) for i in range(max(pieces_by_id) + 1)], pa.string())

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = tokenizer(vocabulary).decoder
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part["ids"]
                flat = ids.flatten()
                inside = pc.fill_null(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(pieces))), False)
                found = pieces.take(pc.if_else(inside, flat, None))
                ends = np.cumsum(np.append(0, pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)))
                if found.null_count:
                    known = found.is_valid()
                    ends = np.append(0, np.cumsum(known.to_numpy(zero_copy_only=False)))[ends]
                    found = found.filter(known)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)
                texts = pc.binary_join(lists, " ") if decoder is None else pa.array([decoder.decode(x.as_py()) for x in lists], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(look_up, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))


def read_vocabulary(path: str | None = None, name: str = VOCABULARY) -> str:
    """Content of a tokenizer file; by default that of `name` in the folder TOKENIZER_DIR names."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], name)).read_text(encoding="utf-8")


def token_round_trip(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text they decode to."""
    vocabulary = read_vocabulary(vocabulary_path)
    tokens = decode(encode(documents(spark, data_dir), vocabulary), vocabulary)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
