import os
import random

import pytest
from tokenizers import Tokenizer

from flowgate.llm.word_tokens import decode, encode, read_vocabulary
from tests.llm.texts import ODD, frame, passages


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return read_vocabulary()


def random_texts(count):
    """Made-up characters: combining marks, rare white space, special-token text and capitals of many scripts."""
    rng = random.Random(8)
    parts = ["a", "É", "é", " ", " ́", " ", " ", "\x85", "\x1c", "Σ", "ΑΣ", "İ", "ǅ", "12", "½", "'s", "'LL", "<|endoftext|>", "<|", "|>", "漢字", "한", "가", "🙂", "!!", "\n", "_", "ß", "﻿"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(count)]


def test_equals_whole_text_encoding_and_decoding(spark, vocabulary):
    texts = list(enumerate([*ODD, *ODD, *passages(2, 20, 60), *random_texts(400)]))
    library = Tokenizer.from_str(vocabulary)
    found = {r.doc_id: r for r in decode(encode(frame(spark, texts), vocabulary), vocabulary).collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[doc_id].ids == ids, text
        assert found[doc_id].decoded == library.decode(ids, skip_special_tokens=False)


def test_odd_ids_no_documents_and_repeated_rows(spark, vocabulary):
    assert decode(encode(frame(spark, []), vocabulary), vocabulary).count() == 0
    assert encode(frame(spark, [(1, "a b"), (1, "a b"), (None, "a")]), vocabulary).count() == 3
    rows = spark.createDataFrame([(1, [320, -1, 10**6, None]), (2, None), (3, [])], "doc_id long, ids array<int>")
    assert {r.doc_id: r.decoded for r in decode(rows, vocabulary).collect()} == {1: "a</w>", 2: "", 3: ""}
