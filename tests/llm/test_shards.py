import zlib
from collections import Counter

import numpy as np
import pytest

from flowgate.llm.shards import assign_shards, permute
from tests.llm.texts import ODD, frame


@pytest.mark.parametrize("total", [1, 2, 3, 5, 16, 17, 1000, 4097])
def test_permutation_is_one_to_one_and_seeded(total):
    rows = np.arange(total)
    assert sorted(permute(rows, total)) == rows.tolist()
    assert permute(rows[-1:], total)[0] == permute(rows, total)[-1]
    if total > 100:
        assert (permute(rows, total) != permute(rows, total, seed=1)).mean() > 0.9


def test_places_do_not_depend_on_the_session(spark):
    docs = frame(spark, list(enumerate(f"text {i}" for i in range(300))))
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    for partitions in ("8", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found.append({r.doc_id: (r.shard, r.slot) for r in assign_shards(docs, 7).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_shards_are_equal_gapless_and_repeatable(spark):
    texts = [*enumerate([*ODD, *(f"text {i}" for i in range(200))]), (3, ""), (3, ""), (None, None)]
    found = assign_shards(frame(spark, texts), 7).collect()
    assert sorted(found, key=repr) == sorted(assign_shards(frame(spark, texts).repartition(5), 7).collect(), key=repr)
    sizes = Counter(r.shard for r in found)
    assert len(found) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))
    by_id = dict(texts)
    for row in found:
        data = (by_id[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 16, zlib.crc32(data)) or row.doc_id == 3
    assert assign_shards(frame(spark, []), 7).count() == 0
