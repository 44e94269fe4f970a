"""The stored schema of a growing folder equals a full inference, and old files are not read again."""

from __future__ import annotations

import json
import os
import random

from flowgate.sources.inference import merge_types, per_file_types, readable, sql_type
from flowgate.streaming.schema_arrival import run_schema_on_arrival, schema_changes, stored_schema

VALUES = [None, 1, 2, 1.5, "x", True, 12345678901234567890, [], [1], [None], ["a"], [1.5], {"x": 1}, {"x": "s"}, {"y": None}, {"x": {"z": [1]}}, [{"x": 1}], [{"w": None}]]


def _columns(schema):
    return {f.name: sql_type(f.dataType) for f in schema.fields}


def test_schema_follows_each_arrival_without_reading_old_files(spark, tmp_path):
    rng = random.Random(3)
    land = tmp_path / "land"
    (land / "late").mkdir(parents=True)
    lines = {}
    for wave in range(4):
        for i in range(5):
            # Made-up records of random shapes, with some malformed lines from the third wave on.
            records = [json.dumps({k: rng.choice(VALUES) for k in rng.sample("abcdefgh", 3)}) for _ in range(rng.randrange(3))]
            name = f"late/{wave}{i}.json" if i == 2 else f"{wave}{i}.json"
            lines[name] = [*records, *(["oops", ""] if wave > 1 else [])]
            (land / name).write_text("".join(line + "\n" for line in lines[name]))
            os.utime(land / name, (1e9 - wave * 1e6 + i, 1e9 - wave * 1e6 + i))
        run_schema_on_arrival(spark, f"{land}/*", f"{tmp_path}/schema", max_files=2 + wave)
        full = tmp_path / f"full-{wave}.json"
        full.write_text("".join(line + "\n" for part in lines.values() for line in part))
        want = _columns(spark.read.json(str(full)).schema)
        assert _columns(stored_schema(spark, f"{tmp_path}/schema")) == want
        for name in lines:
            # A changed old file would show if it were read again.
            (land / name).write_text('{"never": 1}\n')
            os.utime(land / name, (1e9, 1e9))
    last = {}
    for row in schema_changes(spark, f"{tmp_path}/schema").collect():
        assert row.old_type != row.new_type
        last.setdefault(row.column_path, set()).add(row.new_type)
    assert all(kind in last[name] for name, kind in want.items())


def test_merging_types_ignores_order(spark, tmp_path):
    for seed in range(3):
        rng = random.Random(seed)
        files = {f"f{i}": json.dumps({k: rng.choice(VALUES) for k in "abc"}) for i in range(12)}
        rows = spark.createDataFrame(list(files.items()), "file string, text string")
        types = list(per_file_types(spark, rows, str(tmp_path)).values())
        results = set()
        for _ in range(5):
            rng.shuffle(types)
            merged = types[0]
            for other in types[1:]:
                merged = merge_types(merged, other)
            results.add(sql_type(readable(merged)))
        assert len(results) == 1
