"""Per-file schema inference in one pass equals inferring each file on its own."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from flowgate.jobs.landing_jobs import sql_type
from flowgate.sources.inference import per_file_schemas
from flowgate.sources.landing import relative_name

# Made-up JSON Lines files covering the shapes a reader meets: merges, arrays of objects,
# corrupt lines, trailing junk, two objects on a line, blank lines and a file of junk only.
FILES = {
    "a.json": '{"a":1,"b":{"x":1}}\n{"a":2,"b":{"y":"s"}}\n',
    "b.json": '{"a":"text"}\n[{"c":1.5},{"c":2}]\n{}}\n',
    "c.json": 'oops\n{"d":null}\n{"e":[1,2]} tail\n',
    "sub/d.json": '{"a":1}{"a":"x"}\n\n  \n{"f":[]}\n',
    "e.json": "only junk\n",
}


def test_one_pass_matches_per_file_reads(spark, scratch):
    for name, text in FILES.items():
        os.makedirs(os.path.dirname(f"{scratch}/person/{name}"), exist_ok=True)
        with open(f"{scratch}/person/{name}", "w") as f:
            f.write(text)
    lines = spark.read.text(f"{scratch}/person/*").select(
        relative_name(spark, F.col("_metadata.file_path"), scratch).alias("file"), F.col("value").alias("text"))
    got = per_file_schemas(spark, lines, f"{scratch}/work", files_per_job=2)
    for name in FILES:
        own = spark.read.json(f"{scratch}/person/{name}").schema
        want = {f.name: sql_type(f.dataType) for f in own.fields if f.name != "_corrupt_record"}
        have = {f.name: sql_type(f.dataType) for f in got["person/" + name].fields} if "person/" + name in got else {}
        assert have == want, name
    assert not os.path.exists(f"{scratch}/work") or not any(n.startswith("_inference") for n in os.listdir(f"{scratch}/work"))
