"""One file for each name, whatever its rows; earlier files without rows now are gone."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from flowgate.jobs import delivery
from flowgate.operators.validation import STANDARD_CHECKS, validate
from flowgate.sinks.named_files import write_named_files


def test_each_name_has_one_file_and_a_new_delivery_replaces_the_old(spark, tmp_path):
    rows = [(name, i) for i in range(200) for name in ("big", "a b/c=d%", "é")[: 3 if i < 3 else 1]]
    df = spark.createDataFrame(rows, "who string, n int").repartition(6)
    for keep, names in ((df, ["a b%2Fc=d%.json", "big.json", "é.json"]), (df.where("n > 2"), ["big.json"])):
        written = write_named_files(keep, "who", f"{tmp_path}/out")
        files = sorted(f for f in os.listdir(tmp_path / "out") if not f.startswith("."))
        assert files == written == names
        assert spark.read.schema("n int").json(f"{tmp_path}/out").count() == keep.count()
    assert spark.read.json(f"{tmp_path}/out/big.json").count() == 197
    with pytest.raises(Exception, match="a row has no who"):
        write_named_files(spark.createDataFrame([(None, 1)], "who string, n int"), "who", f"{tmp_path}/out")
    assert os.path.exists(f"{tmp_path}/out/big.json") and not [f for f in os.listdir(tmp_path) if f.startswith(("_next", "_staged"))]


def test_office_files_hold_every_accepted_record_in_its_office_s_file(spark, tiny):
    found = delivery.office_files(spark, tiny).collect()
    accepted = validate(spark.read.parquet(f"{tiny}/person_records.parquet"), STANDARD_CHECKS).accepted.collect()
    codes = {r.office_code for r in spark.read.parquet(f"{tiny}/offices.parquet").collect()}

    def file_of(office):
        code = office.strip(" ").upper()
        return f"{code if code in codes else 'UNKNOWN'}.json"

    assert Counter(map(tuple, found)) == Counter((file_of(r.office), r.batch_id, r.name, r.age, r.office, r.email) for r in accepted)
