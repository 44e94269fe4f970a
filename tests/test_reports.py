"""Approximate and pairwise reports against exact brute-force answers, and spec checks."""

from __future__ import annotations

import json
import math
import random
import unicodedata
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from flowgate.jobs import record_reports, spec_checks
from flowgate.reports.duplicates import _meeting_keys, similar_names
from flowgate.reports.quality import completeness_profile


def _records(data_dir):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{data_dir}/person_records.parquet')").fetchall()


@pytest.mark.parametrize("folder", ["tiny", "small"])
def test_approx_distinct_names_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    names = defaultdict(set)
    rows = defaultdict(int)
    for r in _records(data_dir):
        office, name = r[4], r[2]
        rows[office] += 1
        if name is not None:
            names[office].add(name)
    got = {r.office: (r.rows, r.approx_names) for r in record_reports.approx_distinct_names_by_office(spark, data_dir).collect()}
    assert set(got) == set(rows)
    for office, (n, approx) in got.items():
        exact = len(names[office])
        assert n == rows[office]
        if exact <= 100:
            assert approx == exact
        else:
            assert abs(approx - exact) <= 0.05 * exact


def test_age_quartiles_within_rank_error(spark, small):
    ages = defaultdict(list)
    for r in _records(small):
        if r[3] is not None:
            ages[r[4]].append(r[3])
    got = record_reports.age_quantiles_by_office(spark, small).collect()
    assert {r.office for r in got} == set(ages)
    for r in got:
        values = sorted(ages[r.office])
        n = len(values)
        assert r.ages == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = math.ceil(q * n)
            tolerance = max(1, 0.01 * n)
            assert lo - tolerance <= target <= hi + tolerance


def _trigrams(s):
    return {s[i:i + 3] for i in range(len(s) - 2)}


def test_similar_names_equals_brute_force(spark):
    # Made-up name forms with near and far spellings in two groups.
    forms = [
        ("A", "maria lopez"), ("A", "mario lopez"), ("A", "maria lopes"), ("A", "john smith"), ("A", "jon smith"),
        ("A", "abcdefghij"), ("A", "abcdefghik"), ("B", "maria lopez"), ("B", "zed"), ("B", "zee"), ("B", "ab"),
        ("A", "xxxxxxxxxxxxxxxxxxxx"), ("A", "xxxxxxxxxxxxxxxxxxxy"),
    ]
    df = spark.createDataFrame(forms, "office string, form string")
    got = {(r.office, r.name_a, r.name_b): r.similarity for r in similar_names(df, "office", "form", 0.8).collect()}
    want = {}
    for g in {f[0] for f in forms}:
        names = sorted({f for o, f in forms if o == g and len(f) >= 3})
        for i, a in enumerate(names):
            for b in names[i + 1:]:
                ta, tb = _trigrams(a), _trigrams(b)
                sim = len(ta & tb) / len(ta | tb)
                if sim >= 0.8:
                    want[(g, a, b)] = sim
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_names_of_any_length_equal_brute_force(spark, threshold):
    # Made-up forms: a single trigram, few different letters, and more trigrams than are paired.
    draw = random.Random(3)
    long = ["".join(draw.choices("abcdefgh 🙂é", k=n)) for n in (60, 75, 82, 90, 200)]
    forms = {"aaa", "aaaa", "aaaaa", "aab", "aaab", "abab", "ababab", *long, *(f[:-k] for f in long for k in (1, 9, 14)), *(f"x{f}" for f in long)}
    forms |= {"".join(draw.choices("ab", k=draw.randint(3, 9))) for _ in range(150)}
    got = similar_names(spark.createDataFrame([("A", f) for f in forms], "office string, form string"), "office", "form", threshold).collect()
    grams = {f: _trigrams(f) for f in forms}
    want = {(a, b) for a in forms for b in forms if a < b and len(grams[a] & grams[b]) >= threshold * len(grams[a] | grams[b])}
    assert sorted((r.name_a, r.name_b) for r in got) == sorted(want)


def test_forms_with_one_rare_trigram_in_common_do_not_meet(spark):
    made_up = spark.createDataFrame([(list("abcdefghij"),), (list("aklmnopqrs"),), (list("abcdefghix"),)], "grams array<string>")
    one, other, near = (set(r[0]) for r in made_up.select(_meeting_keys(F.lit("A"), F.col("grams"), 0.8)).collect())
    assert not one & other
    assert one & near


def test_near_duplicate_persons_on_tables(spark, small):
    got = record_reports.near_duplicate_persons(spark, small).collect()
    for r in got:
        ta, tb = _trigrams(r.name_a), _trigrams(r.name_b)
        assert r.name_a < r.name_b
        assert len(ta & tb) / len(ta | tb) >= 0.8 - 1e-12
    accepted = [
        r for r in _records(small)
        if r[4] is not None and r[4].strip(" ") != "" and r[3] is not None and r[2] is not None
    ]
    groups = defaultdict(set)
    for r in accepted:
        form = " ".join(unicodedata.normalize("NFC", r[2]).lower().split(" ")).strip(" ")
        while "  " in form:
            form = form.replace("  ", " ")
        if len(form) >= 3:
            groups[r[4].strip(" ").upper()].add(form)
    want = set()
    for g, names in groups.items():
        names = sorted(names)
        for i, a in enumerate(names):
            for b in names[i + 1:]:
                ta, tb = _trigrams(a), _trigrams(b)
                if len(ta & tb) >= 0.8 * len(ta | tb):
                    want.add((g, a, b))
    assert {(r.office, r.name_a, r.name_b) for r in got} == want


def _specs(data_dir):
    return duckdb.connect().execute(
        f"SELECT spec_id, spec_json FROM read_parquet('{data_dir}/dataflow_specs.parquet')").fetchall()


def test_sink_naming_matches_documents(spark, tiny):
    want = set()
    for spec_id, doc in _specs(tiny):
        for flow in json.loads(doc).get("dataflows", []):
            for i, sink in enumerate(flow.get("sinks", [])):
                stem = {"ok_with_date": "STANDARD_OK", "validation_ko": "STANDARD_KO"}.get(sink["input"], sink.get("name", ""))
                want.add((spec_id, flow["name"], i, sink["input"], stem, tuple(f"{p}/{stem}" for p in sink["paths"])))
    got = {(r.spec_id, r.dataflow, r.sink_index, r.input, r.stem, tuple(r.targets))
           for r in spec_checks.sink_naming(spark, tiny).collect()}
    assert got == want


def test_spec_lint_finds_every_problem(spark, tiny):
    known_steps = {"validate_fields", "add_fields"}
    want = set()
    for spec_id, doc in _specs(tiny):
        flows = json.loads(doc).get("dataflows", [])
        if not flows:
            want.add((spec_id, None, "no_dataflows", ""))
        for flow in flows:
            names = {s["name"] for s in flow.get("sources", [])}
            for step in flow.get("transformations", []):
                params = step.get("params", {})
                if step["type"] not in known_steps:
                    want.add((spec_id, flow["name"], "unknown_step_type", f"{step['name']}:{step['type']}"))
                if params.get("input") is not None and params["input"] not in names:
                    want.add((spec_id, flow["name"], "unresolved_input", f"{step['name']}:{params['input']}"))
                if step["type"] == "validate_fields":
                    for v in params.get("validations", []):
                        for rule in v["validations"]:
                            if rule not in ("notEmpty", "notNull"):
                                want.add((spec_id, flow["name"], "unknown_rule", f"{v['field']}:{rule}"))
                    names |= {"validation_ok", "validation_ko", f"{step['name']}_ok", f"{step['name']}_ko"}
                if step["type"] == "add_fields":
                    fields = params.get("addFields", [])
                    for j, f in enumerate(fields):
                        if f["function"] != "current_timestamp":
                            want.add((spec_id, flow["name"], "unknown_function", f"{f['name']}:{f['function']}"))
                        for e in fields[:j]:
                            if e["name"].lower() == f["name"].lower():
                                want.add((spec_id, flow["name"], "case_clash", f"{e['name']}/{f['name']}"))
                    names.add(step["name"])
            for sink in flow.get("sinks", []):
                if sink["input"] not in names:
                    want.add((spec_id, flow["name"], "unresolved_input", f"{sink['name']}:{sink['input']}"))
                if not sink.get("paths"):
                    want.add((spec_id, flow["name"], "empty_paths", sink["name"]))
    got = {(r.spec_id, r.dataflow, r.kind, r.detail) for r in spec_checks.spec_problems(spark, tiny).collect()}
    assert got == want


def test_completeness_profile_groups_one_column_at_a_time(spark, capsys):
    rows = [("a", math.nan, ["x"]), ("a", math.nan, ["x"]), (" ", 0.0, [None]), ("", -0.0, []), (None, None, None)]
    profile = completeness_profile(spark.createDataFrame(rows, "text string, number double, list array<string>"))
    assert {tuple(r) for r in profile.collect()} == {("text", 1, 2, 3), ("number", 1, None, 2), ("list", 1, None, 3)}
    profile.explain()
    assert "Expand" not in capsys.readouterr().out  # that would make a wide row of every value
