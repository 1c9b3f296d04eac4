"""Profile jobs against plain versions, on small made-up tables and on stored returns."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from cellwise.functions.cells import value_number
from cellwise.operators import datasets, profiling
from cellwise.plans import locate, profiles, publish
from cellwise.sources.sinks import ParquetSink


def plain_keys(rows, columns):
    unique = lambda s: len({tuple(r[columns.index(c)] for c in s) for r in rows}) == len(rows)
    found = []
    for size in range(1, len(columns) + 1):
        found += [s for s in combinations(columns, size) if not any(set(k) <= set(s) for k in found) and unique(s)]
    return found if len(rows) > 1 else []


@pytest.mark.parametrize("seed", range(6))
def test_candidate_keys(spark, seed, monkeypatch):
    monkeypatch.setattr(profiling, "SAMPLE_ROWS", 5)
    monkeypatch.setattr(profiling, "PASS_SETS", 3)
    rng = random.Random(seed)
    columns = ["a", "b", "c", "d"]
    rows = [tuple(rng.choice([None, "", "x", "y", "z"][:k]) for k in (5, 4, 5, 3)) for _ in range(rng.choice([1, 8, 12, 20]))]
    rows = list(dict.fromkeys(rows)) if seed % 3 else rows
    table = spark.createDataFrame(rows, "a string, b string, c string, d string")
    assert profiling.candidate_keys(table, columns) == plain_keys(rows, columns)


def test_nulls_in_other_columns_differ(spark):
    table = spark.createDataFrame([(None, "x"), ("x", None)], "a string, b string")
    assert profiling.candidate_keys(table, ["a", "b"]) == [("a",), ("b",)]


def test_candidate_keys_of_stored_tables(spark, small_dir):
    targets, tables = publish.published_tables(spark, small_dir)
    want = set()
    for t in targets:
        columns = ["upload_id", *t.columns]
        want |= {(t.dataset_id, k) for k in plain_keys([tuple(r) for r in tables[t.dataset_id].select(*columns).collect()], columns)}
    assert {(r.dataset_id, tuple(r.key_columns)) for r in profiles.candidate_keys(spark, small_dir).collect()} == want


def test_contained_fields(spark, small_dir):
    held = defaultdict(set)
    for r in locate.extract_field_cells(spark, small_dir).where("value is not null").collect():
        held["field", r.dataset_id, r.field_id].add(r.value)
    for r in spark.read.parquet(f"{small_dir}/picklist_values.parquet").where("value is not null").collect():
        held["list", None, r.list_name].add(r.value)
    want = {(*a[1:], *b, len(held[a])) for a in held for b in held if a != b and a[0] == "field" and held[a] <= held[b]}
    assert {tuple(r) for r in profiles.contained_fields(spark, small_dir).collect()} == want


def test_contained_sets(spark):
    rows = [("a", "1"), ("a", "1"), ("a", "2"), ("b", "1"), ("b", "2"), ("c", "1"), ("c", "3"), ("d", None), ("e", "1 ")]
    got = profiling.contained_sets(spark.createDataFrame(rows, "o string, value string"), ["o"]).collect()
    assert {(r.contained.o, r.container.o, r.distinct_values) for r in got} == {("a", "b", 2), ("b", "a", 2)}


def plain_format(text):
    signs = {"Nd": "9", "Lu": "A", "Ll": "a", "Lt": "a", "Lm": "a", "Lo": "a"}
    runs = groupby(text, lambda c: signs.get(unicodedata.category(c)))
    return "".join(sign or "".join(run) for sign, run in runs)


def test_text_format(spark):
    texts = {"2024-03-01": "9-9-9", "Senior Carer ": "Aa Aa ", "INC-0042": "A-9", "١٢x": "9a", "ÉCole日本ǅ": "Aa", "": "", "a1  b½²": "a9  a½²", "___": "___"}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.f for r in df.withColumn("f", profiling.text_format(F.col("t"))).collect()} == texts


def test_value_formats(spark, small_dir, scratch_dir):
    cells = {(r.upload_id, r.dataset_id, r.field_id, r.row_id, r.column_id): r.value for r in locate.extract_field_cells(spark, small_dir).collect() if r.value is not None}
    formats = defaultdict(Counter)
    for k, v in cells.items():
        formats[k[1:3]][plain_format(v)] += 1
    want = {(*f, shape, n, n >= 0.05 * c.total()) for f, c in formats.items() for shape, n in c.items()}
    sink = ParquetSink(scratch_dir)
    assert {tuple(r) for r in profiles.value_formats(spark, small_dir, sink=sink).collect()} == want
    unusual = sink.read(spark, "audit", "unusual_values").collect()
    common = {w[:3] for w in want if w[4]}
    assert {(r.upload_id, r.dataset_id, r.field_id, r.row_id, r.column_id): r.value for r in unusual} == {
        k: v for k, v in cells.items() if (*k[1:3], plain_format(v)) not in common
    }


T0 = datetime(2025, 1, 1)


def test_record_history(spark):
    """Random versions of returns; the history gives every past state back."""
    rng = random.Random(4)
    uploads, records, states = [], [], defaultdict(dict)
    for i in range(120):
        submitter, at = rng.choice([1, 2, 3, None]), T0 + timedelta(hours=rng.randrange(40))
        uploads.append((i, submitter, "2025-Q1", at))
        own = {r: rng.choice(["x", "y", None]) for r in rng.sample("abcd", rng.randrange(5))}
        records += [(i, r, v) for r, v in own.items()]
        if submitter:
            states[submitter][at] = own  # the greatest id of one instant comes last
    df = spark.createDataFrame(uploads, "upload_id long, submitter_id long, period string, submitted_at timestamp")
    history = datasets.record_history(spark.createDataFrame(records, "upload_id long, ref string, v string"), df, "ref", ["v"])
    rows = history.collect()
    for hour in range(-1, 41):
        moment = T0 + timedelta(hours=hour, minutes=30 * (hour % 2))
        want = {(s, r, v) for s, own in states.items() if any(t <= moment for t in own) for r, v in own[max(t for t in own if t <= moment)].items()}
        got = [(r.submitter_id, r.ref, r.v) for r in rows if r.valid_from <= moment and (r.valid_to is None or r.valid_to > moment)]
        assert len(got) == len(want) and set(got) == want
    runs = defaultdict(list)
    for r in rows:
        runs[r.submitter_id, r.ref].append((r.valid_from, r.valid_to, r.v))
    assert all(a[1] < b[0] or a[2] != b[2] for own in runs.values() for a, b in zip(sorted(own, key=lambda v: v[0]), sorted(own, key=lambda v: v[0])[1:]))


def test_staff_records_at(spark, small_dir):
    """Once everything was submitted, the state is that of the last upload of each return."""
    got = profiles.staff_records_at(spark, small_dir, datetime(2100, 1, 1)).count()
    landed = publish.raw_cells(spark, small_dir, ["upload_id"]).distinct()
    uploads = spark.read.parquet(f"{small_dir}/uploads.parquet").where("submitter_id is not null").join(landed, "upload_id", "left_semi")
    last = uploads.groupBy("submitter_id", "period").agg(F.max_by("upload_id", F.struct("submitted_at", "upload_id")).alias("upload_id"))
    staff = publish.pivot_dataset(spark, small_dir, "Staff").where("StaffRef is not null").join(last, "upload_id")
    assert got == staff.select("upload_id", "StaffRef").distinct().count() > 0


def test_drift(spark):
    rng = random.Random(7)
    data = {("ages", p): [float(round(rng.gauss(40 + 8 * (p == "3"), 10))) for _ in range(n)] for p, n in (("1", 9000), ("2", 20000), ("3", 7000))}
    data |= {("few", "1"): [3.0], ("few", "4"): [3.0, 5.0, 9.0, 9.0]}
    rows = [(o, p, x) for (o, p), xs in data.items() for x in xs]
    got = {(r.o, r.p): r for r in profiling.drift(spark.createDataFrame(rows, "o string, p string, x double"), ["o"], "p", "x").collect()}
    assert set(got) == set(data)
    share = lambda xs, x: sum(v <= x for v in xs) / len(xs)
    for (o, p), xs in data.items():
        r, before = got[o, p], max((q for n, q in data if n == o and q < p), default=None)
        assert r.numbers == len(xs) and r.previous_period == before
        for q in (25, 50, 75):
            v = r[f"p{q}"]
            assert v in xs and share(xs, v) >= q / 100 - 0.01 and sum(x >= v for x in xs) / len(xs) >= 0.99 - q / 100
        if before:
            exact = max(abs(share(xs, x) - share(data[o, before], x)) for x in {*xs, *data[o, before]})
            assert abs(r["shift"] - exact) <= 0.02 and r.moved == (r["shift"] > 0.1)
        else:
            assert r["shift"] is None and r.moved is None


def test_number_drift_counts(spark, small_dir):
    got = profiles.number_drift(spark, small_dir).groupBy("dataset_id", "field_id").agg(F.sum("numbers").alias("n")).collect()
    current = publish.raw_cells(spark, small_dir, ["upload_id"]).distinct()
    from cellwise.operators.register import current_landed_uploads

    current = current_landed_uploads(spark.read.parquet(f"{small_dir}/uploads.parquet"), current)
    cells = locate.extract_field_cells(spark, small_dir).where("native_type in ('int', 'float')").withColumn("x", value_number(F.col("value"))).where("x is not null")
    want = cells.join(current, "upload_id", "left_semi").select("upload_id", "dataset_id", "field_id", "row_id").distinct().groupBy("dataset_id", "field_id").count().collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in want} and want
