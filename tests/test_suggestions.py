"""Suggested values against a comparison with the whole list. Entries are made up for the test."""

from __future__ import annotations

import random

from cellwise.operators.suggestions import suggest_values
from cellwise.plans import validate


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(value, allowed):
    if value is None:
        return None, None
    found = [(edits(value.strip().lower(), a.strip().lower()), i, a) for i, a in enumerate(allowed) if a is not None]
    found = [(d, i, a) for d, i, a in found if 10 * d <= 3 * len(a.strip())]
    return (min(found)[2], min(found)[0]) if found else (None, None)


def test_nearest_of_the_whole_list(spark):
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("abÉ ") for _ in range(n))
    lists = {"L": [word(rng.randrange(1, 24)) for _ in range(40)] + ["", "abab"], "Roles": ["Nurse", "Senior Carer", "nurse", "Cook ", "日本語テキスト一二三"], "none": []}
    entries = [("Roles", v) for v in ("nurse ", "Nurs", "Nurse Practitioner", "COOK", "Sneior carer", "", " ", None, "日本語テキスト一二", "x" * 9000)] + [("none", "a"), ("gone", "b")]
    for _ in range(500):
        text = list(rng.choice(lists["L"]))
        for _ in range(rng.randrange(7)):
            at = rng.randrange(len(text) + 1)
            text[at : at + rng.randrange(2)] = rng.choice(["", "a", "É", "x"])
        entries.append(("L", "".join(text)))
    df = spark.createDataFrame([(i, *e) for i, e in enumerate(entries)], "i int, list string, value string")
    got = suggest_values(df, spark.createDataFrame(list(lists.items()), "list string, allowed array<string>"), "list").collect()
    assert len(got) == len(entries)
    for r in got:
        assert (r.suggestion, r.distance) == plain(r.value, lists.get(r.list, [])), r


def test_failed_list_checks(spark, small_dir):
    failed = validate.check_picklist_job(spark, small_dir).where("result = 0 and value is not null")
    lists = {r.rule_id: r.allowed for r in validate.shared_rule_set(spark, small_dir).checks.where("keyword = 'PickList'").collect()}
    got = validate.suggest_allowed_values(spark, small_dir).collect()
    assert len(got) == failed.count() > 0
    assert all((r.suggestion, r.distance) == plain(r.value, lists[r.rule_id]) for r in got)
