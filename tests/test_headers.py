"""Fields matched to headers against trying every assignment, and records recovered below them. The returns are made up for the tests."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import product

from fixtures import FIELD_SPEC_SCHEMA, LOADED
from test_audit import STAFF, cell, landed, people, staff, table

from cellwise.operators.headers import chosen_columns
from cellwise.plans import locate


def plain(fields, pairs):
    """The best of all assignments, by total cost and then by columns."""
    cost = {(f, c): Fraction(d, n) for f, c, d, n in pairs}
    options = [[*sorted(c for f2, c in cost if f2 == f), None] for f in range(fields)]
    best = None
    for choice in product(*options):
        used = [c for c in choice if c is not None]
        if len(used) == len(set(used)):
            total = sum(cost[f, c] if c is not None else Fraction(8, 10) for f, c in enumerate(choice))
            rank = total, [c if c is not None else 10**9 for c in choice]
            if best is None or rank < best[0]:
                best = rank, list(choice)
    return best[1]


def test_assignment_is_the_best_of_all():
    rng = random.Random(1)
    for _ in range(400):
        fields, columns = rng.randrange(1, 5), rng.sample(range(1, 30), rng.randrange(1, 5))
        pairs = []
        for f, c in product(range(fields), columns):
            length = rng.choice([4, 5, 6, 10])
            distance = rng.randrange(length + 1)
            if 10 * distance <= 8 * length:
                pairs.append((f, c, distance, length))
        assert chosen_columns(fields, pairs) == plain(fields, pairs)


def matched(spark, folder, upload):
    rows = locate.match_shifted_fields(spark, folder).where(f"upload_id = {upload}").collect()
    return {r.field_id: (r.header_row, r.header_column, r.header, None if r.cost is None else round(r.cost, 6)) for r in rows}


def test_moved_and_renamed_columns(spark, scratch_dir):
    moved = [["Extra", "weekly hours", "StartDate", " ROLE", "Ages", None, "Name", "Staff Ref"], ["x", "37", None, "Cook", "40", None, "Ann", "7"]]
    cells = staff(1, people(1)) + table(2, "Staff", [["Name", "Role"], *moved]) + table(3, "Staff", [["Name", "Role", "something else"]]) + table(4, "Cover", [["Name"]])
    cells += [cell(5, "Staff", r, c, v) for r in (9, 4) for c, v in enumerate(STAFF, 1)] + cells[:9]
    folder = landed(spark, f"{scratch_dir}/l", cells)
    assert matched(spark, folder, 1) == {f: (4, i + 2, f, 0.0) for i, f in enumerate(STAFF)}
    assert matched(spark, folder, 2) == {
        "StaffRef": (2, 8, "Staff Ref", 0.0), "Name": (2, 7, "Name", 0.0), "Age": (2, 5, "Ages", 0.25), "Role": (2, 4, " ROLE", 0.0),
        "StartDate": (2, 3, "StartDate", 0.0), "WeeklyHours": (2, 2, "weekly hours", 0.0),
    }
    assert matched(spark, folder, 3) == {f: (None, None, None, None) for f in STAFF}
    assert matched(spark, folder, 4) == {} and matched(spark, folder, 5)["Age"] == (4, 3, "Age", 0.0)


def test_recover_lost_datasets(spark, scratch_dir):
    cells = staff(1, people(1, 2), "Stuff list") + staff(2, people(3))
    cells += [cell(1, "Staff", 7, 1, "Vacancies"), cell(1, "Staff", 8, 2, "99"), cell(1, "Staff", 2, 1, "Vacancies")]
    folder = landed(spark, f"{scratch_dir}/l", [c for c in cells if c[4] is not None or c[2] < 7])
    got = {tuple(r) for r in locate.recover_lost_datasets(spark, folder).collect()}
    want = {(1, "Staff", f, 4 + n, 2 + i, v) for n in (1, 2) for i, (f, v) in enumerate(zip(STAFF, people(n)[0])) if v is not None}
    assert got == want


def test_stored_returns(spark, small_dir):
    """Where headers stand as declared, a field's column is the one that its offset gives."""
    found = {(r.upload_id, r.dataset_id, r.field_id): r for r in locate.match_shifted_fields(spark, small_dir).collect()}
    placed = locate.header_conformance(spark, small_dir).where("status in ('exact', 'loose')").collect()
    assert placed and sum(found[r.upload_id, r.dataset_id, r.field_id].header == r.header for r in placed) > 0.9 * len(placed)
    assert len(found) == locate.match_shifted_fields(spark, small_dir).count()


def test_undeclared_columns(spark, small_dir):
    """Against a walk over every cell of every sheet."""
    cells = {(r.upload_id, r.sheet_name, r.row_id, r.column_id): r.value for r in spark.read.parquet(f"{small_dir}/sheet_cells.parquet").collect()}
    single = {(r.upload_id, r.dataset_id) for r in locate.find_start_anchors(spark, small_dir).where("match_count = 1").collect()}
    areas = {}
    for r in locate.build_field_map(spark, small_dir).where("anchor_row is not null").collect():
        if (r.upload_id, r.dataset_id) in single:
            areas.setdefault((r.upload_id, r.sheet_name, r.dataset_id), []).append((r.start_row, r.end_row, r.field_column))
    found = {}
    for (upload, sheet, row, column), value in cells.items():
        for (u, s, dataset), fields in areas.items():
            first = min(f[0] for f in fields)
            inside = any(row >= first and (end is None or row < end) for _, end, _ in fields)
            if (u, s) == (upload, sheet) and value is not None and inside and column not in {f[2] for f in fields}:
                found.setdefault((dataset, cells.get((upload, sheet, first - 1, column))), []).append(upload)
    want = {(*k, len(set(v)), len(v)) for k, v in found.items()}
    assert {tuple(r) for r in locate.undeclared_columns(spark, small_dir).collect()} == want


def test_extra_column_beside_a_dataset(spark, scratch_dir):
    rows = staff(1, people(1, 2)) + [cell(1, "Staff", 4, 9, "Shoe size"), cell(1, "Staff", 5, 9, "41"), cell(1, "Staff", 6, 9, "38"), cell(1, "Staff", 6, 10, "note"), cell(1, "Staff", 4, 11, "Unused")]
    folder = landed(spark, f"{scratch_dir}/l", rows + rows)
    assert {tuple(r) for r in locate.undeclared_columns(spark, folder).collect()} == {("Staff", "Shoe size", 1, 2), ("Staff", None, 1, 1)}
