"""Union-find over the row segments of bands of sheet rows.

Used inside ``mapInPandas`` on partitions sorted by (upload, sheet, band,
row, first column): bands are streamed one after another, so at most one
band (a bounded number of sheet rows) is held at a time. Segments are
linked when they lie in consecutive rows and their column spans overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

COLUMNS = ("upload_id", "sheet_name", "band", "row_id", "c1", "c2", "node", "n")
OUT_COLUMNS = ["upload_id", "sheet_name", "row_id", "c1", "c2", "n", "root"]


def _roots(rows: list[tuple]) -> list[int]:
    """Smallest node of each segment's component; ``rows`` are sorted by row, then column."""
    nodes = [r[6] for r in rows]
    parent = list(range(len(rows)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    by_row: dict[int, list[int]] = {}
    for i, r in enumerate(rows):
        by_row.setdefault(r[3], []).append(i)
    for r, above in by_row.items():
        below = by_row.get(r + 1)
        if not below:
            continue
        i = j = 0
        while i < len(above) and j < len(below):
            a, b = above[i], below[j]
            if rows[a][4] <= rows[b][5] and rows[b][4] <= rows[a][5]:
                ra, rb = find(a), find(b)
                if ra != rb:
                    if nodes[ra] < nodes[rb]:
                        parent[rb] = ra
                    else:
                        parent[ra] = rb
            if rows[a][5] < rows[b][5]:
                i += 1
            else:
                j += 1
    return [nodes[find(i)] for i in range(len(rows))]


def band_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out: list[tuple] = []
    group: list[tuple] = []
    key = None

    def flush():
        for r, root in zip(group, _roots(group)):
            out.append((r[0], r[1], r[3], r[4], r[5], r[7], root))

    for batch in batches:
        for row in zip(*[batch[c].tolist() for c in COLUMNS]):
            k = row[:3]
            if k != key:
                if group:
                    flush()
                group, key = [], k
            group.append(row)
        if len(out) >= 50_000:
            yield pd.DataFrame(out, columns=OUT_COLUMNS)
            out = []
    if group:
        flush()
    if out:
        yield pd.DataFrame(out, columns=OUT_COLUMNS)
