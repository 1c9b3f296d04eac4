"""Decoding Office Open XML workbooks (.xlsx) on executors.

A workbook is a zip of XML parts (ECMA-376): ``xl/workbook.xml`` lists the
sheets in order, ``xl/_rels/workbook.xml.rels`` maps them to their parts,
``xl/sharedStrings.xml`` holds shared text and ``xl/styles.xml`` the number
formats. Each file is decoded on its own inside ``mapInArrow``; a file that
cannot be decoded yields one marker row and never affects other files.
Elements are matched by their local names, so Strict Open XML workbooks, which
use other namespaces, read like any other. A sheet is parsed row by row and its
rows are passed on one at a time; only its filled cells are held in memory.

Two readings are offered:

* ``dense``: what a spreadsheet reader lands, one row per position from A1
  to the last row and column holding something, blanks included; cached
  formula results; missing-value tokens and error cells become blank;
  whole numbers print as integers and date-formatted numbers as date-times.
* ``typed``: non-blank cells with native types, formula text, merged areas
  filled from their top-left cell and ISO date-times.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree as ET

import pyarrow as pa

# Number-format ids that ECMA-376 Part 1 (18.8.30) predefines as dates or times.
BUILTIN_DATE_FORMAT_IDS = frozenset({14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47})

# Texts a reader lands as blank.
MISSING_TEXTS = frozenset({"", "#N/A", "N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>"})

EPOCH_1900 = datetime(1899, 12, 30)
EPOCH_1904 = datetime(1904, 1, 1)
MAX_DATE = datetime(9999, 12, 31, 23, 59, 59)

_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]')

DENSE_SCHEMA = pa.schema(
    [
        ("path", pa.string()), ("sheet_name", pa.string()), ("row_id", pa.int64()), ("column_id", pa.int32()),
        ("value", pa.string()), ("native_type", pa.string()), ("error", pa.string()),
    ]
)
TYPED_SCHEMA = pa.schema(
    [
        ("path", pa.string()), ("sheet_name", pa.string()), ("row_id", pa.int64()), ("column_id", pa.int32()),
        ("value", pa.string()), ("native_type", pa.string()),
    ]
)
SHEETS_SCHEMA = pa.schema([("path", pa.string()), ("sheet_index", pa.int32()), ("sheet_name", pa.string())])
PROBE_SCHEMA = pa.schema([("path", pa.string()), ("readable", pa.bool_()), ("reason", pa.string())])

BATCH_ROWS = 50_000


def _q(tag: str) -> str:
    return f"{{*}}{tag}"


def _is(el, tag: str) -> bool:
    return el.tag.rpartition("}")[2] == tag


# A cell reference in a formula, alone or as part of a range; function names and names with digits are none.
_FORMULA_PART = re.compile(
    r'"(?:[^"]|"")*"|\'(?:[^\']|\'\')*\'|\[[^\]]*\]'
    r"|(?<![A-Za-z0-9_.$])(\$?)([A-Z]{1,3})(\$?)([0-9]{1,7})(?![A-Za-z0-9_.(!])"
    r"|(?<![A-Za-z0-9_.$])(\$?)([A-Z]{1,3}):(\$?)([A-Z]{1,3})(?![A-Za-z0-9_.(!])"
    r"|(?<![A-Za-z0-9_.$])(\$?)([0-9]{1,7}):(\$?)([0-9]{1,7})(?![A-Za-z0-9_.(!])"
)


def column_letters(n: int) -> str:
    out = ""
    while n > 0:
        n, k = divmod(n - 1, 26)
        out = chr(65 + k) + out
    return out


def shifted_formula(text: str, rows: int, columns: int) -> str:
    """A formula as it reads when filled ``rows`` down and ``columns`` to the right: parts without ``$`` move."""

    def column(fixed: str, name: str) -> str:
        return fixed + (name if fixed else column_letters(column_number(name) + columns))

    def row(fixed: str, name: str) -> str:
        return fixed + (name if fixed else str(int(name) + rows))

    def move(m: re.Match) -> str:
        g = m.groups()
        if g[1]:
            return column(*g[0:2]) + row(*g[2:4])
        if g[5]:
            return column(*g[4:6]) + ":" + column(*g[6:8])
        if g[9]:
            return row(*g[8:10]) + ":" + row(*g[10:12])
        return m.group()

    return _FORMULA_PART.sub(move, text)


def column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def parse_ref(ref: str) -> tuple[int, int]:
    m = _REF.match(ref)
    if not m:
        raise ValueError(f"bad cell reference {ref!r}")
    return int(m.group(2)), column_number(m.group(1))


def is_date_format(code: str | None) -> bool:
    """A format is a date format if d, m or y appear outside quoted and bracketed parts."""
    if not code:
        return False
    return re.search("[dmy]", _LITERALS.sub("", code).lower()) is not None


def serial_to_datetime(serial: float, date1904: bool) -> datetime | None:
    """Date-time of a serial day count, rounded to the second; None when out of range.

    1904 system: days from 1904-01-01. 1900 system: days from 1899-12-30, and
    from 1899-12-31 for serials from 1 to below 60 (before the fictitious
    29 February 1900). In both, serials in [0, 1) are times on 1899-12-30.
    """
    if serial < 0 or math.isnan(serial) or math.isinf(serial):
        return None
    if serial < 1:
        base = EPOCH_1900
    elif date1904:
        base = EPOCH_1904
    elif serial < 60:
        base = EPOCH_1900 + timedelta(days=1)
    else:
        base = EPOCH_1900
    try:
        out = base + timedelta(seconds=round(serial * 86400))
    except OverflowError:
        return None
    return out if out <= MAX_DATE else None


def number_text(x: float) -> tuple[str, str]:
    """Text and type of a number: whole numbers as integers, others shortest round-trip."""
    if math.isfinite(x) and x == int(x):
        return str(int(x)), "int"
    return repr(x), "float"


class Workbook:
    """The parts of one workbook needed to read its cells."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        root = ET.fromstring(self.zip.read("xl/workbook.xml"))
        pr = root.find(_q("workbookPr"))
        self.date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
        rels = self._rels("xl/_rels/workbook.xml.rels")
        self.sheets: list[tuple[str, str]] = []
        sheets = root.find(_q("sheets"))
        for s in sheets if sheets is not None else []:
            rid = next(v for k, v in s.attrib.items() if k.endswith("}id"))
            self.sheets.append((s.get("name"), self._part(rels[rid])))
        self.shared = self._shared_strings()
        self.date_styles = self._date_styles()

    def _rels(self, name: str) -> dict[str, str]:
        root = ET.fromstring(self.zip.read(name))
        return {r.get("Id"): r.get("Target") for r in root.findall(_q("Relationship"))}

    @staticmethod
    def _part(target: str) -> str:
        if target.startswith("/"):
            return target.lstrip("/")
        return posixpath.normpath(posixpath.join("xl", target))

    def _shared_strings(self) -> list[str]:
        if "xl/sharedStrings.xml" not in self.zip.namelist():
            return []
        root = ET.fromstring(self.zip.read("xl/sharedStrings.xml"))
        return [_text_of(si) for si in root.findall(_q("si"))]

    def _date_styles(self) -> list[bool]:
        if "xl/styles.xml" not in self.zip.namelist():
            return []
        root = ET.fromstring(self.zip.read("xl/styles.xml"))
        codes: dict[int, str] = {}
        fmts = root.find(_q("numFmts"))
        for f in fmts if fmts is not None else []:
            codes[int(f.get("numFmtId"))] = f.get("formatCode")
        out = []
        xfs = root.find(_q("cellXfs"))
        for xf in xfs if xfs is not None else []:
            fid = int(xf.get("numFmtId", "0"))
            out.append(fid in BUILTIN_DATE_FORMAT_IDS or is_date_format(codes.get(fid)))
        return out

    def raw_cells(self, part: str) -> tuple[dict[tuple[int, int], tuple], list[tuple[int, int, int, int]]]:
        """Cells of a sheet as (kind, raw value, formula, is_date) by position, and its merges."""
        cells: dict[tuple[int, int], tuple] = {}
        merges: list[tuple[int, int, int, int]] = []
        shared: dict[str, tuple[str, int, int]] = {}
        row_no = 0
        with self.zip.open(part) as stream:
            for _, el in ET.iterparse(stream):
                if _is(el, "row"):
                    row_no = int(el.get("r")) if el.get("r") else row_no + 1
                    self._read_row(el, row_no, cells, shared)
                    el.clear()
                elif _is(el, "mergeCell"):
                    a, _, b = el.get("ref").partition(":")
                    merges.append((*parse_ref(a), *parse_ref(b or a)))
        return cells, merges

    def _read_row(self, row, row_no: int, cells: dict, shared: dict) -> None:
        col_no = 0
        for c in row.findall(_q("c")):
            ref = c.get("r")
            r, col_no = parse_ref(ref) if ref else (row_no, col_no + 1)
            t = c.get("t", "n")
            v = c.find(_q("v"))
            text = v.text if v is not None else None
            if t == "inlineStr":
                is_ = c.find(_q("is"))
                text = _text_of(is_) if is_ is not None else None
            elif t == "s" and text is not None:
                text = self.shared[int(text)]
            style = int(c.get("s", "0"))
            is_date = style < len(self.date_styles) and self.date_styles[style]
            cells[(r, col_no)] = (t, text, self._formula(c.find(_q("f")), r, col_no, shared), is_date)

    @staticmethod
    def _formula(f, row: int, column: int, shared: dict) -> str | None:
        """The cell's formula; one filled down or across is stored with its first cell only."""
        if f is None:
            return None
        if f.get("t") == "shared":
            if f.text:
                shared[f.get("si")] = (f.text, row, column)
            elif f.get("si") in shared:
                text, r, c = shared[f.get("si")]
                return shifted_formula(text, row - r, column - c)
        return f.text


def _covering(merges: list[tuple[int, int, int, int]], cells: dict) -> dict[tuple[int, int], tuple[int, int]]:
    """For filled positions covered by a merge, its top-left cell."""
    out = {}
    for r1, c1, r2, c2 in merges:
        size = (r2 - r1 + 1) * (c2 - c1 + 1)
        inside = (
            ((r, c) for r in range(r1, r2 + 1) for c in range(c1, c2 + 1)) if size < len(cells)
            else (p for p in cells if r1 <= p[0] <= r2 and c1 <= p[1] <= c2)
        )
        for p in inside:
            if p in cells and p != (r1, c1):
                out[p] = (r1, c1)
    return out


def _text_of(el) -> str:
    """Concatenated text runs of a string item, leaving out phonetic runs."""
    parts = []
    for child in el:
        if _is(child, "t"):
            parts.append(child.text or "")
        elif _is(child, "r"):
            t = child.find(_q("t"))
            if t is not None:
                parts.append(t.text or "")
    return "".join(parts)


def dense_value(cell: tuple, date1904: bool) -> tuple[str | None, str | None, bool]:
    """Landed text and type of a cell, and whether it occupies its position."""
    kind, text, _, is_date = cell
    if text is None:
        return None, None, False
    if kind == "e":
        return None, None, True
    if kind == "b":
        return ("True" if text.strip() in ("1", "true") else "False"), "bool", True
    if kind == "d":
        return datetime.fromisoformat(text).strftime("%Y-%m-%d %H:%M:%S"), "datetime", True
    if kind in ("s", "inlineStr", "str"):
        if text == "":
            return None, None, False
        if text in MISSING_TEXTS:
            return None, None, True
        return text, "str", True
    x = float(text)
    if is_date:
        d = serial_to_datetime(x, date1904)
        if d is not None:
            return d.strftime("%Y-%m-%d %H:%M:%S"), "datetime", True
    v, nt = number_text(x)
    return v, nt, True


def typed_value(cell: tuple, date1904: bool) -> tuple[str | None, str | None]:
    """Native text and type of a cell: formula text, ISO dates, scientific floats."""
    kind, text, formula, is_date = cell
    if formula is not None:
        return "=" + formula, "str"
    if text is None:
        return None, None
    if kind == "b":
        return ("True" if text.strip() in ("1", "true") else "False"), "bool"
    if kind in ("s", "inlineStr", "str", "e"):
        return text, "str"
    if kind == "d":
        return datetime.fromisoformat(text).strftime("%Y-%m-%dT%H:%M:%S"), "datetime"
    x = float(text)
    if is_date:
        d = serial_to_datetime(x, date1904)
        if d is not None:
            return d.strftime("%Y-%m-%dT%H:%M:%S"), "datetime"
    v, nt = number_text(x)
    if nt == "float" and "e" in v:
        v = "%.8e" % x
    return v, nt


def _dense_sheet(wb: Workbook, part: str) -> tuple[dict, int, int]:
    """Landed values by position, with the last row and column that hold something."""
    cells, merges = wb.raw_cells(part)
    for covered in _covering(merges, cells):
        del cells[covered]
    landed = {}
    max_row = max_col = 0
    for pos, cell in cells.items():
        value, nt, occupied = dense_value(cell, wb.date1904)
        if occupied:
            landed[pos] = (value, nt)
            max_row, max_col = max(max_row, pos[0]), max(max_col, pos[1])
    return landed, max_row, max_col


def decode_dense(path: str, content: bytes) -> Iterator[tuple]:
    wb = Workbook(content)
    sheets = [(name, *_dense_sheet(wb, part)) for name, part in wb.sheets]
    return (
        (path, name, r, c, *landed.get((r, c), (None, None)), None)
        for name, landed, max_row, max_col in sheets
        for r in range(1, max_row + 1)
        for c in range(1, max_col + 1)
    )


def decode_typed(path: str, content: bytes) -> Iterator[tuple]:
    wb = Workbook(content)
    sheets = []
    for name, part in wb.sheets:
        cells, merges = wb.raw_cells(part)
        for covered in _covering(merges, cells):
            del cells[covered]
        values = {p: v for p, cell in cells.items() if (v := typed_value(cell, wb.date1904))[0] is not None}
        sheets.append((name, values, [m for m in merges if m[:2] in values]))

    def rows() -> Iterator[tuple]:
        for name, values, filled in sheets:
            for (r, c), value in sorted(values.items()):
                yield (path, name, r, c, *value)
            for r1, c1, r2, c2 in filled:
                for r in range(r1, r2 + 1):
                    for c in range(c1, c2 + 1):
                        if (r, c) != (r1, c1):
                            yield (path, name, r, c, *values[r1, c1])

    return rows()


def list_sheets(path: str, content: bytes) -> Iterator[tuple]:
    return ((path, i, name) for i, (name, _) in enumerate(Workbook(content).sheets))


def probe(path: str, content: bytes) -> Iterator[tuple]:
    """Whether a file can be landed: all its cells are decoded."""
    decode_dense(path, content)
    return iter([(path, True, None)])


# Each reader decodes the whole file before it returns, so a bad file fails as a
# whole, and then passes on its rows one by one.
READERS = {
    "dense": (decode_dense, DENSE_SCHEMA),
    "typed": (decode_typed, TYPED_SCHEMA),
    "sheets": (list_sheets, SHEETS_SCHEMA),
    "probe": (probe, PROBE_SCHEMA),
}


def _failure_row(mode: str, path: str, reason: str) -> tuple | None:
    if mode == "dense":
        return (path, None, 0, 0, None, None, reason)
    if mode == "probe":
        return (path, False, reason)
    return None


def decode_batches(batches: Iterator[pa.RecordBatch], mode: str) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: decode each (path, content) row on its own."""
    reader, schema = READERS[mode]
    names = schema.names
    buf: list[tuple] = []

    def flush():
        cols = list(zip(*buf)) if buf else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(list(c), type=schema.field(i).type) for i, c in enumerate(cols)], schema=schema)

    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, content in zip(paths, contents):
            try:
                rows = reader(path, content)
            except Exception as exc:  # any decoding failure isolates this file only
                fail = _failure_row(mode, path, f"unreadable workbook: {type(exc).__name__}: {exc}")
                rows = [fail] if fail else []
            for row in rows:
                buf.append(row)
                if len(buf) >= BATCH_ROWS:
                    yield flush()
                    buf = []
    if buf:
        yield flush()
