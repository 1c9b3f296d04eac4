"""Column expressions over the landed cell table.

Every function here returns a native Spark ``Column``: the work stays in the
JVM, inside whole-stage code generation, with no Python per row.
"""

from __future__ import annotations

import functools
import unicodedata
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the configuration sheets that old-template workbooks carry next to
# their data sheets.
CONFIG_SHEETS = (
    "DataSet",
    "DataMap",
    "Rules",
    "Palette",
    "PickList",
    "MetaData",
    "TemplateValidationMap",
)

# Text values that spreadsheet readers commonly treat as "no value".
MISSING_TOKENS = ("N/A", "#N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>")

# White space as Python's str.isspace() sees it: ASCII white space, the
# information separators 0x1c-0x1f, NEL and every Unicode space separator.
_WHITE_SPACE = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]+"

_DATE_TIME = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _WHITE_SPACE + r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
)

# A plain decimal number: sign, digits with at most one point, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


@functools.lru_cache(maxsize=1)
def _numeric_class() -> str:
    """Java regex class for characters Python's str.isnumeric() accepts.

    Java's ``\\p{N}`` covers the Unicode number categories; Python also counts
    ideographs that carry a numeric value (such as CJK numerals). Those are
    derived here from the Unicode database rather than listed by hand.
    """
    extra = [
        cp
        for cp in range(0x110000)
        if chr(cp).isnumeric() and not unicodedata.category(chr(cp)).startswith("N")
    ]
    ranges: list[tuple[int, int]] = []
    for cp in extra:
        if ranges and ranges[-1][1] == cp - 1:
            ranges[-1] = (ranges[-1][0], cp)
        else:
            ranges.append((cp, cp))
    parts = "".join(
        f"\\x{{{a:x}}}" if a == b else f"\\x{{{a:x}}}-\\x{{{b:x}}}" for a, b in ranges
    )
    return r"[\p{N}" + parts + "]"


def is_date_time_text(value: Column) -> Column:
    """True when the whole text is a real calendar date and time.

    Four-digit year from 0001, month and day of one or two digits, white
    space, then hour, minute and second of one or two digits. The shape is
    checked by a regex first, so the strict calendar parse runs only on the
    few texts that look like a date-time.
    """
    parsed = F.try_to_timestamp(F.regexp_replace(value, _WHITE_SPACE, " "), F.lit("yyyy-M-d H:m:s"))
    return F.coalesce(
        F.when(value.rlike(_DATE_TIME) & ~value.startswith("0000"), parsed.isNotNull()),
        F.lit(False),
    )


def is_numeric_text(value: Column) -> Column:
    """True when the text is not empty and every character is numeric."""
    return F.coalesce(value.rlike("^" + _numeric_class() + r"+\z"), F.lit(False))


def cell_type(value: Column, error: Column | None = None) -> Column:
    """Date, Number or Text from the text alone; unknown on marker rows."""
    label = (
        F.when(is_date_time_text(value), F.lit("Date"))
        .when(is_numeric_text(value), F.lit("Number"))
        .otherwise(F.lit("Text"))
    )
    if error is None:
        return label
    return F.when(error.isNotNull(), F.lit("unknown")).otherwise(label)


def value_number(value: Column, native_type: Column | None = None) -> Column:
    """Numeric reading of a cell: null unless the text is a plain decimal."""
    number = F.when(value.rlike(PLAIN_NUMBER), value.try_cast("double"))
    if native_type is None:
        return number
    return (
        F.when((native_type == "bool") & (value == "True"), F.lit(1.0))
        .when((native_type == "bool") & (value == "False"), F.lit(0.0))
        .otherwise(number)
    )


def date_format_loose(number_format: Column) -> Column:
    """True if the format has d, m or y anywhere, in either case."""
    return F.lower(number_format).rlike("[dmy]")


def strip_format_literals(number_format: Column) -> Column:
    """Remove quoted text, bracketed text and backslash-escaped characters."""
    return F.regexp_replace(number_format, r'"[^"]*"|\[[^\]]*\]|\\.', "")


def date_format_strict(number_format: Column) -> Column:
    """The loose test applied after removing literal parts of the format."""
    return date_format_loose(strip_format_literals(number_format))


def scientific_text(number: Column) -> Column:
    """Python's ``'%.8e' % x``: 8 decimals, sign and two or more exponent digits."""
    return F.format_string("%.8e", number)


def needs_exponent(number: Column) -> Column:
    """True when the shortest text of a double would use an exponent."""
    magnitude = F.abs(number)
    return (number != 0) & ((magnitude < 1e-4) | (magnitude >= 1e16))


def run_id(at: datetime) -> str:
    """Run identifier: 'R', the time as yyyyMMddHHmmss and six microsecond digits."""
    return "R" + at.strftime("%Y%m%d%H%M%S") + f"{at.microsecond:06d}"


def clock_text(seconds: Column, between: str = " ") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of whole seconds since 1970, free of any time zone and its clock changes."""
    day = 86_400
    since = F.make_dt_interval(F.floor(seconds / day).cast("int"), F.lit(0), F.lit(0), F.pmod(seconds, F.lit(day)).cast("decimal(18,6)"))
    text = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since).cast("string")
    return text if between == " " else F.replace(text, F.lit(" "), F.lit(between))


def utc_text(ts: Column) -> Column:
    """A timestamp as UTC wall-clock text to the second, whatever the session time zone."""
    return clock_text(F.unix_seconds(ts))
