"""Text rules and column names shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The white space of the corpus rules: [\x20\x09-\x0D].
SPACES = " \t\n\x0b\x0c\r"


def ascii_lower(col: Column) -> Column:
    """A-Z lower-cased, every other character as it is."""
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def without_spaces(col: Column) -> Column:
    """The text with every white space character deleted."""
    return F.translate(col, SPACES, "")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
