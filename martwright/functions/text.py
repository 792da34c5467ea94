"""String functions.

The first argument is a column or column name. Other arguments are literals or columns.
Lengths and positions are measured in code points, and a null input returns null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.columns import ColumnOrName, to_column

# Slugifying replaces each run of separators with an underscore, then strips invalid characters.
SLUG_SEPARATORS = "[ -]+"
SLUG_INVALID_CHARS = "[^a-z0-9_]+"


def concat(*columns: ColumnOrName) -> Column:
    """Concatenate the columns as strings, returning null if any is null."""
    return F.concat(*(to_column(column).cast("string") for column in columns))


def length(text: ColumnOrName) -> Column:
    """Return the number of characters."""
    return F.length(to_column(text))


def position(text: ColumnOrName, substring: Column | str) -> Column:
    """Return the 1-based position of the first occurrence of ``substring``, or 0 if not found."""
    return F.position(F.lit(substring), to_column(text))


def replace(text: ColumnOrName, old: Column | str, new: Column | str) -> Column:
    """Replace every literal occurrence of ``old`` with ``new``."""
    return F.replace(to_column(text), F.lit(old), F.lit(new))


def right(text: ColumnOrName, count: Column | int) -> Column:
    """Return the last ``count`` characters, or the whole string if it is shorter."""
    return F.right(to_column(text), F.lit(count))


def split_part(
    text: ColumnOrName, delimiter: Column | str, index: Column | int
) -> Column:
    """Split on a literal delimiter and return part ``index`` (1-based); empty if out of range."""
    return F.split_part(to_column(text), F.lit(delimiter), F.lit(index))


def slugify(text: ColumnOrName) -> Column:
    """Convert a string to an identifier of lowercase ASCII letters, digits and underscores."""
    normalized = F.regexp_replace(F.lower(to_column(text)), SLUG_SEPARATORS, "_")
    return F.regexp_replace(normalized, SLUG_INVALID_CHARS, "")


def slugify_name(name: str) -> str:
    """Apply the :func:`slugify` rules to a column name rather than to column values."""
    return re.sub(SLUG_INVALID_CHARS, "", re.sub(SLUG_SEPARATORS, "_", name.lower()))
