"""Column expressions for parsing text lines into items.

White space is exactly space, tab, CR, LF, VT and FF.  Java's ``\\s`` class
is that set (it is ASCII-only unless Unicode classes are switched on), so
``\\S+`` extracts the maximal runs of non-white-space characters.  ``split``
is not used because it keeps empty tokens between repeated separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of non-white-space characters (space, tab, CR, LF, VT, FF).
TOKEN_PATTERN = r"\S+"
# A signed 64-bit decimal integer as text: optional sign, ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal integer whose value is not zero.
NONZERO_INTEGER_PATTERN = r"^[+-]?0*[1-9][0-9]*\z"


def tokens(value: Column | str) -> Column:
    """All white-space-separated tokens of a line, in order (empty for blank)."""
    col = F.col(value) if isinstance(value, str) else value
    return F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def sorted_set(arr: Column) -> Column:
    """Distinct non-null elements, ascending (strings by code point)."""
    return F.array_sort(F.array_distinct(F.array_compact(F.coalesce(arr, F.array()))))


def is_blank(value: Column | str) -> Column:
    """True for a line with no non-white-space character."""
    return F.size(tokens(value)) == 0


def parse_tid(token: Column) -> Column:
    """The token as a signed 64-bit integer, or null if it is not one.

    The pattern rejects forms a cast would accept or round (``1.5e3``,
    surrounding blanks); ``try_cast`` rejects values beyond 64 bits.
    """
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("bigint"))


def present_columns(cells: Column, width: int = 64) -> Column:
    """1-based positions among the first ``width`` cells that hold a non-zero integer."""
    first = F.slice(cells, 1, width)
    marked = F.transform(
        first, lambda c, i: F.when(c.rlike(NONZERO_INTEGER_PATTERN), (i + 1).cast("int"))
    )
    return F.array_compact(marked)
