"""Column-level text rules shared by the catalog, document and chat operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.isspace() sees it: the White_Space set
# plus the four information separators U+001C..U+001F.
WS_CLASS = r"[\s\x{1C}-\x{1F}]"
_WS_RUN = "(?U)" + WS_CLASS + "+"
_EDGE_WS = "(?U)^" + WS_CLASS + "+|" + WS_CLASS + "+$"

# Decimal number text: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent, optional surrounding whitespace.  Special
# words (nan, inf) and type suffixes ('90d') are not numbers here.
_NUMBER = r"(?U)^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

NULL_MARKER = "\\N"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: str | Column) -> Column:
    """Strip leading and trailing Unicode whitespace (tabs, no-break spaces...)."""
    return F.regexp_replace(col_of(c), _EDGE_WS, "")


def normalize_text(c: str | Column) -> Column:
    """Lower-case (Unicode) and delete every whitespace character."""
    return F.regexp_replace(F.lower(col_of(c)), _WS_RUN, "")


def is_number_text(c: str | Column) -> Column:
    return col_of(c).rlike(_NUMBER)


def parse_number(c: str | Column) -> Column:
    """Text read as a double: null for null or for text that is not a decimal number."""
    c = col_of(c)
    return F.when(is_number_text(c), unicode_trim(c).try_cast("double"))


def null_if_marker(c: str | Column) -> Column:
    """The dump's missing-value cell ``\\N`` as SQL NULL; other cells unchanged."""
    c = col_of(c)
    return F.when(c != F.lit(NULL_MARKER), c)


def null_if_contains_marker(c: str | Column) -> Column:
    """NULL for any cell containing ``\\N`` anywhere, otherwise unchanged."""
    c = col_of(c)
    return F.when(~c.contains(NULL_MARKER), c)


def parse_flag(c: str | Column) -> Column:
    """'1' is true, '0' is false, anything else (the marker included) is null."""
    c = col_of(c)
    return F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False))


def clean_list_literal(c: str | Column) -> Column:
    """Delete every '[', ']' and apostrophe: "['drama', 'crime']" -> 'drama, crime'."""
    return F.translate(col_of(c), "[]'", "")


def blank_tokens(c: str | Column, tokens=("NaN", "NA", "N/A")) -> Column:
    """Null and whole-cell missing-value spellings become ''; exact, case-sensitive."""
    c = col_of(c)
    return F.when(c.isNull() | c.isin(list(tokens)), F.lit("")).otherwise(c)


def first_items(c: str | Column, n: int = 5, sep: str = ", ") -> Column:
    """The first ``n`` ``sep``-separated items, rejoined by ``sep``."""
    return F.substring_index(col_of(c), sep, n)


def split_or_unknown(c: str | Column, sep: str = ",") -> Column:
    """Split on ``sep`` without trimming; null becomes ['Unknown']."""
    c = col_of(c)
    return F.coalesce(F.split(c, _regex_literal(sep), -1), F.array(F.lit("Unknown")))


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in s)


def short_number(c: str | Column) -> Column:
    """A double printed without a trailing '.0' when whole (2019.0 -> '2019')."""
    c = col_of(c)
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
    return F.when(whole, c.cast("bigint").cast("string")).otherwise(c.cast("string"))


def contains_any(c: str | Column, needles) -> Column:
    """True when the text contains any of ``needles`` as a substring."""
    c = col_of(c)
    out = F.lit(False)
    for n in needles:
        out = out | c.contains(n)
    return out
