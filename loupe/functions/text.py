"""Column expressions for cleaning text, parsing raw values and keying groups.

All of these stay inside the JVM (regular expressions, casts), so they run in
whole-stage code generation instead of a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions in Unicode mode, where \s also matches the
# non-breaking space (U+00A0) and the other Unicode white-space characters.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Trim white space, non-breaking spaces included, from both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def canonical_token(c: Column | str) -> Column:
    """Trimmed and lower-cased, e.g. an event name or a round code."""
    return F.lower(strip_space(c))


def canonical_text(c: Column | str) -> Column:
    """Trimmed, inner white-space runs made one space, lower-cased (NULL stays NULL)."""
    return F.lower(strip_space(F.regexp_replace(_col(c), _SPACE_RUN, " ")))


def blank_to_null(c: Column | str) -> Column:
    """Empty text after trimming becomes NULL."""
    return F.nullif(_col(c), F.lit(""))


def canonical_category(c: Column | str) -> Column:
    """Trimmed and lower-cased category code; empty gives NULL."""
    return blank_to_null(canonical_token(c))


def is_missing_text(c: Column | str) -> Column:
    """NULL, blank after trimming, or a placeholder such as n/a or NaN in any case."""
    t = F.lower(strip_space(c))
    return _col(c).isNull() | t.isin("", "n/a", "nan")


def parse_amount(c: Column | str) -> Column:
    """Parse a number written with a decimal comma; placeholders and junk give NULL."""
    t = strip_space(c)
    value = F.regexp_replace(t, ",", ".")
    # A cast alone would also read suffixes such as 5d, and words such as Infinity.
    number = F.when(value.rlike(_NUMBER), value.try_cast("double"))
    return F.when(F.abs(number) != F.lit(float("inf")), number)


def parse_day(c: Column | str, fmt: str = "dd.MM.yyyy") -> Column:
    """Parse a date in ``fmt``; impossible dates and other text give NULL."""
    return F.try_to_timestamp(strip_space(c), F.lit(fmt)).cast("date")
