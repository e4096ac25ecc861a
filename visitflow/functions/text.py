"""Text cleaning for raw CSV cells: null tokens, white space, ids and clinic names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that a CSV export writes instead of leaving a field empty; a cell
# equal to one of them (whole cell, case-sensitive) counts as missing.
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Outer white space in the Unicode sense (tabs, line breaks, no-break and
# ideographic spaces, line separators) plus the ASCII information separators
# U+001C..U+001F, which Python's str.strip also removes.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# An integer id as exports write it: optional '+', digits, optional '.' + zeros;
# the replacement keeps the digits without leading zeros (at least one digit).
_INTEGER_ID = r"^\+?0*([0-9]+?)(?:\.0*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: Column | str) -> Column:
    """True when the cell is null or exactly one of ``NULL_TOKENS``."""
    c = _col(c)
    return c.isNull() | c.isin(*NULL_TOKENS)


def null_if_token(c: Column | str) -> Column:
    """The cell, or null when it is null or a null token."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip_space(c: Column | str) -> Column:
    """Remove outer white space of any kind (``F.trim`` only removes spaces)."""
    c = _col(c)
    # Trimming compares each outer character with the whole list.  Text between two
    # visible ASCII characters, as most cells are, is told by two comparisons.
    last = F.substring(c, -1, 1)
    return F.when((F.least(c, last) >= "!") & (F.greatest(c, last) < "\u007f"), c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def normalize_clinic_id(c: Column | str) -> Column:
    """Strip outer white space, then lower-case; a blank cell becomes ''."""
    return F.lower(strip_space(c))


def canonical_appointment_id(c: Column | str) -> Column:
    """Dedup key of an appointment id, so that ``7``, ``007`` and ``7.0`` agree.

    The trimmed cell; when it is an optional '+', digits and an optional '.'
    followed only by zeros, it becomes the digits without leading zeros ('0'
    when nothing remains).  Other text is kept as trimmed.
    """
    c = _col(c)
    # Most ids are plain integers already, which a number parse tells faster than a regex.
    return F.when(c.try_cast("bigint").cast("string") == c, c).otherwise(F.regexp_replace(strip_space(c), _INTEGER_ID, "$1"))
