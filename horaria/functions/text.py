"""Text normalisation used for matching client names and classifying projects."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.strip() removes: the ASCII controls TAB to CR,
# the four separators U+001C to U+001F, space, NEL, no-break space, and the
# Unicode space separators U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.  Spark's trim() alone removes only the plain space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):X}}}" for c in WHITESPACE) + "]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, as Python's strip()."""
    return F.btrim(col, F.lit(WHITESPACE))


def normalize_text(col: Column, lower: bool = False) -> Column:
    """NULL to '', strip white space, optionally lower-case.  Accents are kept."""
    out = strip_ws(F.coalesce(col, F.lit("")))
    return F.lower(out) if lower else out


def collapse_ws(col: Column) -> Column:
    """Replace each run of white space, no-break space included, by one space."""
    return F.regexp_replace(col, _WS_CLASS + "+", " ")


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Precomposed letters and the base letter of their canonical decomposition.

    Built from the Unicode database, so it covers every script.
    """
    src, dst = [], []
    for ch in map(chr, range(0xC0, sys.maxunicode + 1)):
        if unicodedata.decomposition(ch)[:1] not in ("", "<"):
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            if len(base) == 1 and base != ch:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(col: Column) -> Column:
    """Drop combining marks, whether precomposed into a letter or separate."""
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(col, src, dst), r"\p{M}", "")


def fold_name(col: Column) -> Column:
    """Loose form of a client name for spotting spelling variants.

    Strip, collapse inner white space, drop accents, then lower-case.
    """
    return F.lower(strip_accents(collapse_ws(strip_ws(col))))
