"""Client numbers inside registry ids.

The monthly and weekly jobs read ids differently and both readings are kept:

* strict: lower-case ``c`` followed by an integer literal (white space around
  it, one leading ``+``, single underscores between digits), so ``c12_v2`` is
  not a number;
* digits: lower-case ``c`` followed by anything, joining every ASCII digit, so
  ``c12_v2`` is 122.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from horaria.functions.text import WHITESPACE

_WS = "[" + "".join(f"\\x{{{ord(c):X}}}" for c in WHITESPACE) + "]*"
STRICT_ID_PATTERN = "^c" + _WS + r"\+?([0-9]+(?:_[0-9]+)*)" + _WS + "$"


def id_number_strict(id_col: Column) -> Column:
    """Client number under the strict reading; NULL when the id has none."""
    digits = F.regexp_replace(F.regexp_extract(id_col, STRICT_ID_PATTERN, 1), "_", "")
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def id_number_digits(id_col: Column) -> Column:
    """Client number under the joined-digits reading; NULL when it has none."""
    digits = F.regexp_replace(F.substring(id_col, 2, 1 << 30), "[^0-9]", "")
    return F.when(id_col.startswith("c"), F.nullif(digits, F.lit("")).try_cast("bigint"))


def client_id(number: Column) -> Column:
    """The id string for a client number."""
    return F.concat(F.lit("c"), number.cast("string"))
