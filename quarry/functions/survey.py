"""Survey cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.numeric import PLAIN_DECIMAL

# Whole-value texts that mean "no answer" (case-sensitive, untrimmed).
MISSING_SENTINELS = ["NA", ""]
LIST_SEPARATOR = ";"


def lenient_int(col: Column | str) -> Column:
    """Integer reading of free text: trimmed signed decimal truncated toward zero.

    Text that is not an optionally signed decimal (digits with optional point
    and fraction, or point and digits) gives null, and so does a value outside
    the 32-bit range.  The fraction is cut textually, so no floating-point
    rounding can carry into the integer part.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(F.when(sign == "-", F.lit("-")).otherwise(F.lit("")),
                     F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(t.rlike(PLAIN_DECIMAL), whole.try_cast("int"))


def snake_case(name: str) -> str:
    """Lower-case name with ``_`` before each letter, of any script, that was upper-case and not the first."""
    return "".join("_" + c.lower() if i and c.isupper() else c.lower() for i, c in enumerate(name))


def split_list(col: Column | str) -> Column:
    """Split on ';' keeping order, repeats and empty tokens, untrimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, LIST_SEPARATOR, -1)
