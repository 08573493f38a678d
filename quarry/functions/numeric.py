"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, e.g. "-2.345e+03".
DECIMAL_WITH_EXPONENT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# A decimal number with optional sign and fraction, no exponent, e.g. "7.", ".5".
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def round_half_even(col: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, ties to even, on its binary value.

    ``rint(x * 10^d) / 10^d`` agrees with Python's ``round`` on computed
    doubles, where Spark's ``bround`` would round the shortest decimal text.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def usable(col: Column | str) -> Column:
    """The value when it is neither null nor NaN, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


# Unicode white space: the characters Python's str.isspace accepts.
PYTHON_WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                     + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):04X}}}" for c in PYTHON_WHITESPACE) + "]"


def strip_whitespace(col: Column) -> Column:
    """Remove white space (Unicode included) at both ends."""
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z", "")
