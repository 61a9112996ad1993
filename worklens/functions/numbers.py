"""Numeric expressions: lenient integer keys, report rounding and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.  Guards casts, which alone would also accept
# Java literals such as '12D', '12F', 'NaN' or hexadecimal floats.
DECIMAL_PATTERN = r"^([+-]?)(?=\.?[0-9])([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"

# Unicode white space at either end of a text.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _trimmed(c) -> Column:
    return F.regexp_replace(_col(c).cast("string"), _OUTER_SPACE, "")


def lenient_integer(c) -> Column:
    """Integer value of a number typed as text, as bigint.

    White space around the text is ignored; a decimal number with an integral value gives that
    value (``'1042'``, ``'01042'``, ``'1042.0'``, ``' 1042 '`` give 1042).
    Anything else (null, empty, ``'n/a'``, ``'NaN'``, ``'12D'``, ``'1042.5'``)
    gives null.
    """
    text = _trimmed(c)
    sign, whole, fraction, exponent = (F.regexp_extract(text, DECIMAL_PATTERN, k) for k in range(1, 5))
    # Digits without closing zeros: the number is integral if no place after the point is left.
    digits = F.concat(whole, fraction)
    kept = F.regexp_replace(digits, "0+$", "")
    places = (F.when(exponent == "", 0).otherwise(exponent.try_cast("int")) - F.length(fraction)
              + F.length(digits) - F.length(kept))
    value = F.when(kept == "", F.lit(0).cast("bigint")).when(
        places.between(0, 18), F.concat(sign, kept, F.repeat(F.lit("0"), places.cast("int"))).try_cast("bigint"))
    # Most numbers are plain digits, which need none of this.
    return F.coalesce(_col(c).cast("string").try_cast("bigint"), F.when(text.rlike(DECIMAL_PATTERN), value))


def lenient_number(c) -> Column:
    """The number that a text holds, as double; anything else gives null."""
    text = _trimmed(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def round2(x) -> Column:
    """Round to two places, ties to even on the binary value (1.015 -> 1.01)."""
    return F.rint(_col(x) * F.lit(100.0)) / F.lit(100.0)


def safe_share(part, whole) -> Column:
    """``part / whole * 100`` as a double; null when ``whole`` is zero or null."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)


def percent_label(x) -> Column:
    """Shortest decimal text of the double plus '%' ('50.0%', '33.33%')."""
    return F.concat(_col(x).cast("string"), F.lit("%"))
