"""Date expressions over spreadsheet day numbers and extract timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from worklens.config import SERIAL_MAX, SERIAL_MIN, SERIAL_ORIGIN
from worklens.functions.numbers import lenient_number

_MICROS_PER_DAY = 86_400_000_000


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def serial_to_timestamp(c, origin: str = SERIAL_ORIGIN) -> Column:
    """Day number to ``TIMESTAMP_NTZ``: origin plus that many days, fractions as
    time of day to the microsecond.  Null outside ``[1, 2958465]``."""
    serial = _col(c)
    micros = F.round(serial * F.lit(float(_MICROS_PER_DAY))).cast("bigint")
    stamp = F.timestamp_add("MICROSECOND", micros, F.lit(origin).cast("timestamp_ntz"))
    return F.when(serial.between(SERIAL_MIN, SERIAL_MAX), stamp)


def lenient_day_number(c, origin: str = SERIAL_ORIGIN) -> Column:
    """Day number of a text that holds either such a number or an ISO date, with or
    without a time; anything else gives null."""
    stamp = F.when(_col(c).rlike(r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"), _col(c).try_cast("timestamp_ntz"))
    micros = F.timestamp_diff("MICROSECOND", F.lit(origin).cast("timestamp_ntz"), stamp)
    return F.coalesce(lenient_number(c), micros / F.lit(float(_MICROS_PER_DAY)))


def lenient_timestamp(c, data_type: str, origin: str = SERIAL_ORIGIN) -> Column:
    """A start or end column as ``TIMESTAMP_NTZ`` whatever its stored type:
    day numbers count from ``origin``, text is parsed (junk gives null) and
    timestamps pass through."""
    col = _col(c)
    if data_type in ("double", "float", "int", "bigint", "smallint", "tinyint") or \
            data_type.startswith("decimal"):
        return serial_to_timestamp(col.cast("double"), origin)
    if data_type == "string":
        return col.try_cast("timestamp_ntz")
    return col.cast("timestamp_ntz")


def days_spent(start, end) -> Column:
    """Whole days from start to end, floored; 0 when either is null or negative."""
    days = F.floor(_col(end) - _col(start))
    return F.greatest(F.coalesce(days, F.lit(0)), F.lit(0)).cast("bigint")


def signed_days(later, earlier) -> Column:
    """``floor(later - earlier)`` as bigint; may be negative; null if either is null."""
    return F.floor(_col(later) - _col(earlier)).cast("bigint")


def signed_days_between(later, earlier) -> Column:
    """``signed_days`` of two ``TIMESTAMP_NTZ`` values."""
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("bigint")


def calendar_fields(ts) -> dict:
    """Calendar year, month, full English month name and ISO week of a timestamp."""
    t = _col(ts)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "month_name": F.date_format(t, "MMMM"),
        "week": F.weekofyear(t),
    }


def utc_wall_clock(ts) -> Column:
    """An instant (``TIMESTAMP``) as its UTC wall-clock time (``TIMESTAMP_NTZ``),
    independent of the session time zone."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(_col(ts)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )
