"""Column expressions (``Column -> Column``) shared by the operators.

All of them are built from Spark SQL built-ins, so they run inside whole-stage
code generation on the executors; none of them is a Python UDF.
"""

from worklens.functions.text import (
    contains_ci,
    clean_whitespace,
    normalize_text,
    has_lock_phrase,
    normalized_has_phrase,
)
from worklens.functions.numbers import (
    lenient_integer,
    lenient_number,
    round2,
    percent_label,
    safe_share,
)
from worklens.functions.dates import (
    serial_to_timestamp,
    lenient_day_number,
    lenient_timestamp,
    days_spent,
    signed_days,
    signed_days_between,
    calendar_fields,
    utc_wall_clock,
)

__all__ = [
    "contains_ci", "clean_whitespace", "normalize_text", "has_lock_phrase", "normalized_has_phrase",
    "lenient_integer", "lenient_number", "round2", "percent_label", "safe_share",
    "serial_to_timestamp", "lenient_day_number", "lenient_timestamp", "days_spent", "signed_days", "signed_days_between", "calendar_fields", "utc_wall_clock",
]
