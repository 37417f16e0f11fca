"""Column expressions that read numbers and times out of text fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Texts are validated with a pattern before the cast, because
Spark's cast also accepts forms such as ``1d`` or ``2026-03-02`` that the
topic and feed formats never use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space that numbers and times may carry.
_WS = " \t\n\r\f\u000b"

DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# nan, inf and infinity in any case, with an optional sign on the infinities.
ANY_CASE_SPECIAL_PATTERN = r"^(?i)(nan|[+-]?inf|[+-]?infinity)$"
# For fields where only a number will do.
NO_SPECIAL_PATTERN = r"(?!)"
# The averages topic prints Java's spelling only.
JAVA_SPECIAL_PATTERN = r"^(NaN|[+-]?Infinity)$"

RECORD_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?([+-][0-9]{2}:[0-9]{2})?$"
)
AVERAGE_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
)
ISO_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$"
)
OFFSET_PATTERN = r"([+-][0-9]{2}:[0-9]{2}|Z)$"


def strip_ws(text: Column) -> Column:
    """Remove surrounding white space."""
    return F.btrim(text, F.lit(_WS))


def field(parts: Column, index: int) -> Column:
    """Item ``index`` (0-based) of a split result; missing or empty gives null."""
    return F.nullif(F.get(parts, index), F.lit(""))


def parse_double(text: Column, specials: str = ANY_CASE_SPECIAL_PATTERN, trimmed: bool = False) -> Column:
    """Decimal or exponent text as a double; special spellings by ``specials``.

    Anything else, including null, gives null.  ``trimmed`` says the text
    has no surrounding white space already.
    """
    s = text if trimmed else strip_ws(text)
    ok = s.rlike(DECIMAL_PATTERN) | s.rlike(specials)
    return F.when(ok, s.try_cast("double"))


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _with_utc_offset(s: Column) -> Column:
    return F.when(s.rlike(OFFSET_PATTERN), s).otherwise(F.concat(s, F.lit("+00:00")))


def parse_record_time(text: Column, trimmed: bool = False) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.fraction][+HH:MM]``; no offset means UTC."""
    s = text if trimmed else strip_ws(text)
    return F.when(s.rlike(RECORD_TIME_PATTERN), _with_utc_offset(s).try_cast("timestamp"))


def parse_average_time(text: Column, trimmed: bool = False) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.fraction]`` read in UTC."""
    s = text if trimmed else strip_ws(text)
    return F.when(s.rlike(AVERAGE_TIME_PATTERN), F.concat(s, F.lit("+00:00")).try_cast("timestamp"))


def parse_iso_time(text: Column) -> Column:
    """ISO-8601 with ``T``, up to 6 fraction digits, and ``Z`` or an offset."""
    return F.when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp"))


# First and last second of the years 1 to 9999, the range of a timestamp.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def parse_epoch_millis(text: Column) -> Column:
    """Whole epoch milliseconds, as text or a JSON number; null outside the range of a timestamp."""
    s = strip_ws(text)
    millis = F.when(s.rlike(r"^[+-]?[0-9]{1,18}$"), s.try_cast("bigint"))
    return F.when(millis.between(FIRST_SECOND * 1000, LAST_SECOND * 1000 + 999), F.timestamp_millis(millis))


def parse_epoch_seconds(text: Column) -> Column:
    """Decimal epoch seconds, exact to the microsecond; null outside the range of a timestamp."""
    s = strip_ws(text)
    seconds = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("decimal(24,6)"))
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds))


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value, scalars included, by the standard's own quoting."""
    listed = F.concat(F.lit("["), text, F.lit("]"))
    return F.try_parse_json(listed).isNotNull() & F.coalesce(F.json_array_length(listed) == 1, F.lit(False))
