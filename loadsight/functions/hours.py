"""Column expressions for hour-ending values and stored time texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored generation times: ISO date-time with optional fraction and an optional
# zone suffix ("Z", "+00:00", "+0000"); anything else (e.g. "unknown") is no time.
_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:?\d{2})$"


def hour_ending_digits(text: Column) -> Column:
    """Hour ending read from text by deleting every non-digit character.

    '02X' -> 2 (the repeated fall-back hour), ' 07 ' -> 7, '7.0' -> 70 (kept as
    is, it falls out of range later). Null when no digit is left.
    """
    digits = F.regexp_replace(text.cast("string"), r"[^0-9]", "")
    return F.nullif(digits, F.lit("")).try_cast("int")


def parse_time_text(text: Column) -> Column:
    """Instant from a stored time text: with an offset as written, without a zone as UTC.

    Texts that are not date-times give null. Does not depend on the session zone.
    """
    trimmed = F.trim(text)
    with_zone = F.when(trimmed.rlike(_HAS_ZONE), trimmed).otherwise(F.concat(trimmed, F.lit("+00:00")))
    return F.when(trimmed.rlike(_TIME_TEXT), with_zone.try_cast("timestamp"))


def iso_instant_text(ts: Column) -> Column:
    """ISO-8601 text of an instant in UTC with '+00:00', microseconds only when non-zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) % 1_000_000
    frac = F.when(micros == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.when(ts.isNotNull(), F.concat(whole, frac, F.lit("+00:00")))
