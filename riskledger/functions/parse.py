"""Lenient parsers for the text fields of register exports and payloads.

All parsers use the ``try_`` family, so a bad value gives NULL instead of
failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts accepted for register, payload and action-plan dates, in the
# order they are tried; day and month must have two digits.
REGISTER_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "dd/MM/yyyy",
)

# A plain decimal number after the decimal comma became a point.
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp_multi(c: Column | str, formats=REGISTER_DATE_FORMATS) -> Column:
    """First layout that parses the space-trimmed text wins; anything else,
    impossible dates included, is NULL. The text is read as a wall-clock time
    in the session time zone (UTC for the jobs of this package)."""
    t = F.trim(_col(c))
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(fmt)) for fmt in formats])


def parse_register_timestamp(c: Column | str) -> Column:
    """The register date rule: :func:`parse_timestamp_multi` with the four
    register layouts."""
    return parse_timestamp_multi(c, REGISTER_DATE_FORMATS)


def parse_decimal_comma(c: Column | str, thousands: str | None = None) -> Column:
    """Parse a score written with a decimal comma.

    Every comma becomes a point, and the text must then be a plain decimal
    number with an optional sign: ``'12,5'`` is 12.5, ``'87'`` is 87.0, and
    ``'1.234,5'``, ``'n/a'`` or ``''`` are NULL. With ``thousands='.'`` the
    thousands separator is removed first, so ``'1.234,5'`` is 1234.5.
    """
    s = _col(c)
    if thousands:
        s = F.regexp_replace(s, "[" + thousands.replace("\\", "\\\\") + "]", "")
    s = F.translate(s, ",", ".")
    return F.when(s.rlike(_PLAIN_DECIMAL), s.try_cast("double"))
