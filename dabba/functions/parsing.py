"""Typing of raw feed text.

Raw feeds hold every business field as text exactly as the file had it.  The
curated layer types them with two families of parsers:

* *lenient* parsers return NULL for text they cannot read;
* *strict* parsers fail the job on non-NULL text they cannot read.

All parsers are built-in column expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text times the feeds use: date, a space or ``T``, time, optional fraction.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
#: Text dates the feeds use.
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"

# Precision used to read numbers before rounding them to whole values; wide
# enough for any signed 64-bit integer with a fraction.
_WIDE_DECIMAL = "decimal(38,10)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Trimmed text as ``decimal(precision, scale)``, rounded half up; else NULL.

    ``'1,200'``, ``'N/A'``, ``'Tk 250'`` and ``''`` give NULL; ``' 120 '`` gives 120.
    """
    return F.trim(_col(c)).try_cast(f"decimal({precision},{scale})")


def lenient_long(c: str | Column) -> Column:
    """Trimmed decimal text rounded half up to a whole number; else NULL.

    ``'4.5'`` gives 5 and ``'-4.5'`` gives -5; text that is not a number or
    does not fit a signed 64-bit integer gives NULL.
    """
    wide = F.trim(_col(c)).try_cast(_WIDE_DECIMAL)
    return F.round(wide, 0).try_cast("bigint")


def lenient_timestamp(c: str | Column, zoneless: bool = False) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f]`` text, with a space or ``T``; else NULL.

    Fractions beyond microseconds are truncated.  ``zoneless`` gives a
    ``timestamp_ntz``; otherwise a session-zone ``timestamp`` of the same
    wall-clock value (the session zone is UTC).
    """
    text = _col(c)
    target = "timestamp_ntz" if zoneless else "timestamp"
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast(target))


def lenient_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text as a date; anything else (junk, a time) NULL."""
    text = _col(c)
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def parse_boolean(c: str | Column) -> Column:
    """Untrimmed ``true`` or ``false`` in any case; anything else NULL.

    Unlike a cast, ``'yes'``, ``'1'`` and ``' true'`` are not booleans here.
    """
    lowered = F.lower(_col(c))
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def strict(parsed: Column, text: str | Column, what: str) -> Column:
    """Fail the job when non-NULL ``text`` does not parse; else ``parsed``."""
    raw = _col(text)
    message = F.concat(F.lit(f"cannot parse {what}: "), raw)
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)
