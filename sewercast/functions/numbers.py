"""Number parsing and guarded numeric functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sewercast.functions.text import trimmed_text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def to_decimal(c: Column | str) -> Column:
    """Read decimal text as a double.

    Null for anything else, such as ``'12d'`` or hexadecimal numbers, which a
    plain cast would accept.
    """
    text = trimmed_text(c)
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def to_count(c: Column | str) -> Column:
    """Read text as a decimal number and truncate toward zero to an int.

    ``'12.0'`` and ``'12.9'`` give 12; empty text, ``'NA'``, other non-numbers
    and values outside the 32-bit range give null.
    """
    return to_decimal(c).try_cast("int")


def try_parse_int(c: Column | str) -> Column:
    """Strict integer read: an optional sign and digits only, else null.

    ``'12.0'`` gives null, as a strict integer parser would.
    """
    text = trimmed_text(c)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def log_positive(c: Column | str) -> Column:
    """Natural log, null when the value is null, NaN or not above zero."""
    x = _col(c)
    return F.when((x > 0) & ~F.isnan(x), F.ln(x))
