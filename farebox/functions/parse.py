"""Cell-by-cell parsing of text trip records.

Malformed values become null and never raise, whatever the session's ANSI
setting: every cast is guarded by a pattern and done with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of a cell: space, tab, line feed, carriage return, form feed, vertical tab.
_WHITE_SPACE = " \t\n\r\f\u000b"
# Whole-cell patterns: signed integer, unsigned digit string, decimal number.
SIGNED_INT = r"^-?[0-9]+$"
DIGITS = r"^[0-9]+$"
DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# yyyy-MM-dd HH:mm:ss with two-digit fields, optionally followed by " UTC".
STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}( UTC)?$"


def trimmed(cell: Column | str) -> Column:
    """The cell without surrounding white space."""
    return F.trim(F.col(cell) if isinstance(cell, str) else cell, F.lit(_WHITE_SPACE))


def parse_int(cell: Column | str, signed: bool = True) -> Column:
    """Integer from a (signed) digit string within int range, else null."""
    text = trimmed(cell)
    return F.when(text.rlike(SIGNED_INT if signed else DIGITS), text.try_cast("int"))


def parse_double(cell: Column | str) -> Column:
    """Double from an optional sign, digits and an optional fraction, else null.

    Exponents, ``NaN`` and ``Infinity`` are rejected even though a plain cast
    would accept them.
    """
    text = trimmed(cell)
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def parse_stamp(cell: Column | str) -> Column:
    """Wall-clock TIMESTAMP_NTZ from ``yyyy-MM-dd HH:mm:ss[ UTC]``, else null.

    A trailing `` UTC`` is dropped and the same wall-clock value kept;
    impossible dates such as 30 February give null.
    """
    text = trimmed(cell)

    def field(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    return F.when(
        text.rlike(STAMP) & (field(18, 2) < 60),
        F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), field(18, 2)),
    )
