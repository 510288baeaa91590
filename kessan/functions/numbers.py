"""Number coercion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# An integer: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def to_number(col: Column) -> Column:
    """The value of plain decimal text as a double; anything else is null.

    A plain ``try_cast`` would also accept ``1d``, ``NaN`` or padded text.
    """
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))


def to_integer(col: Column) -> Column:
    """Integer text as an int; anything else (including ``0.0``) is null."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int"))
