"""Column functions that turn event slots into typed signal readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.config import Signal

# An integer reading: optional sign and decimal digits, white space around it.
_INT_TEXT = r"^\s*([+-]?[0-9]+)\s*$"

# A decimal number, with or without fraction and exponent, or a named value.
_NUMBER_TEXT = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\s*$"


def as_int(text: Column) -> Column:
    """Parse integer text into INT; null for anything else or out of range.

    Decimals ("12.7"), exponents ("1e2"), hex and empty text are rejected
    rather than rounded, so a bad reading never overwrites a good one.
    """
    digits = F.regexp_extract(text, _INT_TEXT, 1)
    return F.when(digits != "", digits.try_cast("int"))


def as_long(text: Column) -> Column:
    """Parse text holding an integer into BIGINT; null when it holds none."""
    digits = F.regexp_extract(text, _INT_TEXT, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def as_double(text: Column) -> Column:
    """Parse text holding a decimal number into DOUBLE; null when it holds
    none.  Type suffixes ("12d") and hex are not numbers."""
    return F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))


def reading(signal: Signal, name: Column, value: Column) -> Column:
    """The signal's reading of one event, from the value in its slot: null unless
    the event's name is exactly the signal's name.  Numbers in text are read as
    such, and text is kept as it is."""
    kinds = {"double": as_double, "int": as_int, "string": lambda text: text}
    found = value.cast("double") if signal.slot == "float_value" else kinds[signal.kind](value)
    return F.when(name == F.lit(signal.name), found)


def quantize(value: Column, kind: str) -> Column:
    """Round a simulator reading as the producer publishes it: odometers to
    two decimals, other signals truncated toward zero and sent as text."""
    if kind == "double":
        return F.round(value, 2)
    return value.try_cast("long").cast("string")
