"""Text expressions: person documents, payroll messages, codes and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A typed document is valid when, trimmed, it holds only digits, spaces, dots and dashes.
VALID_DOCUMENT = r"^[0-9 .\-]+$"


def strip_ws(col: Column) -> Column:
    """Remove white space (any kind) at both ends."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def digits_only(col: Column) -> Column:
    return F.regexp_replace(col, r"[^0-9]", "")


def clean_document(col: Column) -> Column:
    """Digits of a valid document; NULL when invalid or when no digit remains."""
    trimmed = strip_ws(col)
    digits = digits_only(trimmed)
    valid = (F.length(trimmed) > 0) & trimmed.rlike(VALID_DOCUMENT)
    return F.when(valid & (F.length(digits) > 0), digits)


def document_number(digits: Column) -> Column:
    """The document without its check digit."""
    return F.when(F.length(digits) >= 2, F.left(digits, F.length(digits) - 1))


def check_digit(digits: Column) -> Column:
    return F.when(F.length(digits) >= 2, F.right(digits, F.lit(1)).cast("int"))


def clean_message(col: Column, width: int = 60) -> Column:
    """Drop both quote marks and every 'ERROR: ', then keep the first characters."""
    no_quotes = F.translate(col, "\"'", "")
    return F.left(F.replace(no_quotes, F.lit("ERROR: "), F.lit("")), F.lit(width))


def pad_month(col: Column) -> Column:
    return F.lpad(col.cast("string"), 2, "0")


def code(col: Column) -> Column:
    """A code as typed, folded: trimmed and upper case."""
    return F.upper(F.trim(col))


def amount_text(quantity: Column, unit: Column) -> Column:
    """'2.00 H': the quantity with two decimals, a space and the unit; NULL without a unit."""
    two = F.format_string("%.2f", F.round(quantity, 2))
    return F.when(unit.isNotNull(), F.concat(two, F.lit(" "), unit))


def try_int(col: Column) -> Column:
    """The text as a 64-bit integer after trimming; NULL when it is not one."""
    return strip_ws(col).try_cast("bigint")
