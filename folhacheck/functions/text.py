"""Column expressions for codes, periods and report formatting.

Everything here builds a Spark ``Column`` from built-in functions, so it stays
inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payroll rubric codes that carry payroll-loan instalments.
LOAN_RUBRICS = ("16965", "16966", "16967", "16968", "16969", "16975", "16976", "16977", "16978")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_left_keep(c: str | Column, width: int) -> Column:
    """Zero-pad on the left to ``width`` characters and keep the last ``width``.

    Establishment numbers and tax ids are stored without leading zeros in some
    tables and padded in others; this is the one canonical form used to join them.
    """
    s = col_(c)
    padded = F.concat(F.lit("0" * width), s)
    return F.substring(padded, -width, width)


def lender_code(c: str | Column) -> Column:
    """Lender code as text of at least 3 digits (7 -> '007'); longer codes stay whole."""
    s = col_(c).cast("string")
    return F.when(F.length(s) < 3, F.lpad(s, 3, "0")).otherwise(s)


def period_index(year: str | Column, month: str | Column) -> Column:
    """Chronological period number year*12+month; comparable across years."""
    return col_(year) * 12 + col_(month)


def month_first_number(year: str | Column, month: str | Column) -> Column:
    """Integer of the month digits followed by the year (Dec 2024 -> 122024).

    Kept for parity with reports that compared periods this way; it does not
    order periods chronologically across years.
    """
    return F.concat(col_(month).cast("int").cast("string"), col_(year).cast("int").cast("string")).cast("int")


def period_text(year: str | Column, month: str | Column, sep: str = "/") -> Column:
    """'MM/YYYY' (or another separator) from integer year and month."""
    return F.concat(F.lpad(col_(month).cast("string"), 2, "0"), F.lit(sep), col_(year).cast("string"))


def inactive_since(year: str | Column, month: str | Column, sep: str = "/") -> Column:
    """Status text for a worker whose employment ended in the given period."""
    return F.concat(F.lit("Inativo desde: "), period_text(year, month, sep))


def blank_to_null(c: str | Column) -> Column:
    s = col_(c)
    return F.when(F.trim(s) == "", F.lit(None).cast("string")).otherwise(s)


def format_ptbr(c: str | Column, digits: int) -> Column:
    """Brazilian number text: '.' groups thousands, ',' marks decimals.

    The value is rounded half up to ``digits`` places first; negative values
    start with '-'. ``format_number`` groups with ',' and uses '.' as decimal
    point, so the two marks are swapped through a placeholder.
    """
    v = F.round(col_(c).cast("decimal(38,6)"), digits)
    txt = F.format_number(v, digits)
    return F.translate(txt, ",.", ".,")
