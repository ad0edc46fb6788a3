"""Date printing and spreadsheet serial conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet serial day 0 (the 1900 date system as written by common tools).
SERIAL_EPOCH = "1899-12-30"


def iso_text(d: Column) -> Column:
    """Print an integer ``YYYYMMDD`` date as ``YYYY-MM-DD`` by arithmetic.

    No calendar check is made, so ``20150700`` prints ``2015-07-00``; 0 and
    NULL print as the empty text.
    """
    return F.when(d.isNull() | (d == 0), F.lit("")).otherwise(
        F.format_string("%04d-%02d-%02d", F.floor(d / 10000), F.floor(d / 100) % 100, d % 100)
    )


def positive(d: Column) -> Column:
    """The date when it is above 0, else NULL; 0 marks a missing date."""
    return F.when(d > 0, d)


def serial_to_iso(raw: Column) -> Column:
    """Convert a spreadsheet serial number to ISO date text, keeping other text.

    A decimal number gives 1899-12-30 plus that many whole days (the
    fraction is dropped toward zero).  Text that is not a number, and
    numbers whose date would fall outside years 1-9999, stay unchanged.
    """
    num = F.trim(raw).try_cast("decimal(38,18)")
    # Whole days, the fraction dropped toward zero.
    days = F.when(num >= 0, F.floor(num)).otherwise(F.ceil(num))
    # 1899-12-30 + days must stay within 0001-01-01 .. 9999-12-31
    in_range = days.between(-693593, 2958465)
    as_date = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), days.cast("int"))
    return F.when(num.isNotNull() & in_range, F.date_format(as_date, "yyyy-MM-dd")).otherwise(raw)
