"""Parsing of classification code texts (IPC and CPC).

Code texts arrive with varying spacing, zero padding and case
(``H04N 5/00``, ``H04N0005/00``, ``h04n0005/00``).  Both parsers first
upper-case the text and delete blanks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squeeze(code: Column) -> Column:
    """Upper-case a code text and delete its space characters."""
    return F.translate(F.upper(code), " ", "")


def ipc_subclass(code: Column) -> Column:
    """IPC subclass of a code text: section A-H, two digits and a letter; else NULL."""
    sub = F.regexp_extract(squeeze(code), r"^([A-H][0-9]{2}[A-Z])", 1)
    return F.when(sub != "", sub)


def ipc_maingroup(code: Column) -> Column:
    """Main group of a code text: the digits after the subclass, up to the first '/'.

    Leading zeros are dropped (``0005`` is 5, ``0000`` is 0).  NULL when the
    code has no subclass or no digit follows it.
    """
    digits = F.regexp_extract(squeeze(code), r"^[A-H][0-9]{2}[A-Z]0*([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def class_index_code(code: Column) -> Column:
    """Four-character subclass used by the search index, for IPC and CPC alike.

    Any letter may open it, so CPC's ``Y02E`` counts; shorter or malformed
    texts (``JUNK``, ``F21``, empty, NULL) give NULL.
    """
    sub = F.regexp_extract(squeeze(code), r"^(\p{L}[0-9]{2}\p{L})", 1)
    return F.when(sub != "", sub)
