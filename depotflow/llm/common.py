"""Pieces shared by the corpus operators: stored intermediates and text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotflow.session import stored

__all__ = ["BLANKS", "UPPER", "WORD", "lower_ascii", "stored", "text_of", "words_of"]

# Space and the ASCII control characters tab to carriage return.
BLANKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_of(column: str = "text") -> Column:
    """The text column with NULL as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged.

    Text of ASCII characters alone takes the fast built-in ``lower``.
    """
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words_of(text: Column) -> Column:
    """The words of ``text``: longest runs without blanks, in order."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
