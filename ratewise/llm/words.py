"""What counts as a word: runs of anything but the six ASCII white-space characters."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_CLASS = r"\x20\x09-\x0D"
SPACES = " \t\n\x0b\x0c\r"
WORD = re.compile(rf"[^{SPACE_CLASS}]+")


def text_of(col: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(rf"[^{SPACE_CLASS}]+")).cast("long")


def word_array(text: Column) -> Column:
    return F.array_remove(F.split(text, rf"[{SPACE_CLASS}]+"), "")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other characters unchanged."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
