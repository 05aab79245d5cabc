"""Text normalisation for names and customer strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pathwright.functions._util import as_col

# Every character from U+0000 to U+0020 (controls and the plain space): what a classic
# "trim" strips from both ends of a string.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def upper_name(c) -> Column:
    """Upper-case with the Unicode default mapping (``ß`` becomes ``SS``); no trimming."""
    return F.upper(as_col(c))


def lower_name(c) -> Column:
    """Lower-case with the Unicode default mapping; no trimming."""
    return F.lower(as_col(c))


def trim_control(c) -> Column:
    """Strip characters U+0000..U+0020 from both ends. Inner characters and other Unicode
    spaces stay. Spark's ``trim`` alone would leave tabs and line breaks."""
    return F.btrim(as_col(c), F.lit(CONTROL_AND_SPACE))


def initials(first, last) -> Column:
    """First code point of each name, original case. An empty name adds nothing; a NULL name
    gives NULL."""
    return F.concat(F.substring(as_col(first), 1, 1), F.substring(as_col(last), 1, 1))
