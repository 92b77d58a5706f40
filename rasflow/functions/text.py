"""Text column expressions: UTF-8 repair and ASCII-whitespace handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as a Java regex class: space, tab, LF, VT, FF, CR.
ASCII_WS = "[ \\t\\n\\x0B\\f\\r]"

# The same characters as a plain string.
ASCII_WS_CHARS = " \t\n\x0b\x0c\r"


# Over the hex form of a value: one valid UTF-8 sequence (captured), or else one byte.
_SEQUENCE_OR_BYTE = (
    "([0-7].|(?:C[2-9A-F]|D.)[89AB].|E0[AB].[89AB].|(?:E[1-9A-CEF])(?:[89AB].){2}|ED[89].[89AB]."
    "|F0[9AB].(?:[89AB].){2}|F[1-3](?:[89AB].){3}|F48.(?:[89AB].){2})|..")


def decode_utf8(value: Column) -> Column:
    """Decode bytes (or a raw string) as UTF-8, dropping invalid bytes.

    Valid input is passed through untouched after a single scan.  Otherwise
    every byte outside a valid sequence goes, and all else stays, also a
    genuine U+FFFD.
    """
    s = value.cast("string")
    return F.when(F.is_valid_utf8(s), s).otherwise(
        F.unhex(F.regexp_replace(F.hex(s), _SEQUENCE_OR_BYTE, "$1")).cast("string"))


def strip_ascii(s: Column) -> Column:
    """Remove leading and trailing ASCII whitespace (not Unicode spaces).

    ``btrim`` with an explicit character set: no regular expression.
    """
    return F.btrim(s, F.lit(ASCII_WS_CHARS))


def clean_line(value: Column) -> Column:
    """Decode then strip: how a raw line is read before structuring."""
    return strip_ascii(decode_utf8(value))
