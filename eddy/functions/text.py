"""Text expressions with the legacy (Java ``String.split``) rules the jobs were built on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators understood by java_split: regular expressions matching exactly one character.
SPACE = " "
COMMA = ","
TAB = "\t"
AT = "@"
WHITESPACE = r"\s"  # space, tab, newline, carriage return, form feed, vertical tab

# The characters each separator matches, for trimming trailing separators without a regex.
_SEPARATOR_CHARS = {SPACE: " ", COMMA: ",", TAB: "\t", AT: "@", WHITESPACE: " \t\n\x0b\f\r"}


def _col(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def _trailing(text: Column, sep: str) -> Column:
    """Number of separator characters at the very end of ``text``."""
    chars = _SEPARATOR_CHARS.get(sep)
    if chars is None:
        return F.length(text) - F.length(F.regexp_replace(text, f"(?:{sep})+\\z", ""))
    return F.length(text) - F.length(F.rtrim(text, F.lit(chars)))


def _kept(text: Column, pieces: Column, sep: str) -> Column:
    """How many pieces the legacy split keeps, given all ``pieces`` (trailing empties included)."""
    trailing = _trailing(text, sep)
    return (
        F.when(text == "", F.lit(1))
        .when(trailing == F.length(text), F.lit(0))
        .otherwise(pieces - trailing)
    )


def java_split(text: Column | str, sep: str) -> Column:
    """Split ``text`` at every match of ``sep`` the way ``String.split(sep)`` does.

    ``sep`` is a regular expression matching exactly one character.  Trailing empty pieces
    are dropped, so a text made only of separators gives an empty array, while an empty text
    gives one empty piece.  Leading and inner empty pieces are kept.  A null text gives null.
    Plain ``split(text, sep, -1)`` keeps the trailing empty pieces; here they are cut off by
    counting the separator characters at the end of the text.
    """
    text = _col(text)
    pieces = F.split(text, sep, -1)
    return F.slice(pieces, 1, _kept(text, F.size(pieces), sep))


def java_piece(text: Column | str, sep: str, index: int) -> Column:
    """Piece ``index`` (0-based) of ``java_split(text, sep)``, null when there is no such piece.

    For a literal one-character separator this needs no array and no regular expression
    (``split_part`` and character counts), so it stays cheap even when the optimizer
    repeats it, e.g. in a filter pushed below the projection that computed it.
    """
    text = _col(text)
    if sep not in (SPACE, COMMA, TAB, AT):
        return F.get(java_split(text, sep), index)
    count = F.length(text) - F.length(F.replace(text, F.lit(sep), F.lit(""))) + 1
    return F.when(F.lit(index) < _kept(text, count, sep), F.split_part(text, F.lit(sep), F.lit(index + 1)))


def integer_text(text: Column | str) -> Column:
    """True when ``text`` is an optional '+' or '-' followed by ASCII digits only."""
    text = _col(text)
    return F.coalesce(text.rlike(r"^[+-]?[0-9]+\z"), F.lit(False))


def parse_integer(text: Column | str, bits: int = 64) -> Column:
    """The value of a strict integer text, null when it is not one or is out of range.

    Unlike a plain cast this rejects surrounding spaces and decimal fractions.
    """
    text = F.col(text) if isinstance(text, str) else text
    target = "bigint" if bits == 64 else "int"
    return F.when(integer_text(text), text.try_cast(target))


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units: a character outside the Basic Multilingual Plane counts 2."""
    text = F.col(text) if isinstance(text, str) else text
    return (F.octet_length(F.encode(text, "UTF-16LE")) / 2).cast("int")
