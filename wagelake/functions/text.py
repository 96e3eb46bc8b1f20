"""Expressions for comparing, cleaning and parsing strings."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; the highest code point is U+3000.
_WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# Stroked and dotless Latin letters have no Unicode decomposition, so map them to base letters explicitly.
_STROKED_LETTERS = {"đ": "d", "ħ": "h", "ı": "i", "ł": "l", "ø": "o", "ŧ": "t"}
_BASE_LETTERS = _STROKED_LETTERS | {
    letter: base
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}

INTEGER_PATTERN = r"-?[0-9]{1,18}"


def to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, the end anchor rejects a trailing newline."""
    return to_column(text).rlike(rf"\A(?:{pattern})\z")


def empty_as_null(text: Column | str) -> Column:
    return F.nullif(to_column(text), F.lit(""))


def null_as_empty(text: Column | str) -> Column:
    return F.coalesce(to_column(text), F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the string is empty or contains only spaces and tabs."""
    return F.btrim(to_column(text), F.lit(" \t")) == ""


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(to_column(text), F.lit(_WHITE_SPACE))


def normalize_join_key(text: Column | str) -> Column:
    """Trim spaces from a join key and lowercase it. Empty keys become null so they never match."""
    return empty_as_null(F.lower(F.trim(text)))


def fold(text: Column | str) -> Column:
    """Normalise text to lowercase, unaccented alphanumeric words separated by single spaces."""
    lowercased = F.lower(text)
    translated = F.translate(
        lowercased, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    unaccented = F.when(F.octet_length(text) == F.length(text), lowercased).otherwise(
        translated
    )
    cleaned = F.regexp_replace(unaccented, r"[\p{InCombiningDiacriticalMarks}'’]", "")
    return F.trim(F.regexp_replace(cleaned, r"[^\p{L}\p{M}\p{N}]+", " "))


def whole_number(text: Column | str) -> Column:
    """Parse an optional minus sign and up to 18 digits as a bigint. Anything else, including ``7.0``, is null."""
    return F.when(
        is_full_match(text, INTEGER_PATTERN), to_column(text).try_cast("bigint")
    )
