"""Job title parsing and normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelake.functions.text import to_column, empty_as_null, fold

# Seniority prefixes, ordered from lowest to highest.
SENIORITIES = ("trainee", "junior", "senior", "lead", "principal")

# Common job title abbreviations.
ABBREVIATIONS = {
    "admin": "administrator",
    "assoc": "associate",
    "asst": "assistant",
    "coord": "coordinator",
    "dev": "developer",
    "dir": "director",
    "engr": "engineer",
    "exec": "executive",
    "jnr": "junior",
    "jr": "junior",
    "mgr": "manager",
    "snr": "senior",
    "sr": "senior",
    "supv": "supervisor",
}

_BRACKETED_PATTERN = r"\([^()]*\)|\[[^\[\]]*\]"
_QUALIFIER_PATTERN = r"(?s)(,|\s[-–—]\s).*"
_SENIORITY_PATTERN = rf"\A({'|'.join(SENIORITIES)}) "


def strip_bracketed_notes(title: Column | str) -> Column:
    """Remove bracketed notes such as "(Night Line)" from a title."""
    return F.regexp_replace(title, _BRACKETED_PATTERN, " ")


def strip_qualifiers(title: Column | str) -> Column:
    """Remove bracketed notes and any suffix starting at a comma or a dash surrounded by whitespace."""
    return F.regexp_replace(strip_bracketed_notes(title), _QUALIFIER_PATTERN, "")


def expand_abbreviations(title: Column | str) -> Column:
    """Normalise a title with ``fold`` and expand its abbreviations. Returns null if it has no words."""
    abbreviation_map = F.create_map(
        *(F.lit(word) for pair in ABBREVIATIONS.items() for word in pair)
    )
    words = F.transform(
        F.split(fold(title), " "),
        lambda word: F.coalesce(F.try_element_at(abbreviation_map, word), word),
    )
    return empty_as_null(F.array_join(words, " "))


def seniority(expanded_title: Column | str) -> Column:
    """Extract the seniority prefix from a title returned by ``expand_abbreviations``; null if absent."""
    return empty_as_null(F.regexp_extract(expanded_title, _SENIORITY_PATTERN, 1))


def extract_role(expanded_title: Column | str) -> Column:
    """Remove the seniority prefix from a title returned by ``expand_abbreviations``."""
    return F.regexp_replace(to_column(expanded_title), _SENIORITY_PATTERN, "")
