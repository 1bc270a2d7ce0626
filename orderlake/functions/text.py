"""Normalization of codes, place names and free text. Trimming removes spaces only, not other whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    lpad,
    nullif,
    regexp_replace,
    translate,
    trim,
    upper,
)

from orderlake.functions import ColumnOrName

# Accented characters in city names and their ASCII replacements.
ACCENTED_LETTERS = "áàâãäéèêëíìîïóòôõöúùûüç"
PLAIN_LETTERS = "aaaaaeeeeiiiiooooouuuuc"

ZIP_PREFIX_LENGTH = 5


def normalize_keyword(text: ColumnOrName) -> Column:
    """Trim and lowercase a status or type name."""
    return lower(trim(text))


def normalize_state(text: ColumnOrName) -> Column:
    """Trim and uppercase a state code."""
    return upper(trim(text))


def normalize_city(text: ColumnOrName) -> Column:
    """Trim, lowercase and strip accents from a city name so that spelling variants group together."""
    return translate(normalize_keyword(text), ACCENTED_LETTERS, PLAIN_LETTERS)


def normalize_zip(text: ColumnOrName) -> Column:
    """Left-pad a zip prefix to restore leading zeros; truncate a full zip code to its prefix."""
    return lpad(trim(text), ZIP_PREFIX_LENGTH, "0")


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim text and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def one_line(text: ColumnOrName) -> Column:
    """Replace each run of line breaks with a single space; return null if the result is blank."""
    return blank_to_null(regexp_replace(text, r"[\r\n]+", " "))
