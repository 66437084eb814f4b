"""Column functions for normalising and searching free text."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    octet_length,
    regexp_replace,
    size,
    split,
    substring_index,
    translate,
    trim,
    when,
)

# Characters with the Unicode White_Space property. By default, Spark's trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# In reviews, the four ASCII separator control characters also count as whitespace.
REVIEW_WHITE_SPACE = WHITE_SPACE + "\x1c\x1d\x1e\x1f"

# Review cleaning rules as (pattern, replacement), applied in order: markup tags, URLs,
# ASCII punctuation, and sequences of digits and whitespace.
CLEANING_RULES = (
    # Match and preserve unclosed tags too, so the regex does not rescan from every "<" inside them.
    (r"<[^>\n]*+>|(<[^>\n]*+)", "$1 "),
    (rf"(?:http|www\.)[^{REVIEW_WHITE_SPACE}]+", " "),
    (r"\p{Punct}", ""),
    (r"[\p{Nd}\p{IsWhite_Space}\x1c-\x1f]+", " "),
)

# Character translation table for slugs.
SLUG_FROM = " ėūšžąčęį"
SLUG_TO = "_euszacei"


def strip(text: Column | str, characters: str = WHITE_SPACE) -> Column:
    """Trim ``characters`` (Unicode whitespace by default) from both ends, preserving nulls."""
    return btrim(text, lit(characters))


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or only whitespace."""
    return coalesce(strip(text) == "", lit(True))


def clean_text(text: Column | str) -> Column:
    """Normalise a review to lowercase words separated by single spaces; null becomes ``""``.

    Punctuation is deleted rather than replaced, so "don't" stays one word.
    """
    cleaned = lower(coalesce(text, lit("")))
    for pattern, replacement in CLEANING_RULES:
        cleaned = regexp_replace(cleaned, pattern, replacement)
    return trim(cleaned)


def word_count(cleaned: Column | str) -> Column:
    """Count the words in text normalised by :func:`clean_text`."""
    return when(octet_length(cleaned) > 0, size(split(cleaned, " "))).otherwise(0)


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Return true if any phrase is a substring of the text, ignoring word boundaries."""
    return reduce(or_, (text.contains(phrase) for phrase in phrases), lit(False))


def slugify(name: Column | str) -> Column:
    """Convert a display name to a slug for file names and URLs."""
    return translate(lower(name), SLUG_FROM, SLUG_TO)


def build_image_url(image_field: Column | str, base_url: str) -> Column:
    """Build a URL from ``base_url`` and the last path segment of ``image_field``."""
    file_name = substring_index(coalesce(image_field, lit("")), "/", -1)
    return concat(lit(base_url.rstrip("/") + "/"), file_name)
