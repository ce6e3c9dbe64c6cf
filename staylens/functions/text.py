"""Review text cleaning as column expressions.

The cleaning chain is: markup runs become a space, characters above U+007F are
deleted, runs of spaces collapse to one and the ends are trimmed. Entities such
as '&amp;' stay, and tabs and newlines are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_PATTERN = "<[^>]+>"
NON_ASCII_PATTERN = "[^\\x00-\\x7F]"
SPACE_RUN_PATTERN = " {2,}"
ALNUM_PATTERN = "[0-9A-Za-z]"
SINGLE_LINE_ALNUM_PATTERN = "\\A[^\\n]*[0-9A-Za-z][^\\n]*\\z"
PLACEHOLDER_PHRASE = "no review"


def strip_html(c: Column) -> Column:
    """Each '<...>' run becomes one space."""
    return F.regexp_replace(c, TAG_PATTERN, " ")


def strip_non_ascii(c: Column) -> Column:
    """Delete every character above U+007F, accents and emoji alike."""
    return F.regexp_replace(c, NON_ASCII_PATTERN, "")


def collapse_spaces(c: Column) -> Column:
    """Runs of two or more spaces become one, then spaces are trimmed from both ends."""
    return F.trim(F.regexp_replace(c, SPACE_RUN_PATTERN, " "))


def clean_comment(c: Column) -> Column:
    """The full cleaning chain of a review comment.

    Each pattern runs only on comments that can hold a match, which the comment itself shows at a glance.
    """
    tagged, accented = c.contains("<"), F.octet_length(c) > F.length(c)
    text = F.when(tagged, strip_html(c)).otherwise(c)
    text = F.when(accented, strip_non_ascii(text)).otherwise(text)
    return F.when(tagged | accented | c.contains("  "), collapse_spaces(text)).otherwise(F.trim(text))


def prepare_for_detection(c: Column) -> Column:
    """Cleaned text with ASCII letters lower-cased, as the language profiles see it."""
    return F.lower(clean_comment(c))


def has_placeholder(c: Column, phrase: str = PLACEHOLDER_PHRASE) -> Column:
    """True when the cleaned text contains the placeholder phrase in any case."""
    return c.ilike(f"%{phrase}%")


def has_alnum(c: Column, single_line_only: bool = False) -> Column:
    """True when the text has an ASCII letter or digit (on one line, if asked)."""
    return c.rlike(SINGLE_LINE_ALNUM_PATTERN if single_line_only else ALNUM_PATTERN)


def drop_reason(raw: Column, cleaned: Column, single_line_only: bool = False) -> Column:
    """First failing review filter ('null_comment', 'placeholder', 'no_alnum'), NULL when kept."""
    return (F.when(raw.isNull(), "null_comment")
            .when(has_placeholder(cleaned), "placeholder")
            .when(~has_alnum(cleaned, single_line_only), "no_alnum"))


def is_too_short(c: Column, min_chars: int = 3) -> Column:
    """NULL text, or fewer than ``min_chars`` characters once all whitespace is removed."""
    # Found within the first few characters of most texts, where removing whitespace would rewrite them all.
    return c.isNull() | ~c.rlike(f"(?:\\S\\s*+){{{min_chars}}}")
