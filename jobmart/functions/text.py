"""Text normalization expressions shared by every cleaning step.

All helpers return `Column` expressions, so they run inside Spark's generated
code instead of in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's `str.isspace` sees it.  Java's `\s` alone
# misses no-break and ideographic spaces, so the separators and the
# information-separator controls are added explicitly.
WS_CLASS = r"[\s\p{Z}\x0B\x1C-\x1F\x85]"
WS_RUN = WS_CLASS + "+"

# A word edge: the text edge or a character that is not a letter, digit or
# underscore.  Written as look-arounds so neighbouring matches do not overlap.
WORD_CHAR = r"[\p{L}\p{N}_]"
WORD_START = rf"(?<!{WORD_CHAR})"
WORD_END = rf"(?!{WORD_CHAR})"

# Khmer digits, translated to ASCII before numbers are read.
KHMER_DIGITS = "០១២៣៤៥៦៧៨៩"
ASCII_DIGITS = "0123456789"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_ws(c: Column | str) -> Column:
    """Collapse every run of Unicode whitespace to one space and trim."""
    return F.trim(F.regexp_replace(col_or_name(c), WS_RUN, " "))


def clean_text(c: Column | str, default: str | None = "Not specified") -> Column:
    """Collapsed, trimmed text; NULL or blank becomes `default`."""
    # The collapsed text is bound once (a one-element transform) because it is
    # both tested and returned; long descriptions would otherwise be collapsed twice.
    def keep(cleaned: Column) -> Column:
        blank_to_null = F.when(cleaned != "", cleaned)
        return blank_to_null if default is None else F.coalesce(blank_to_null, F.lit(default))

    return F.element_at(F.transform(F.array(collapse_ws(c)), keep), 1)


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or only whitespace."""
    return F.coalesce(collapse_ws(c) == "", F.lit(True))


def strip_chars(c: Column | str, chars: str) -> Column:
    """Remove any of `chars` from both ends (like Python's `str.strip(chars)`)."""
    klass = "[" + "".join("\\" + ch for ch in chars) + "]"
    return F.regexp_replace(col_or_name(c), f"^{klass}+|{klass}+$", "")


def empty_to_null(c: Column | str) -> Column:
    c = col_or_name(c)
    return F.when(c != "", c)


def contains_any(text: Column, needles: list[str]) -> Column:
    """True when `text` contains any of the plain substrings."""
    cond = F.lit(False)
    for needle in needles:
        cond = cond | text.contains(needle)
    return cond


def first_rule(text: Column, rules: list[tuple[str, list[str]]], default: str) -> Column:
    """Label of the first rule with a keyword contained in `text`, else `default`."""
    expr = None
    for label, keywords in rules:
        cond = contains_any(text, keywords)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def translate_khmer_digits(c: Column) -> Column:
    return F.translate(c, KHMER_DIGITS, ASCII_DIGITS)


def dup_key_part(c: Column | str) -> Column:
    """Lowercase, turn runs outside a-z, 0-9 and Khmer into one space, trim."""
    lowered = F.lower(F.coalesce(col_or_name(c), F.lit("")))
    return F.trim(F.regexp_replace(F.regexp_replace(lowered, r"[^a-z0-9\x{1780}-\x{17FF}]+", " "), " +", " "))
