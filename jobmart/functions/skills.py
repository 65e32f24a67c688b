"""Skill tagging as native regular-expression tests, one per dictionary skill."""

from __future__ import annotations

import functools
import operator
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmart import rules
from jobmart.functions.text import WORD_CHAR, WORD_END, WORD_START, WS_CLASS


def to_java_pattern(pattern: str) -> str:
    """Rewrite a dictionary pattern for Java's regex engine.

    `\\b` becomes an explicit word-edge look-around (Java's own `\\b` disagrees
    beside non-ASCII letters), and `\\s` Unicode whitespace.
    """
    out = pattern
    if out.startswith(r"\b"):
        out = WORD_START + out[2:]
    if out.endswith(r"\b"):
        out = out[:-2] + WORD_END
    return out.replace(r"\s", WS_CLASS)


def literal_core(pattern: str) -> str:
    """The plain text every match of `pattern` contains (its longest literal run)."""
    body = pattern.replace(r"\b", "")
    pieces = body.split(r"\s*")
    return max(pieces, key=len)


def search_regex(pattern: str) -> str:
    """A regex that finds what `to_java_pattern` finds, with the start of the word tested last.

    A search that begins with plain text skips ahead to it, while one that begins with a
    look-behind stops at every character.
    """
    java = to_java_pattern(pattern)
    if not java.startswith(WORD_START):
        return java
    rest = java.removeprefix(WORD_START)
    plain = re.match(r"[\w ]*(?![*+?{])", rest).group()
    return f"{plain}(?<!{WORD_CHAR}{plain}){rest[len(plain):]}"


def tag_skills(
    text: Column, skill_patterns: list[tuple[str, list[str]]] = rules.SKILL_PATTERNS, lowered: bool = False
) -> Column:
    """Array of the skills found in `text`, in dictionary order.

    Matching ignores case: the text is lowercased once (pass `lowered=True`
    when it already is) and tested against lowercase patterns, which is
    cheaper than a case-insensitive regex.
    """
    low = F.coalesce(text, F.lit("")) if lowered else F.lower(F.coalesce(text, F.lit("")))
    found = []
    for name, pats in skill_patterns:
        # A cheap substring test on each pattern's literal core rules most
        # rows out before the word-bounded regex runs.
        tests = [low.contains(literal_core(p)) & low.rlike(search_regex(p)) for p in pats]
        found.append(F.when(functools.reduce(operator.or_, tests), F.lit(name)))
    return F.filter(F.array(*found), lambda s: s.isNotNull())


def without_skill_terms(lowered: Column) -> Column:
    """Lowercased text with a bar in place of every dictionary match, so that `tag_skills` finds nothing.

    Longer patterns go first; the bar keeps words apart that would make up a new match.
    All patterns start at a word, which is tested once for all of them.
    """
    longest_first = sorted((p for _, patterns in rules.SKILL_PATTERNS for p in patterns), key=len, reverse=True)
    rests = [to_java_pattern(p).removeprefix(WORD_START) for p in longest_first]
    return F.regexp_replace(lowered, f"{WORD_START}(?:{'|'.join(rests)})", " | ")


def searched_text(*cols: Column) -> Column:
    """Columns joined by single spaces, NULL read as empty."""
    return F.concat_ws(" ", *[F.coalesce(c, F.lit("")) for c in cols])
