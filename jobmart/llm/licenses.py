"""Licence notices and identifier tags in documents."""

from __future__ import annotations

import re
from collections.abc import Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.texts import ready_workers


# Notice phrases (lower-case words between single spaces) and the licence each names.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc0 1 0 universal": "cc0",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "the artistic license": "artistic",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
# Licences that allow reuse, changes and sale with no more than attribution.
PERMISSIVE = {"mit", "apache-2", "bsd", "isc", "zlib", "unlicense", "cc0", "cc-by", "bsl", "artistic"}

_tagged = re.compile(r"spdx-license-identifier[ \t]*:[ \t]*([^\r\n]*)", re.I)
_token = re.compile(r"[()]|[^\s()]+")
_identifier = re.compile(r"[a-z0-9][a-z0-9.+-]*")
_binding = {"or": 1, "and": 2, "with": 3}
_words = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))


def licence_label(identifier: str) -> str:
    """The label of an identifier, its version and suffixes dropped: `Apache-2.0` is `apache-2`."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    for family in ("cc-by-nc", "cc-by-nd", "cc-by-sa", "cc-by", "cc0", "lgpl", "agpl", "gpl", "mpl", "bsd", "epl", "bsl", "artistic"):
        if name.startswith(family):
            return family
    return re.sub(r"\.0$", "", name)


def evaluate_expression(text: str) -> tuple[set[str], bool] | None:
    """The licences that an expression names, and whether permissive ones satisfy it.

    `with` binds closest, then `and`, then `or`.  The expression ends where another
    token can't follow, as at the end of a comment.  None if it isn't well formed.
    """
    values: list[tuple[set[str], bool]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        allowed = {"or": left[1] or right[1], "and": left[1] and right[1], "with": left[1]}[operator]
        values.append((left[0] if operator == "with" else left[0] | right[0], allowed))

    operand = True
    for token in _token.findall(text.lower()):
        if operand and token == "(":
            waiting.append(token)
        elif operand and token not in _binding and _identifier.fullmatch(token):
            label = licence_label(token)
            values.append(({label}, label in PERMISSIVE))
            operand = False
        elif not operand and token in _binding:
            while waiting and waiting[-1] != "(" and _binding[waiting[-1]] >= _binding[token]:
                apply()
            waiting.append(token)
            operand = True
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    if operand or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


def scan_licences(docs: DataFrame, text_col: str = "text", phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """`docs` with the licences that each whole text names.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
    Added columns, replacing others of their names: `n_words`; `n_base`, the places
    where a phrase's words stand in a row, with `first_word` and `last_word`, the
    word numbers where the first and last begin (null without any); `base_labels`,
    the phrases' licences, and `labels`, those of `notices` and identifier tags too
    (sorted, comma-joined, empty without any); `permissive`, whether all that was
    found allows free reuse (null if nothing was found); `score`, 1 for a well
    formed tag, 0.9 for a notice, else 0.  A null text counts as empty.
    """
    ready_workers(docs.sparkSession)
    wanted = {f" {phrase} ": (label, phrase in phrases) for phrase, label in {**notices, **phrases}.items()}

    def search() -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase, found in {**wanted, f" {TAG} ": (None, False)}.items():
            encoded = phrase.encode().decode("latin-1")
            automaton.add_word(encoded, (len(encoded), *found))
        automaton.make_automaton()
        return automaton

    def scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
        words = b" ".join(text.translate(_words).split())
        line = f" {words.decode('latin-1')} "
        labels, base, places, tagged, verdicts = set(), set(), [], False, []
        for end, (length, label, is_base) in automaton.iter(line):
            if label is None:
                tagged = True
                continue
            labels.add(label)
            verdicts.append(label in PERMISSIVE)
            if is_base:
                base.add(label)
                places.append(end - length + 1)
        parsed = [evaluate_expression(x) for x in _tagged.findall(text.decode())] if tagged else []
        for names, allowed in filter(None, parsed):
            labels |= names
            verdicts.append(allowed)
        first, last = (line.count(" ", 0, min(places)), line.count(" ", 0, max(places))) if places else (None, None)
        score = 1.0 if any(parsed) else 0.9 if labels else 0.0
        return words.count(b" ") + 1 if words else 0, len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), all(verdicts) if verdicts else None, score

    kinds = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(), "base_labels": pa.string(), "labels": pa.string(), "permissive": pa.bool_(), "score": pa.float64()}

    @F.arrow_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, permissive boolean, score double")
    def scan_all(texts: pa.Array) -> pa.Array:
        automaton = search()
        found = [scan(text.as_py() or b"", automaton) for text in texts.cast(pa.binary())]
        columns = zip(*found) if found else [[]] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], names=list(kinds))

    found = docs.withColumn("_found", scan_all.asNondeterministic()(text_col))
    return found.withColumns({name: F.col(f"_found.{name}") for name in kinds}).drop("_found")
