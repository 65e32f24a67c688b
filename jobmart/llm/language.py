"""Language identification with bit-sliced Bloom filters of character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.llm.texts import chunks, ready_workers, utf8_bytes

UNKNOWN = "und"
GRAM_BYTES = 4
SLOT_BITS = 18
LANGUAGES_PER_SLICE = 8
# Odd multipliers below 2**31 that send a gram to its slots of the filter.
SLOT_FACTORS = (1_640_531_527, 2_146_121_005)

_letters = np.full(256, 32, np.uint8)
_letters[ord("a") : ord("z") + 1] = _letters[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_letters[128:] = np.arange(128, 256)
_any_letter = regex.compile(r"\p{L}")


@dataclass
class LanguageFilters:
    """Which languages hold an n-gram: one byte of flags per slot for each eight languages."""

    languages: list[str]
    slices: np.ndarray

    def false_positives(self) -> np.ndarray:
        """How often a gram that a language lacks still finds all its slots set."""
        set_bits = [(self.slices[k // LANGUAGES_PER_SLICE] >> (k % LANGUAGES_PER_SLICE) & 1).mean() for k in range(len(self.languages))]
        return np.array(set_bits) ** len(SLOT_FACTORS)


def _grams(data: np.ndarray) -> np.ndarray:
    """Every run of four bytes as a number; what isn't a letter counts as a space."""
    text = _letters[data].astype(np.uint32)
    count = max(0, len(text) - GRAM_BYTES + 1)
    grams = np.zeros(count, np.uint32)
    for k in range(GRAM_BYTES):
        grams = grams << np.uint32(8) | text[k : k + count]
    return grams


def _gram_sets(texts: pa.Array) -> pa.Array:
    data, starts = utf8_bytes(texts)
    sets = [np.unique(_grams(data[a:b])).astype(np.int64) for a, b in zip(starts[:-1], starts[1:])]
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*sets, np.zeros(0, np.int64)])))


# Otherwise the filters that Spark derives from exploding the sets would make them anew, in further Python workers.
_distinct_grams = F.arrow_udf(_gram_sets, T.ArrayType(T.LongType())).asNondeterministic()


def learn_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", documents_per_language: int = 800, least_share: float = 0.02, least_ratio: float = 0.25
) -> LanguageFilters:
    """Fit filters on labelled documents.

    About `documents_per_language` documents of each language are used, chosen by a
    hash of their id.  A language holds an n-gram if at least `least_share` of its
    documents do, and at least `least_ratio` times the share in any other language.
    Rows with a null language or text teach nothing; without any others, the
    filters know no language.  Only languages, their counts and the filter's slots
    reach the driver.
    """
    ready_workers(labelled.sparkSession)
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    slices = np.zeros((-(-len(languages) // LANGUAGES_PER_SLICE), 1 << SLOT_BITS), np.uint8)
    if not languages:
        return LanguageFilters(languages, slices)
    fractions = pa.array([documents_per_language / counts[lang] for lang in languages])
    # An Arrow table, as a list of rows would start Python workers of its own.
    known = labelled.sparkSession.createDataFrame(pa.table({"lang": languages, "language": pa.array(range(len(languages)), pa.int32()), "fraction": fractions}))
    chosen = rows.join(F.broadcast(known), "lang").where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.col("fraction") * (1 << 30))
    chosen = chosen.select("language", _distinct_grams("text").alias("grams"))
    used = dict.fromkeys(range(len(languages)), 1) | {r["language"]: r["count"] for r in chosen.groupBy("language").count().collect()}
    seen = chosen.select("language", F.explode("grams").alias("gram")).groupBy("gram", "language").count()
    share = F.col("count") / F.element_at(F.array(*[F.lit(float(used[k])) for k in range(len(languages))]), F.col("language") + 1)
    held = seen.select("gram", "language", share.alias("share")).where(F.col("share") >= least_share)
    held = held.groupBy("gram").agg(F.max("share").alias("most"), F.collect_list(F.struct("language", "share")).alias("each"))
    held = held.select("gram", F.explode(F.filter("each", lambda x: x["share"] >= least_ratio * F.col("most"))["language"]).alias("language"))
    slots = F.array(*[F.shiftright((F.col("gram") * factor).bitwiseAND(F.lit(0xFFFFFFFF)), 32 - SLOT_BITS) for factor in SLOT_FACTORS])
    flags = held.select(F.expr(f"language div {LANGUAGES_PER_SLICE}").alias("slice"), F.explode(slots).alias("slot"), F.expr(f"shiftleft(1, language % {LANGUAGES_PER_SLICE})").alias("flag"))
    found = flags.groupBy("slice", "slot").agg(F.bit_or("flag").alias("flags")).toArrow()
    slices[found["slice"].to_numpy(), found["slot"].to_numpy()] = found["flags"].to_numpy().astype(np.uint8)
    return LanguageFilters(languages, slices)


def _held_shares(data: np.ndarray, starts: np.ndarray, filters: LanguageFilters) -> np.ndarray:
    """For each text and language, the share of n-grams that the language holds, false positives taken off."""
    grams = _grams(data)
    first = np.minimum(starts[:-1], len(grams))
    last = np.clip(starts[1:] - GRAM_BYTES + 1, first, len(grams))
    shares = np.zeros((len(starts) - 1, len(filters.languages)))
    slots = [grams * np.uint32(factor) >> np.uint32(32 - SLOT_BITS) for factor in SLOT_FACTORS]
    for number, flags in enumerate(filters.slices):
        holders = flags[slots[0]]
        for slot in slots[1:]:
            holders &= flags[slot]
        for bit in range(min(LANGUAGES_PER_SLICE, len(filters.languages) - number * LANGUAGES_PER_SLICE)):
            sums = np.concatenate([[0], np.cumsum(holders >> np.uint8(bit) & np.uint8(1), dtype=np.int32)])
            shares[:, number * LANGUAGES_PER_SLICE + bit] = (sums[last] - sums[first]) / np.maximum(1, last - first)
    wrong = filters.false_positives()
    return np.clip((shares - wrong) / np.maximum(1e-9, 1 - wrong), 0, 1)


def predict_language(filters: LanguageFilters, text: Column) -> Column:
    """The language of each whole text: struct of `lang` and `score` (0 to 1).

    The score is the share of the text's n-grams that the language holds.  Texts
    that are null or have no letter are `und` with score 0.  Of equal languages the
    first by name is taken.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        data, starts = utf8_bytes(texts)
        names, scores = [], []
        for a, b in chunks(starts):
            shares = _held_shares(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], filters) if filters.languages else np.zeros((b - a, 1))
            best = shares.argmax(axis=1)
            for value, k, score in zip(texts.slice(a, b - a), best.tolist(), shares.max(axis=1).tolist()):
                known = filters.languages and _any_letter.search(value.as_py() or "")
                names.append(filters.languages[k] if known else UNKNOWN)
                scores.append(score if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], fields=list(kind))

    return predict.asNondeterministic()(text)


def identify_languages(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """`docs` with `lang_pred` and `score`, which replace columns of those names."""
    ready_workers(docs.sparkSession)
    found = docs.withColumn("_found", predict_language(filters, F.col(text_col)))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")
