"""A training corpus from raw documents: known languages, one of each near-duplicate group, sources mixed, tokens.

Each stage takes (spark, docs, tables_dir), where docs has the columns of the
documents table, and returns what the next stage works on.  All but the last
return those columns again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm import queries
from jobmart.llm.language import identify_languages, learn_languages
from jobmart.llm.mixing import mix_sources
from jobmart.llm.near_duplicates import near_duplicates
from jobmart.session import new_run_dir
from jobmart.sources.storage import write_parquet


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letter; the predicted language replaces a missing `lang`.

    If no document has a `lang` to learn from, all become `und`.  A document without
    a doc_id gets one of at least 2**62, made from its text, so that later stages
    can tell it from others.
    """
    made = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    found = identify_languages(docs, learn_languages(docs))
    return found.where(F.col("text").rlike(r"\p{L}")).withColumns({"lang": F.coalesce("lang", "lang_pred"), "doc_id": F.coalesce("doc_id", made)}).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near duplicates (five-word shingles, similarity 0.8).

    Of rows that repeat a doc_id one stays, the smallest by its other columns.
    """
    kept = docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")
    others = F.struct(*[c for c in docs.columns if c != "doc_id"])
    return kept.groupBy("doc_id").agg(F.min(others).alias("_row")).select("doc_id", "_row.*").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out or repeat documents so that sources come in the wanted shares.

    A null source is a source; documents without words stay or go like others of
    their source.  The stage before left one row per doc_id and none without.
    """
    copies = mix_sources(docs).select("doc_id", F.col("copies").alias("_copies")).where("_copies > 0")
    return docs.join(copies, "doc_id").select(*docs.columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).select(docs.columns)


def encode_to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Byte-level token ids of each document: doc_id, source, lang, n_tokens and ids (little-endian, 32 bits); a null text has none."""
    ids = queries.encode_texts(docs.select("doc_id", "source", "lang", "text"), queries.vocabulary("byte_bpe_50k.tiktoken"))
    return ids.select("doc_id", "source", "lang", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_to_weights),
    ("tokens", encode_to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next begins."""
    docs, folder = queries.read(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_parquet(stage(spark, docs, sf_dir), f"{folder}/stage_{number}")
    return docs
