"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns one row per record."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.byte_bpe import decode_ids, encode_texts
from jobmart.llm.centroids import cluster_vectors
from jobmart.llm.conversations import rotate_perspectives
from jobmart.llm.language import identify_languages, learn_languages
from jobmart.llm.licenses import scan_licences
from jobmart.llm.mixing import mix_sources
from jobmart.llm.multi_index import nearest_neighbours
from jobmart.llm.near_duplicates import near_duplicates
from jobmart.llm.piece_bpe import decode_pieces, encode_pieces
from jobmart.llm.sharding import shard_documents
from jobmart.llm.signature_search import search_documents
from jobmart.llm.token_files import read_token_files, write_token_files
from jobmart.llm.vector_duplicates import vector_near_duplicates
from jobmart.session import new_run_dir
from jobmart.sources.tables import table_path

TOKENIZER_FOLDER = "TOKENIZER_DIR"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def vocabulary(name: str, folder: str | None = None) -> str:
    """A vocabulary file's text, from a folder that TOKENIZER_DIR names unless given."""
    with open(os.path.join(folder or os.environ[TOKENIZER_FOLDER], name), encoding="utf-8") as file:
        return file.read()


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed third of the documents, kept from learning to measure accuracy on."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels, at a cosine of 0.93."""
    return vector_near_duplicates(read(spark, tables_dir, "embeddings"), 0.93)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most, equal texts together."""
    found = shard_documents(read(spark, tables_dir, "documents"), 8)
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from labelled ones that aren't held out."""
    docs = read(spark, tables_dir, "documents")
    filters = learn_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), filters)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and identifier tags in every document."""
    return scan_licences(read(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_neighbours(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85."""
    return near_duplicates(read(spark, tables_dir, "documents"), words=3, similarity=0.85)


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered for training, once for each participant as the assistant."""
    return rotate_perspectives(read(spark, tables_dir, "conversations"))


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to packed files, then list each document as the files have it."""
    path = new_run_dir(spark, "token_files")
    write_token_files(read(spark, tables_dir, "documents"), path, vocabulary("word_bpe_49k.json", tokenizer_dir))
    ids = read_token_files(spark, path)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document, by source weights 5, 2, 1 in turn."""
    found = mix_sources(read(spark, tables_dir, "documents"), (5, 2, 1), 1.5)
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_byte_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to byte-level tokens and decode them; digests show that nothing is lost."""
    return token_digests(read(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir))


def token_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """`docs` (doc_id, text) as numbers of tokens and digests of their ids and of the bytes they stand for."""
    both = decode_ids(encode_texts(docs, ranks).drop("text"), ranks)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to subword pieces and decode them; digests show what comes back."""
    with open(os.path.join(tokenizer_dir or os.environ[TOKENIZER_FOLDER], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    both = decode_pieces(encode_pieces(read(spark, tables_dir, "documents").select("doc_id", "text"), model).drop("text"), model)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in eight clusters after ten rounds."""
    return cluster_vectors(read(spark, tables_dir, "embeddings"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return search_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), 50)
