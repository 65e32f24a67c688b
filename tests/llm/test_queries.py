"""Every job over stored tables gives its columns, and results that hold over the whole table."""

import os
import re

import pytest

from jobmart.llm import queries

COLUMNS = {
    "duplicate_vectors": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "document_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "document_licences": "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double",
    "nearest_vectors": "query_id bigint, rank int, vec_id bigint, score double",
    "duplicate_documents": "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    "document_token_files": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "document_byte_tokens": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "document_pieces": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "vector_clusters": "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    "ranked_documents": "item_id bigint, rank int, doc_id bigint, score bigint",
}


@pytest.mark.parametrize("name", COLUMNS)
def test_columns_and_keys(spark, small, name):
    found = getattr(queries, name)(spark, small)
    kinds = dict(found.dtypes)
    wanted = dict(column.split() for column in COLUMNS[name].split(", "))
    assert {column: kinds.get(column) for column in wanted} == wanted
    table = "embeddings" if "vec_id" in wanted else "documents"
    if "rank" not in wanted:
        key = next(iter(wanted))
        assert sorted(r[0] for r in found.select(key).collect()) == sorted(r[0] for r in queries.read(spark, small, table).select(key).collect())


def test_licences_equal_a_plain_scan(spark, medium):
    words = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    want = {}
    for doc_id, text in queries.read(spark, medium, "documents").select("doc_id", "text").collect():
        found = words.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(found)) if found[i : i + phrase.count(" ") + 1] == phrase.split()]
        want[doc_id] = (len(found), len(places), min(places)[0] if places else None, max(places)[0] if places else None, ",".join(sorted({label for _, label in places})))
    got = {r["doc_id"]: tuple(r[c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")) for r in queries.document_licences(spark, medium).collect()}
    assert got == want and any(n for _, n, *_ in want.values())


def test_held_out_languages_are_right(spark, medium):
    docs = {r["doc_id"]: r["lang"] for r in queries.read(spark, medium, "documents").collect()}
    rows = [r for r in queries.document_languages(spark, medium).collect() if r["held_out"] and docs[r["doc_id"]]]
    assert sum(r["lang_pred"] == docs[r["doc_id"]] for r in rows) >= 0.97 * len(rows) > 100


def test_tokens_need_a_vocabulary_folder(spark, small, tmp_path):
    with pytest.raises(FileNotFoundError):
        queries.document_pieces(spark, small, os.fspath(tmp_path))
