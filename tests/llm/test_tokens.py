"""Packed ids round trip; encoders against the public libraries, on odd white space too."""

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from jobmart.llm import byte_bpe, packing, piece_bpe, token_files

# Made-up texts with runs of spaces, contractions, accents, long runs and rare characters.
TEXTS = [None, "", " ", "Hello,  world!\n\n it's  12345 o'clock.\nNext", "\x1cA\x1fb c", "É café! Ünder ß x́   y　z", " \n a \n \n b  ", "z" * 700, "ab " * 900, "<|endoftext|> 日本語 \U0001f600", "don't. We'll,\tgo", "Same. Same."]
rng = random.Random(8)
TEXTS += ["".join(rng.choice("aB é.,'\n\t 9 !") for _ in range(60)) for _ in range(80)]


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("numbers", [[], [7], [0, 2**32 - 1] * 700, list(range(5000)), [5] * 1024, [3] * 2000 + [2**31]])
def test_packing_round_trip(numbers):
    data, starts = packing.pack(np.array(numbers, np.uint32))
    assert packing.unpack(data, starts, len(numbers)).tolist() == numbers


def test_token_files_equal_the_library(spark, tmp_path, monkeypatch):
    definition = vocabulary("word_bpe_49k.json")
    docs = spark.createDataFrame([(1000 - i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int").repartition(5)
    token_files.write_token_files(docs, str(tmp_path / "files"), definition)
    got = {r["doc_id"]: (r["start"], bytes(r["ids"])) for r in token_files.read_token_files(spark, str(tmp_path / "files")).collect()}
    library, at, want = Tokenizer.from_str(definition), 0, {}
    library.encode_special_tokens = True
    for i, text in sorted((1000 - i, t) for i, t in enumerate(TEXTS)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        want[i] = (at, np.array(ids, "<u4").tobytes())
        at += len(ids)
    assert got == want


def test_words_are_encoded_once_in_any_case_and_before_any_marks(monkeypatch):
    words, met = token_files._Words(vocabulary("word_bpe_49k.json")), []
    encode = words.encode_word
    monkeypatch.setattr(words, "encode_word", lambda word: met.append(word) or encode(word))
    texts = ["Word word, WORD*** \u00c9t\u00e9 (word)", None, "\u00e9t\u00e9*** it's word,"]
    assert words.encode_texts(pa.array(texts)) == [words.encode(text or "") for text in texts]
    assert sorted(met) == sorted(["", "word", ",", "***", "\u00e9t\u00e9", "(word)", "it's"])
    assert words.encode_texts(pa.array([None, "", " "], pa.string())) == [b"", b"", b""]


def test_byte_bpe_equals_the_library_and_decodes(spark):
    lines = vocabulary("byte_bpe_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, lines.splitlines())}
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "ids long, text string").withColumnRenamed("ids", "n")
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, lines), lines).collect():
        text = TEXTS[row["n"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text), repr(text)
        assert bytes(row["decoded"]).decode() == text


def test_pieces_equal_the_library_and_decode(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*TEXTS, "a\0b", "▁x ▁▁y", " " * 3000, "-" * 777, "<s> </s> <0x41>", "Ａ\ufeff \u3000 e\u0301", "in" * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    for row in piece_bpe.decode_pieces(piece_bpe.encode_pieces(docs, model), model).collect():
        want = library.encode(texts[row["n"]] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row["ids"], "<u4").tolist() == want, repr(texts[row["n"]])
        assert row["decoded"] == library.decode(want)
    assert piece_bpe.encode_pieces(docs.limit(0), model).count() == 0
