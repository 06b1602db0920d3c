"""Ids by byte ranks against the library that reads such files itself. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from base64 import b64decode

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from gleaner.llm.byte_bpe import decoded, encode_texts, rank_encoder

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["", " ", "\n\n \t x", "a  b\r\n c ", "<|endoftext|> it's", "É漢字 😀\0 é", "ab" * 3000, "12 Ⅷ ²", " " * 99,
       "　の x\x85", "=-" * 70, "한국어 हिन्दी שלום"]


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up(count):
    pick = random.Random(count)
    letters = ["ab", "é ", "=- ", " \n", "漢字の", "эта ", "'s t", "01 x", "😀 ", "\u3000\n", "é\u2003 ", "word, word. "]
    return ["".join(pick.choice(pick.choice(letters) + "e ") for _ in range(pick.randint(1, 80))) for _ in range(count)]


def test_ids_equal_the_library(library):
    texts = ODD + made_up(3000)
    raw = [t.encode() for t in texts]
    starts = np.cumsum([0, *map(len, raw)])[:-1]
    ids, firsts, _ = rank_encoder(RANKS).encode(np.frombuffer(b"".join(raw), np.uint8), starts)
    assert [i.tolist() for i in np.split(ids, firsts[1:])] == [library.encode_ordinary(t) for t in texts]


def test_round_trip_places_and_odd_rows(spark, library):
    texts = ODD + [None, "É漢字 😀"] + made_up(50)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "id long, text string, ids string, found long")
    rows = encode_texts(docs.withColumn("whole", F.col("text")), RANKS)
    assert rows.columns == ["id", "found", "whole", "ids", "ends"]
    halves = [F.slice("ids", 1, F.floor(F.size("ids") / 2).cast("int")),
              F.slice("ids", F.floor(F.size("ids") / 2).cast("int") + 1, F.size("ids"))]
    for text, ids, ends, whole, first, second in rows.select(
            "whole", "ids", "ends", *[decoded(c, RANKS) for c in (F.col("ids"), *halves)]).collect():
        text = text or ""
        assert ids == library.encode_ordinary(text)
        assert whole == text.encode() and first + second == text.encode()
        begun = [len(library.decode_bytes(ids[:i + 1]).decode(errors="ignore")) for i in range(len(ids))]
        assert all(e in (b, b + 1) for e, b in zip(ends, begun, strict=True)) and (not ends or ends[-1] == len(text))
    assert encode_texts(docs.limit(0), RANKS).count() == 0
    nothing = spark.createDataFrame([(None,), ([],)], "ids array<int>").select(decoded(F.col("ids"), RANKS))
    assert [r[0] for r in nothing.collect()] == [None, b""]
