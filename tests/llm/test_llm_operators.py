"""Training-data operators against brute force, round trips and held-out accuracy. All rows are made up for the tests."""

from __future__ import annotations

import functools
import itertools
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gleaner.llm import language, mixing, near_copies, nearest, packing, sharding, top_scores, url_filter
from gleaner.llm.content_groups import TokenWeights
from gleaner.llm.id_files import read_token_ids, write_token_ids
from gleaner.llm.range_coder import decode_blocks, encode_blocks
from gleaner.llm.token_counts import count_tokens
from gleaner.llm.token_ids import ChunkIds, chunk_ids

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Null, empty, blank, odd white space, special strings, other scripts, and one long word.
ODD = [None, "", "  ", "\n\n \t x", "a  b\r\n c ", "<|endoftext|> and <s>", "É漢字 😀\0 e\u0301", "ab" * 3000, "12 Ⅷ ²", "the end"]
SCHEMA = "doc_id long, text string, source string, lang string, size string, ids long, shard string, target long"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated text, a null source, and extra columns named like the operators' outputs."""
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, None, "x", 1, "y", 2) for i, t in enumerate([*ODD, "the end", "the end"])]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs):
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}


@functools.cache
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(BYTES)


def ids_of(text):
    return np.array(library().encode(text or "", add_special_tokens=False).ids + [0], "<u4")


def test_token_counts_equal_the_library(docs, empty):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=PIECES)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, PIECES).collect()}
    assert got == {k: (len((t or "").encode()), len(model.encode(t or ""))) for k, t in texts_of(docs).items()}
    assert count_tokens(empty, PIECES).count() == 0


def test_ids_equal_the_library():
    rnd = random.Random(3)
    parts = ["a", "th", " ", "  ", "\n", "\t", "'s", "é", "漢", "\x1c", "\xa0", " Ġ", "<|endoftext|>", "12", "...", "\u3000"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(12))) for _ in range(2000)] + ODD
    for text, found in zip(texts, chunk_ids(BYTES).encode(texts), strict=True):
        assert found == ids_of(text)[:-1].tobytes(), repr(text)


def test_a_word_is_encoded_once_whatever_stands_after_it():
    encoder = ChunkIds(BYTES)
    encoder.encode(["the thonder thonder, thonder.\nthonder", "a thonder..."])
    assert {chunk for chunk in encoder if "thonder" in chunk} == {" thonder", "\nthonder"}


def brute_components(texts, words, percent):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for key, text in texts.items():
        split = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[key] = {tuple(split[i:i + words]) for i in range(max(1, len(split) - words + 1))} if split else set()
    root = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and both * 100 >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {k: (len(s), root[k]) for k, s in sets.items()}


def test_near_copies_equal_brute_force(spark, docs, empty):
    rnd = random.Random(5)
    base = [rnd.choice("abcdefghijklmnopqrstuvwxyz") * rnd.randrange(1, 5) for _ in range(120)]
    rows = texts_of(docs)
    for i in range(60):  # a chain of edits: neighbours are alike, the ends are not
        base[rnd.randrange(120)] = f"w{i}"
        rows[100 + i] = " ".join(base) + (" Tail" if i % 7 == 0 else "")
    rows |= {200 + i: "one passage that many short texts share " * 2 + f"but x{i} y{i} z{i}" for i in range(30)}
    for i in range(60):  # copies of one original with one to four changed words: some are linked only through others, some not at all
        copy = [f"o{k}" for k in range(70)]
        for k in rnd.sample(range(70), 1 + i % 4):
            copy[k] = f"c{k}" if i % 3 else f"c{k}-{i}"
        rows[300 + i] = " ".join(copy)
    frame = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    for words, percent in ((4, 85), (5, 80)):
        got = {r[0]: (r[1], r[2]) for r in near_copies.near_copies(frame, words, percent).collect()}
        assert got == brute_components(rows, words, percent)
    assert near_copies.near_copies(empty).count() == 0


def test_packing_holds_every_id_once(docs, empty):
    pieces = packing.pack(docs, BYTES, window=64).collect()
    rows = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] * 4 == len(rows.get(p["doc_id"], b"")) and p["length"] * 4 == len(p["ids"])
        rows[p["doc_id"]] = rows.get(p["doc_id"], b"") + p["ids"]
    assert rows == {k: ids_of(t).tobytes() for k, t in texts_of(docs).items()}
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled[p["sequence_id"]]
        filled[p["sequence_id"]] += p["length"]
    assert max(filled.values()) <= 64 and sum(n < 64 for n in filled.values()) <= 1
    assert packing.pack(empty, BYTES).count() == 0


def weights_of(docs):
    frequency = np.bincount(np.concatenate([np.unique(d) for d in docs]))
    return TokenWeights.of(frequency, len(docs), sum(map(len, docs)))


def test_a_window_is_filled_with_related_documents():
    topics = [np.arange(k * 100, k * 100 + 20) for k in (0, 1, 0, 1, 0, 1)]
    order = [piece[0] for piece in packing.fill_windows(topics, 60, weights_of(topics))]
    assert order == [0, 2, 4, 1, 3, 5]


@pytest.mark.parametrize("table", [0, 4096])
def test_neighbours_come_by_their_summed_weights(monkeypatch, table):
    monkeypatch.setattr(packing, "TABLE", table)
    rnd = np.random.default_rng(6)
    docs = [np.minimum(rnd.zipf(1.3, rnd.integers(1, 80)), 3000) for _ in range(150)]
    docs[70] = docs[20]
    weights = weights_of(docs)
    index = packing.Bm25Index(docs, weights)
    unused = rnd.random(150) < 0.7
    unused[[20, 70]] = True
    for seed in range(150):
        score = {}
        for k in np.flatnonzero(unused).tolist():
            terms, count = np.unique(docs[k], return_counts=True)
            score[k] = weights.weigh(terms, count, len(docs[k]))[np.isin(terms, docs[seed])].sum()
        found = list(index.neighbours(seed, unused))
        assert sorted(found) == [k for k, x in score.items() if x > 0]
        assert all(score[a] > score[b] - 1e-9 for a, b in itertools.pairwise(found))
        assert 20 not in found or found.index(20) < found.index(70)


def test_tokens_of_one_document_do_not_hide_its_neighbours():
    own = [np.arange(1000 * k, 1000 * k + 40) for k in range(1, 5)]
    shared = [np.arange(k * 100, k * 100 + 10) for k in (0, 1, 1, 0)]
    docs = [np.concatenate(pair) for pair in zip(own, shared, strict=True)]
    assert [piece[0] for piece in packing.fill_windows(docs, 100, weights_of(docs))] == [0, 3, 1, 2]


def test_related_documents_meet_in_a_table_of_many_shards(spark):
    rnd = random.Random(4)
    words = ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40 * 30)]
    rows = [(i, " ".join(rnd.choices(words[i % 40 * 30:][:30], k=60))) for i in range(1200)]
    rows += [(2000 + i, "one text many times " * 20) for i in range(400)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), BYTES, shard_bytes=30_000).collect()
    held, shards = Counter(), {}
    for p in pieces:
        if p["start"] == 0:
            held[p["sequence_id"] >> 32] += len(dict(rows)[p["doc_id"]])
            shards.setdefault(p["doc_id"] % 40 if p["doc_id"] < 2000 else "copies", Counter())[p["sequence_id"] >> 32] += 1
    assert sum(held.values()) == sum(len(t) for _, t in rows) and len(held) > 15 and max(held.values()) < 90_000
    assert np.mean([max(s.values()) / 30 for topic, s in shards.items() if topic != "copies"]) > 0.9
    assert len(shards["copies"]) > 1


def test_shards_are_even_and_keep_copies_together(spark, docs, empty):
    more = spark.range(100, 900).selectExpr("id AS doc_id", "repeat('x', int(id * 37 % 501)) AS text")
    got = sharding.shard_documents(docs.select("doc_id", "text").unionByName(more), 4).collect()
    loads, slots, shards = Counter(), {}, {}
    for r in got:
        loads[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        shards.setdefault((r["size"], r["text_crc32"]), set()).add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 4
    assert all(len(s) == 1 for s in shards.values())
    assert max(loads.values()) - min(loads.values()) <= 0.01 * sum(loads.values())
    assert sharding.shard_documents(empty).count() == 0


def test_longest_first():
    assert sorted(Counter(sharding.longest_first({"a": 5, "b": 4, "c": 3, "d": 3, "e": 3}, 2).values()).values()) == [2, 3]


@pytest.mark.parametrize("vocabulary", [2, 300, 50257])
def test_coder_round_trip(vocabulary):
    draw = np.random.default_rng(7)
    for size in (0, 1, 200, 1000):
        ids = draw.integers(0, vocabulary, size)
        blocks = encode_blocks(ids, 96, vocabulary)
        lengths = [min(96, size - at) for at in range(0, size, 96)]
        assert np.concatenate([[], *decode_blocks(blocks, lengths, vocabulary)]).tolist() == ids.tolist()
        assert [x.tolist() for x in decode_blocks(blocks[::-1], lengths[::-1], vocabulary)][::-1] == \
            [ids[at:at + 96].tolist() for at in range(0, size, 96)]


def test_coder_learns_repetition():
    ids = np.tile(np.arange(40) * 1000 + 7, 50)
    assert sum(map(len, encode_blocks(ids, 2000, 50257))) < 0.25 * 2 * len(ids)


def test_id_files_round_trip(spark, docs, empty, out_dir):
    write_token_ids(docs, f"{out_dir}/ids", BYTES)
    start = 0
    got = sorted(read_token_ids(spark, f"{out_dir}/ids").collect())
    for row, (key, text) in zip(got, sorted(texts_of(docs).items()), strict=True):
        assert (row["doc_id"], row["start"], crc32(row["ids"])) == (key, start, crc32(ids_of(text).tobytes()))
        start += len(row["ids"]) // 4
    write_token_ids(empty, f"{out_dir}/none", BYTES)
    assert read_token_ids(spark, f"{out_dir}/none").count() == 0


def test_damaged_id_files_are_refused(spark, docs, out_dir):
    write_token_ids(docs, f"{out_dir}/ids", BYTES)
    # The wrong checksum is made up for the test.
    wrong = F.transform("blocks", lambda b: b.withField("crc32", b["crc32"] + 1))
    spark.read.parquet(f"{out_dir}/ids").withColumn("blocks", wrong).write.parquet(f"{out_dir}/damaged")
    with pytest.raises(Exception, match="damaged block"):
        read_token_ids(spark, f"{out_dir}/damaged").collect()


def test_url_rules(spark):
    cases = {None: ("", "", None), "no scheme": ("", "", None), "http://A.NET/x?y": ("a.net", "/x", "net/"),
             "http://www.example.net/en/1": ("www.example.net", "/en/1", "example.net/en/"),
             "https://example.com/de/#t": ("example.com", "/de/", "example.com/de/"), "http://net": ("net", "", None),
             "http://planet/": ("planet", "/", None), "x://a.org/fr/?q": ("a.org", "/fr/", "org/fr/")}
    pages = spark.createDataFrame([(u, 1) for u in cases], "url string, verdict long")
    got = url_filter.judge_urls(pages).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"]) for r in got} == cases
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_mined_rules_judge_other_urls(spark):
    urls = [f"http://a.net/ads/{i}" for i in range(40)] + [f"http://b.example.net/en/news/{i}" for i in range(40)]
    pages = spark.createDataFrame([(u,) for u in [*urls, "http://c.com/ads/1", "http://c.com/news/1", "http://c.com/ads/1"]], "url string")
    got = [(r["url"], r["verdict"]) for r in url_filter.judge_urls(pages).where("rule IS NULL").collect()]
    assert sorted(got) == [("http://c.com/ads/1", "block")] * 2 + [("http://c.com/news/1", "allow")]


def brute_verdict(url, labelled, min_support, min_confidence):
    """The verdict of the surest token set, over every subset of the URL's tokens."""
    best = None
    for size in range(1, len(url) + 1):
        for needs in map(set, itertools.combinations(sorted(url), size)):
            seen = [verdict for tokens, verdict in labelled if needs <= tokens]
            for verdict in set(seen):
                n = seen.count(verdict)
                if n >= min_support * len(labelled) and n >= min_confidence * len(seen):
                    best = max(best or (0, 0, ""), (n / len(seen), n, verdict))
    return best[2] if best else "allow"


def test_mined_rules_equal_brute_force(spark):
    rnd = random.Random(8)
    urls = [f"http://{rnd.choice(['a.net', 'b.net', 'x.example.net'])}/en/{rnd.choice('pqr')}/{rnd.choice('stu')}/{rnd.choice('vw')}"
            for _ in range(60)]
    others = [f"http://c.com/{a}/{b}/{c}" for a in "pqr" for b in "stu" for c in "vw"] + ["http://a.com/p", "http://x.com/s"]
    got = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls + others], "url string"), min_support=0.05).collect()

    def tokens(row):
        return {f"host:{x}" for x in row["host"].split(".")} | {f"path:{x}" for x in row["path"].split("/") if x}

    labelled = [(tokens(r), r["verdict"]) for r in got if r["rule"]]
    assert len({verdict for _, verdict in labelled}) == 2
    for row in got:
        if not row["rule"]:
            assert row["verdict"] == brute_verdict(tokens(row), labelled, 0.05, 0.8), row["url"]


def test_a_long_repeated_url_is_mined_as_one_item(spark):
    long = "http://a.net/" + "/".join(f"part{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(40))
    pages = spark.createDataFrame([(long if i % 10 == 0 else f"http://b.net/x/{i}",) for i in range(500)]
                                  + [("http://c.com/partab",)], "url string")
    assert url_filter.judge_urls(pages).where("host = 'c.com' AND verdict = 'block'").count() == 1


def test_mix_meets_its_targets(spark, docs, empty):
    rows = spark.range(600).selectExpr("id AS doc_id", "repeat('w ', int(id * 31 % 97)) AS text",
                                       "if(id % 3 = 0, 'a', if(id % 5 = 0, 'b', if(id % 7 = 0, null, 'c'))) AS source")
    mixed = mixing.mix(rows, block_words=64)
    total = mixed.agg(F.sum("size")).first()[0]
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda s, d: s + d["words"])
    by = {r["source"]: r for r in mixed.groupBy("source").agg(
        F.sum(taken).alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")).collect()}
    weights, caps, want, left = dict(zip(["a", "b", "c", None], [5, 2, 1, 5], strict=True)), {}, {}, 1.5 * total
    while set(want) != set(by):
        unit = left / sum(w for s, w in weights.items() if s not in want)
        full = [s for s in by if s not in want and unit * weights[s] > 2 * by[s]["size"]]
        caps = {s: 2.0 * by[s]["size"] for s in full} or {s: unit * weights[s] for s in by if s not in want}
        want |= caps
        left -= sum(caps.values())
    for source, r in by.items():
        assert r["target"] == pytest.approx(want[source]) and abs(r["taken"] - r["target"]) <= 1
    assert mixed.where(taken > 2 * F.col("size")).count() == 0
    again = mixing.mix(rows.repartition(7), block_words=64)
    assert mixed.exceptAll(again).count() == 0
    assert mixing.mix(empty).count() == 0 and mixing.mix(docs).count() == docs.count()
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_document_mix_shows_where_each_draw_goes(spark, tiny):
    rows = mixing.document_mix(spark, tiny).collect()
    assert all(len(r["shards"]) == len(r["places"]) and bool(r["shards"]) == (r["taken"] > 0) for r in rows)
    assert {shard for r in rows for shard in r["shards"]} == set(range(8))


def test_hypergeometric_draws(spark):
    draw = mixing.draw_hypergeometric(F.lit(30), F.lit(70), F.lit(40), mixing.uniform(3, F.col("id")))
    mean, variance = spark.range(4000).select(draw.alias("k")).agg(F.avg("k"), F.variance("k")).first()
    assert mean == pytest.approx(12, abs=0.2) and variance == pytest.approx(40 * .3 * .7 * 60 / 99, rel=0.1)
    edges = [(0, 0, 0, 0), (5, 0, 3, 3), (0, 5, 3, 0), (5, 5, 10, 5)]
    for good, bad, draws, want in edges:
        assert spark.range(1).select(mixing.draw_hypergeometric(*map(F.lit, (good, bad, draws)), F.lit(.4))).first()[0] == want


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + draw.normal(size=16) * 0.3).tolist()) for i in range(900)]
    rows += [(1000 + i, [0.5] * 16) for i in range(60)]  # one vector many times
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [None] * 16), (2060, [float("nan")] * 16), (2080, [])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))


def exact(vectors, k, step, score, zero):
    rows = [(r[0], np.array(r[1], float)) for r in vectors.collect() if r[1] and None not in r[1]]
    rows = [(i, v) for i, v in rows if np.isfinite(v).all() and (zero or v.any())]
    return {q: sorted((-score(v, w), i) for i, w in rows if i != q)[:k] for q, v in rows if q % step == 0}


def test_top_scores_equal_brute_force(vectors):
    want = exact(vectors, 5, 50, lambda v, w: int(np.floor(v * 256) @ np.floor(w * 256)), True)
    got = {}
    for r in sorted(top_scores.top_scores(vectors, F.col("vec_id") % 50 == 0).collect()):
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    assert got == want
    assert top_scores.top_scores(vectors.limit(0), F.lit(True)).count() == 0


def test_nearest_recall(vectors):
    want = exact(vectors, 10, 20, lambda v, w: -float(np.sqrt(((v - w) ** 2).sum())), False)
    got = {}
    for r in sorted(nearest.nearest(vectors, F.col("vec_id") % 20 == 0).collect()):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert np.mean([len({i for _, i in want[q]} & set(got.get(q, []))) / 10 for q in want]) >= 0.9
    assert got[1000] == list(range(1001, 1011))
    assert nearest.nearest(vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("many", [2048, 20])
def test_nearest_of_scattered_vectors_beside_tight_clusters(spark, monkeypatch, many):
    monkeypatch.setattr(nearest, "QUERIES", many)
    draw = np.random.default_rng(6)
    rows = [(i, (np.eye(16)[i % 3] + draw.normal(size=16) * 1e-4).tolist()) for i in range(700)]
    rows += [(i, (draw.normal(size=16) * 3).tolist()) for i in range(700, 1000)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = exact(frame, 10, 5, lambda v, w: -float(np.sqrt(((v - w) ** 2).sum())), False)
    got = {}
    for r in sorted(nearest.nearest(frame, F.col("vec_id") % 5 == 0).collect()):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert all(len(got[q]) == 10 for q in want)
    assert np.mean([len({i for _, i in want[q]} & set(got[q])) / 10 for q in want if q >= 700]) >= 0.9


def test_scored_words_are_bounded_and_common_ones_stay(monkeypatch):
    monkeypatch.setattr(language, "CACHE_WORDS", 600)
    pieces = np.random.default_rng(5).dirichlet(np.ones(language.piece_ids(PIECES)[1]), 3).T
    model = language.LanguageModel(("de", "en", "fr"), pieces, PIECES)
    scores = language.WordScores(model)
    rare = ["".join(chr(97 + int(d)) for d in str(10_000 + n)) for n in range(2000)]
    texts = [f"common words {word}" for word in rare]
    learned = []
    monkeypatch.setattr(scores, "learn", lambda words: (learned.extend(words), language.WordScores.learn(scores, words)))
    found, sure = scores.classify(pa.array(texts))
    assert len(scores) <= 600 + 256 and len(scores.rows) <= 1024
    assert learned.count("▁common") == 1 and len(learned) == 2002
    for place in (0, 999, 1999):
        (lang,), (score,) = language.WordScores(model).classify(pa.array([texts[place]]))
        assert lang == found[place] and score == pytest.approx(sure[place])


def test_language_held_out_accuracy(spark, small):
    got = language.document_languages(spark, small).join(
        spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out")
    assert got.where("lang = lang_pred").count() >= 0.97 * got.count()


def test_language_of_odd_texts(docs, empty):
    taught = docs.select("doc_id", F.lit("the cat and the dog").alias("text"), F.lit("en").alias("lang")).limit(3).unionByName(
        docs.select("doc_id", F.lit("der hund und die katze").alias("text"), F.lit("de").alias("lang")).limit(3))
    model = language.fit_languages(taught, PIECES)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(docs, model).collect()}
    assert {k for k, (lang, _) in got.items() if lang == "und"} == {0, 1, 2, 8}
    assert got[9][0] == "en" and all(0 <= score <= 1 for _, score in got.values())
    none = language.identify(docs, language.fit_languages(empty, PIECES))
    assert none.where("lang_pred = 'und' AND score = 0").count() == docs.count()


def test_word_probability_sums_all_segmentations():
    ids = {"a": 0, "b": 1, "ab": 2, "ba": 3}
    weights = np.array([.1, .2, .3, .15])
    lattice = language.Lattice.of(["aba"], ids, 4)
    total = lattice.forward(weights[lattice.piece][:, None])[3, 0, 0]
    assert np.exp(total) == pytest.approx(.1 * .2 * .1 + .3 * .1 + .1 * .15)


def test_long_words_sum_all_segmentations():
    ids = {"a": 0, "aa": 1}
    weights = np.array([1e-4, 1e-5])
    lattice = language.Lattice.of(["a" * 400, "a"], ids, 2)
    ahead, behind = (f(weights[lattice.piece][:, None])[..., 0] for f in (lattice.forward, lattice.backward))
    sums = [1, 1]  # times 10**(4 * letters), in whole numbers of any size
    for _ in range(399):
        sums.append(sums[-1] + 1000 * sums[-2])
    assert ahead[400, 0] == pytest.approx(math.log(sums[400]) - 1600 * math.log(10))
    assert behind[0, 0] == pytest.approx(ahead[400, 0]) and ahead[1, 1] == pytest.approx(math.log(1e-4))


def test_pipeline(spark, tiny):
    import corpus_pipeline

    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, tiny)
        assert out.columns == docs.columns and 0 < out.count(), name
    assert corpus_pipeline.run(spark, tiny).select("sequence_id").distinct().count() > 10


def test_unlabelled_documents_with_letters_are_kept(spark, docs):
    import corpus_pipeline

    kept = corpus_pipeline.with_language(spark, docs, "")
    assert docs.where("lang IS NOT NULL").count() == 0 and kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(texts_of(docs)) - {0, 1, 2, 8}


def test_rows_without_an_id_stay_and_the_smallest_text_of_an_id(spark):
    import corpus_pipeline

    rows = [(None, "no id"), (None, "no id either"), (1, "second text"), (1, "first text"), (2, "another one")]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["text"] for r in kept.collect()) == ["another one", "first text", "no id", "no id either"]
