"""Packing documents into fixed windows of tokens, each filled with lexically related text.

Documents are dealt by content into shards of bounded size, so that related
ones meet in a shard however large the table is. Each shard builds a BM25
inverted index over its token ids, weighted by the document frequencies of the
whole table. The document that opens a window is its
seed: the index ranks the unused documents by all tokens that they share
with it, and they fill the window in that order. A document that does not
fit is cut, and its rest opens the next window, so only the last window of
a shard can have room left.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path, ship_package
from ..sources.tables import read_table
from .content_groups import ContentGroups, TokenWeights, sketch
from .token_ids import chunk_ids

#: Documents from which the shards' contents are learned: for every shard, and besides.
SAMPLE = 16, 2000
#: A token has a row of its own if it stands in more than one of so many documents of a shard.
COMMON = 16
#: The most documents of a shard whose scores are all held at once (75 MB).
TABLE = 3072
PIECES = "doc_id {key}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Bm25Index:
    """An inverted index over documents given as arrays of token ids.

    Tokens that stand in many documents have a row with their weight in each
    one. In an index of few documents, one matrix product adds these up for
    all seeds. The weights are multiples of a tiny unit, so that their sums are
    exact and equal documents get equal scores, in whatever order they are added.
    """

    def __init__(self, docs: list[np.ndarray], weights: TokenWeights):
        lengths = np.array([len(d) for d in docs])
        parts = [np.unique(d, return_counts=True) for d in docs]
        self.ends = np.cumsum([0, *(len(terms) for terms, _ in parts)])
        self.terms = np.concatenate([p[0] for p in parts]).astype(np.int64)
        count = np.concatenate([p[1] for p in parts])
        owner = np.repeat(np.arange(len(docs)), np.diff(self.ends))
        weight = weights.weigh(self.terms, count, lengths[owner])
        unit = 2.0 ** (np.ceil(np.log2(max(1.0, np.bincount(owner, weight).max()))) - 52)
        order = np.argsort(self.terms, kind="stable")
        self.postings, self.scores = owner[order], np.rint(weight[order] / unit) * unit
        frequency = np.bincount(self.terms)
        self.first = np.concatenate([[0], np.cumsum(frequency)])
        common = frequency * COMMON > len(docs)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((common.sum(), len(docs)))
        at = self.row[self.terms[order]]
        self.rows[at[at >= 0], self.postings[at >= 0]] = self.scores[at >= 0]
        self.table = None
        if len(docs) <= TABLE:
            holds = np.zeros_like(self.rows)
            holds[at[at >= 0], self.postings[at >= 0]] = 1
            self.table = holds.T @ self.rows
            self.rows = None

    def neighbours(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """Unused documents that share a token with ``seed``, best score over all its tokens first."""
        terms = self.terms[self.ends[seed]:self.ends[seed + 1]]
        row = self.row[terms]
        score = self.rows[row[row >= 0]].sum(axis=0) if self.table is None else self.table[seed]
        rare = terms[row < 0]
        if len(rare):
            spans = [slice(a, b) for a, b in zip(self.first[rare].tolist(), self.first[rare + 1].tolist(), strict=True)]
            score = score + np.bincount(np.concatenate([self.postings[s] for s in spans]),
                                        np.concatenate([self.scores[s] for s in spans]), len(unused))
        hits = np.flatnonzero(unused & (score > 0))
        return best_first(hits, score[hits])


def best_first(docs: np.ndarray, score: np.ndarray) -> Iterator[int]:
    """``docs`` by descending score, equal ones in their order, sorted no further than they are asked for."""
    size = 16
    while len(docs):
        top = score >= (np.partition(score, -size)[-size] if size < len(docs) else score.min())
        yield from docs[top][np.argsort(-score[top], kind="stable")].tolist()
        docs, score, size = docs[~top], score[~top], 8 * size


def fill_windows(docs: list[np.ndarray], window: int, weights: TokenWeights) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece; each token lies in exactly one."""
    index = Bm25Index(docs, weights)
    unused = np.ones(len(docs), bool)
    upcoming = iter(range(len(docs)))
    ranked: Iterator[int] = iter(())
    sequence = offset = 0
    for _ in docs:
        doc = next((d for d in ranked if unused[d]), None)
        if doc is None:
            doc = next(d for d in upcoming if unused[d])
            ranked = iter(())
        unused[doc] = False
        start, opened = 0, offset == 0
        while start < len(docs[doc]):
            length = min(window - offset, len(docs[doc]) - start)
            yield doc, start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == window:
                sequence, offset = sequence + 1, 0
                opened = start < len(docs[doc])
        if opened or offset == 0:
            ranked = index.neighbours(doc, unused)


def arrays_of(ids: pa.Array, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in ids.to_pylist()]


def document_frequency(encoded: DataFrame, vocabulary: int, kind: str) -> np.ndarray:
    """In how many documents of the whole table each token stands."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in arrays_of(batch["ids"], kind):
                frequency[np.unique(ids)] += 1
        token = np.flatnonzero(frequency)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(frequency[token])], ["token", "n"])

    found = encoded.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(vocabulary, np.int64)
    frequency[found["token"].to_numpy()] = found["n"].to_numpy()
    return frequency


def learn_groups(encoded: DataFrame, weights: TokenWeights, kind: str, documents: int, total: int,
                 shard_bytes: int) -> ContentGroups:
    """Groups of about ``shard_bytes`` of text, learned from documents chosen by a hash."""
    if total <= shard_bytes:
        return ContentGroups.learn(sketch([], weights), np.zeros(0), 1)
    share = min(1.0, (SAMPLE[0] * total / shard_bytes + SAMPLE[1]) / documents)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = sketch(arrays_of(batch["ids"], kind), weights)
            yield pa.RecordBatch.from_arrays([batch["size"], pa.array([p.tobytes() for p in points], pa.binary())],
                                             ["size", "point"])

    chosen = F.pmod(F.xxhash64("doc_id", "ids"), F.lit(1 << 30)) < share * (1 << 30)
    found = encoded.where(chosen).select("size", "ids").mapInArrow(draw, "size long, point binary") \
        .orderBy("size", "point").toArrow()
    points = np.frombuffer(b"".join(found["point"].to_pylist()), np.float32).reshape(found.num_rows, -1)
    return ContentGroups.learn(points, found["size"].to_numpy() / share, shard_bytes)


def pack(docs: DataFrame, tokenizer_file: str, window: int = 1024, key: str = "doc_id", text: str = "text",
         end_id: int = 0, shard_bytes: int = 8 << 20) -> DataFrame:
    """One row per piece of a document: where it starts, its ids, and its place in a sequence.

    Every document ends with ``end_id``; a null or empty text is that id
    alone. Repeated rows are packed each. An empty table gives no rows.
    Columns other than ``key`` and ``text`` are not read. ``ids`` holds
    little-endian unsigned 32-bit integers. Shards hold about
    ``shard_bytes`` of text (a longer document is a shard of its own size),
    so the memory of a task does not grow with the table. The driver holds
    about 8 KB for each shard. Token ids are kept in the shared checkpoint
    folder, so that each text is encoded once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    key_type = rows.schema["doc_id"].dataType.simpleString()
    vocabulary = max(len(chunk_ids(tokenizer_file).opens), end_id + 1)
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 1024) for whole in batches for at in range(0, len(whole), 1024)):
            found = chunk_ids(tokenizer_file).encode(batch["text"])
            ids = [np.append(np.frombuffer(x, "<u4"), end_id).astype(kind) for x in found]
            size = pc.add(pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64()), 1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], size, pa.array(map(len, ids), pa.int64()),
                                              pa.array([x.tobytes() for x in ids], pa.binary())],
                                             ["doc_id", "size", "length", "ids"])

    path = scratch_path(spark, "token-ids")
    rows.mapInArrow(encode, f"doc_id {key_type}, size long, length long, ids binary") \
        .write.option("compression", "zstd").parquet(path)
    encoded = spark.read.parquet(path)
    documents, tokens, total = encoded.agg(F.count(F.lit(1)), F.sum("length"), F.sum("size")).first()
    weights = TokenWeights.of(document_frequency(encoded, vocabulary, kind), documents, tokens or 0)
    groups = learn_groups(encoded, weights, kind, documents, total or 0, shard_bytes)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = groups.of(sketch(arrays_of(batch["ids"], kind), weights), batch["deal"].to_numpy())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(found, pa.int32())],
                                             ["doc_id", "ids", "shard"])

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids = [], []
        for batch in batches:
            keys.append(batch["doc_id"])
            ids += arrays_of(batch["ids"], kind)
        if not ids:
            return
        base = TaskContext.get().partitionId() << 32
        pieces = []
        whole = pa.concat_arrays(keys)
        for piece in fill_windows(ids, window, weights):
            pieces.append(piece)
            if len(pieces) == 4096:
                yield rows_of(pieces, whole, ids, base)
                pieces = []
        if pieces:
            yield rows_of(pieces, whole, ids, base)

    def rows_of(pieces: list, keys: pa.Array, ids: list[np.ndarray], base: int) -> pa.RecordBatch:
        doc, start, length, sequence, offset = np.array(pieces, np.int64).reshape(-1, 5).T
        return pa.RecordBatch.from_arrays([
            keys.take(pa.array(doc)), pa.array(start), pa.array(length),
            pa.array([len(ids[d]) for d in doc], pa.int64()), pa.array(sequence + base), pa.array(offset),
            pa.array([ids[d][s:s + n].astype("<u4").tobytes() for d, s, n in zip(doc, start, length, strict=True)], pa.binary()),
        ], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    dealt = encoded.select("doc_id", "ids", F.xxhash64("doc_id").alias("deal")) \
        .mapInArrow(deal, f"doc_id {key_type}, ids binary, shard int")
    return dealt.repartitionById(groups.count, F.col("shard")).select("doc_id", "ids") \
        .sortWithinPartitions("doc_id", "ids").mapInArrow(shard, PIECES.format(key=key_type))


def packed_documents(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document in sequences of at most 1024 tokens, with a checksum of each piece's ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack(read_table(spark, base, "documents"), tokenizer_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
