"""Encoding texts by a file of byte ranks, with the place of every token, and decoding ids to the exact bytes.

The tokenizers library works on characters, so each byte stands as one
visible character of a fixed table: in the vocabulary, and in the merges,
which are all ways to split a token in two. Decoding reads the table
backwards. A character of several bytes may be split over tokens; it then
lies in each of them, and appears when its last byte is decoded.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table

#: Chunks that a worker remembers, and the bytes of the longest one worth it.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64
#: Bytes of text encoded at once, unless a single text is longer.
AT_ONCE = 1 << 21
#: Words encoded in one string.
JOINED = 128
#: Marks that often follow a word.
MARKS = ".,;:!?"
#: The UTF-8 bytes of white space outside ASCII, as numbers.
WIDE_SPACES = [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                                                        0x202F, 0x205F, 0x3000)]

def byte_characters() -> list[str]:
    """The character of each byte: the visible Latin-1 ones stand for themselves, the rest follow from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


def vocabulary(rank_file: str) -> dict[str, int]:
    """The id of each token, written in byte characters."""
    written = dict(enumerate(byte_characters()))
    with open(rank_file, "rb") as lines:
        return {b64decode(token).decode("latin-1").translate(written): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def token_bytes(rank_file: str) -> dict[int, bytes]:
    """The bytes of each id, read back from its byte characters."""
    read = {ord(c): b for b, c in enumerate(byte_characters())}
    return {i: token.translate(read).encode("latin-1") for token, i in vocabulary(rank_file).items()}


class RankEncoder:
    """Token ids of texts by the ranks of ``rank_file``.

    No token reaches over the start of a run of white space, so texts are cut
    there into chunks, and each distinct chunk is encoded once.
    """

    def __init__(self, rank_file: str):
        from tokenizers import Tokenizer, models, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ranks, tokens = vocabulary(rank_file), token_bytes(rank_file)
        merges = [(t[:i], t[i:]) for t in sorted(ranks, key=ranks.get)
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.lengths = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)], np.int32)
        self.spaced = np.array([tokens.get(i, b"")[:1] == b" " for i in range(len(self.lengths))])
        self.known: dict[bytes, bytes] = {}

    def _encode_new(self, chunks: list[bytes]) -> None:
        """Encode chunks and remember their ids as little-endian 32-bit integers.

        Words that follow one space share a call, as an id that opens with a
        space starts each. A mark after a word is a piece of its own.
        """
        words, marked, others = set(), [], []
        for chunk in chunks:
            word = chunk.decode()[1:]
            if chunk[:1] != b" " or word.split() != [word]:
                others.append(chunk)
            elif word[-1] in MARKS and word[:-1].isalpha():
                marked.append(chunk)
                if chunk[:-1] not in self.known:
                    words.add(chunk[:-1])
            else:
                words.add(chunk)
        words = list(words)
        groups = [words[i:i + JOINED] for i in range(0, len(words), JOINED)]
        found = self.tokenizer.encode_batch_fast([b"".join(g).decode() for g in groups], add_special_tokens=False)
        for group, joined in zip(groups, found, strict=True):
            ids = np.array(joined.ids, "<u4")
            cuts = [*(np.flatnonzero(self.spaced[ids]) * 4).tolist(), len(ids) * 4]
            data = ids.tobytes()
            self.known.update(zip(group, [data[a:b] for a, b in pairwise(cuts)], strict=True))
        others += [m.encode() for m in MARKS if m.encode() not in self.known]
        found = self.tokenizer.encode_batch_fast([c.decode() for c in others], add_special_tokens=False)
        self.known.update((c, np.array(f.ids, "<u4").tobytes()) for c, f in zip(others, found, strict=True))
        self.known.update((c, self.known[c[:-1]] + self.known[c[-1:]]) for c in marked)

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the texts that begin at ``starts`` in the UTF-8 bytes ``data``, where each has its first id, and ``ends``."""
        begins = chunk_starts(data)
        begins[starts[starts < len(data)]] = True
        cuts = np.flatnonzero(begins).astype(np.int32)
        chunks = pa.Array.from_buffers(pa.binary(), len(cuts), [
            None, pa.py_buffer(np.append(cuts, np.int32(len(data)))), pa.py_buffer(data)]).dictionary_encode()
        distinct = chunks.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [c for c in distinct if c not in self.known]
        if new:
            self._encode_new(new)
        coded = [self.known[c] for c in distinct]
        for long_chunk in (c for c in new if len(c) > LONGEST_REMEMBERED):
            del self.known[long_chunk]
        table = np.frombuffer(b"".join(coded), "<u4").astype(np.int32)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        which = chunks.indices.to_numpy()
        counts = sizes[which]
        before = np.append(0, np.cumsum(counts))
        place = np.repeat((np.cumsum(sizes) - sizes)[which] - before[:-1], counts) + np.arange(before[-1])
        ids = table[place]
        firsts = before[np.searchsorted(cuts, starts)]
        begun = np.append(np.int32(0), np.cumsum((data & 0xC0) != 0x80, dtype=np.int32))
        ends = begun[np.cumsum(self.lengths[ids], dtype=np.int64)]
        return ids, firsts, ends - np.repeat(begun[starts], np.diff(np.append(firsts, len(ids)))).astype(np.int32)


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """Whether each byte is ASCII white space after anything but white space of any kind."""
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    begins = np.zeros(len(data), bool)
    begins[1:] = space[1:] & ~space[:-1]
    wide = np.flatnonzero(begins[1:] & (data[:-1] >= 0x80)) + 1
    last = data[wide - 1].astype(np.int32) | data[wide - 2].astype(np.int32) << 8
    longer = last | data[wide - 3].astype(np.int32) << 16
    begins[wide[np.isin(last, WIDE_SPACES) | np.isin(longer, WIDE_SPACES)]] = False
    return begins


@lru_cache(maxsize=2)
def rank_encoder(rank_file: str) -> RankEncoder:
    """This worker's encoder for a file of byte ranks."""
    return RankEncoder(rank_file)


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``ids`` and ``ends`` in place of ``text`` and of any others of these names.

    ``ids`` holds the token ids of each whole text. ``ends`` holds for each
    token how many of the text's characters have begun by its end; a token
    that ends inside a character counts it. A null or empty text has no
    tokens. Rows are passed on in small batches, as ids take more room than text.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in (text, "ids", "ends")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(rank_file)
        for batch in batches:
            texts = batch.column(text).fill_null("").cast(pa.large_binary())
            _, places, data = texts.buffers()
            places = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(data or b"", np.uint8)
            groups = [0, *(np.flatnonzero(np.diff(places[:-1] // AT_ONCE)) + 1).tolist(), len(texts)]
            for a, b in pairwise(groups):
                ids, firsts, ends = encoder.encode(data[places[a]:places[b]], places[a:b] - places[a])
                bounds = pa.array(np.append(firsts, len(ids)), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, found) for found in (ids, ends)]
                yield pa.record_batch([*[batch.column(c).slice(a, b - a) for c in kept], *lists], [*kept, "ids", "ends"])

    schema = docs.select(*kept, *[F.lit(None).cast("array<int>").alias(c) for c in ("ids", "ends")]).schema
    return docs.select(*kept, text).mapInArrow(encode, schema)


def decoded(ids: Column, rank_file: str) -> Column:
    """The bytes that each list of ids stands for; null for null.

    Lists may be cut anywhere: joined in order, their bytes are the whole
    text again, also where a character is split. An unknown id is an error.
    """
    ship_package()

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        read = token_bytes(rank_file).__getitem__
        return pa.array([None if ids.values is None else b"".join(map(read, ids.values.to_pylist())) for ids in lists],
                        pa.binary())

    return decode(ids)


def document_round_trips(spark: SparkSession, base: str, rank_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids, and of the bytes that they decode to."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = encode_texts(read_table(spark, base, "documents").select("doc_id", "text"), rank_file)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), rank_file), 256).alias("decoded_sha256"))
