"""Token counts by byte-pair merging, without producing token ids.

A text is cut where no piece of the vocabulary can span the cut: before
every run of word marks (the escaped spaces). Each segment starts as single
characters in a linked list; a heap holds the adjacent pairs that form a
piece, and the pair of lowest rank (leftmost on ties) merges first. The
count is the number of initial symbols minus the number of merges, with a
character unknown to the vocabulary counted as its UTF-8 bytes.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table

MARK = "▁"
_SEGMENT = re.compile(f"{MARK}+[^{MARK}]*")
#: Segments remembered per worker, and the longest one worth remembering.
CACHE_SEGMENTS = 1_000_000
CACHE_LENGTH = 48


class MergeCounter(dict):
    """Maps a segment to its number of tokens; computes and remembers unseen ones."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=1)

    def __missing__(self, segment: str) -> int:
        count = self.merge(segment)
        if len(segment) <= CACHE_LENGTH:
            if len(self) >= CACHE_SEGMENTS:
                self.clear()
            self[segment] = count
        return count

    def merge(self, segment: str) -> int:
        """Tokens of one segment after all merges."""
        ranks, longest, n = self.ranks, self.longest, len(segment)
        ends = list(range(1, n + 1))  # end of the symbol that starts at i; 0 once merged away
        before = list(range(-1, n - 1))
        heap = [(rank, i, i + 2) for i in range(n - 1)
                if (rank := ranks.get(segment[i:i + 2])) is not None]
        heapify(heap)
        merges = 0
        while heap:
            _, left, end = heappop(heap)
            right = ends[left]
            if not right or right >= n or ends[right] != end:
                continue  # one of the two symbols has changed since
            ends[left], ends[right] = end, 0
            merges += 1
            if end < n:
                before[end] = left
                after = ends[end]
                if after - left <= longest and (rank := ranks.get(segment[left:after])) is not None:
                    heappush(heap, (rank, left, after))
            first = before[left]
            if first >= 0 and end - first <= longest \
                    and (rank := ranks.get(segment[first:end])) is not None:
                heappush(heap, (rank, first, end))
        extra = 0
        if not segment.isascii() or not segment.isprintable():
            extra = sum(len(segment[i].encode()) - 1 for i in range(n)
                        if ends[i] == i + 1 and segment[i] not in ranks)
        return n - merges + extra

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, _SEGMENT.findall(MARK + text.replace(" ", MARK))))


@lru_cache(maxsize=4)
def merge_counter(model_file: str) -> MergeCounter:
    """The counter of a sentencepiece BPE model that escapes spaces and adds one in front."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    if any(MARK in piece.lstrip(MARK) for piece in ranks):
        raise ValueError("the vocabulary has pieces that span words")
    return MergeCounter(ranks)


def count_tokens(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_bytes, n_tokens) for every row of ``docs``.

    A null or empty text has 0 bytes and 0 tokens. Repeated rows are counted
    each. Other columns, whatever their names, are not read.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        count = merge_counter(model_file).count
        return pa.array([count(x.as_py()) for x in texts], pa.int64())

    return docs.select(
        F.col(key),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        tokens(F.col(text)).alias("n_tokens"),
    )


def document_token_counts(spark: SparkSession, base: str, model_file: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit`` tokens."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(read_table(spark, base, "documents"), model_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
