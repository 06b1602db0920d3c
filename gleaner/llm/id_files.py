"""Token id files: every document's ids, entropy-coded in blocks that decode on their own.

The files are a Parquet dataset, so any store that Spark writes to can hold
them and a lost task is simply written again. Each row is a record of whole
documents in key order: their keys and lengths, and the coded blocks with a
checksum of the ids in each.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.ordering import running_sum
from ..session import scratch_path, ship_package
from ..sources.tables import read_table
from .range_coder import decode_blocks, encode_blocks
from .token_ids import chunk_ids

#: Ids in a block, and the ids after which a record closes at the end of a document.
BLOCK, RECORD = 1024, 2_000_000


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                    end_id: int = 0, file_bytes: int = 16 << 20) -> None:
    """Encode every text, append ``end_id``, and write the ids to ``path`` in ascending ``key`` order.

    A null or empty text is ``end_id`` alone, null keys come first, and
    repeated rows are written each. Columns other than ``key`` and ``text``
    are not read. A file holds about ``file_bytes`` of text.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    end = np.array([end_id], "<u4").tobytes()

    def record(number: int, keys: list, ids: list[bytes], kind: pa.DataType, vocabulary: int) -> pa.RecordBatch:
        every = np.frombuffer(b"".join(ids), "<u4")
        blocks = [{"tokens": min(BLOCK, len(every) - at), "crc32": crc32(every[at:at + BLOCK].tobytes()), "data": data}
                  for at, data in zip(range(0, len(every), BLOCK), encode_blocks(every, BLOCK, vocabulary), strict=True)]
        block = pa.struct([("tokens", pa.int64()), ("crc32", pa.int64()), ("data", pa.binary())])
        lengths = [len(x) // 4 for x in ids]
        return pa.RecordBatch.from_arrays([
            pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([number], pa.int64()),
            pa.array([vocabulary], pa.int64()), pa.array([len(every)], pa.int64()), pa.array([keys], pa.list_(kind)),
            pa.array([lengths], pa.list_(pa.int64())), pa.array([blocks], pa.list_(block)),
        ], ["part", "record", "vocabulary", "tokens", "keys", "lengths", "blocks"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_ids(tokenizer_file)
        vocabulary = encoder.tokenizer.get_vocab_size()
        number, size, keys, ids, kind = 0, 0, [], [], pa.null()
        for batch in batches:
            kind = batch.schema.field("key").type
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for name, found in zip(part["key"].to_pylist(), encoder.encode(part["text"].to_pylist()), strict=True):
                    keys.append(name)
                    ids.append(found + end)
                    size += len(found) // 4 + 1
                    if size >= RECORD:
                        yield record(number, keys, ids, kind, vocabulary)
                        number, size, keys, ids = number + 1, 0, [], []
        if keys:
            yield record(number, keys, ids, kind, vocabulary)

    kind = rows.schema["key"].dataType.simpleString()
    rows.repartitionByRange(int(total // file_bytes) + 1, "key").sortWithinPartitions("key", "text").mapInArrow(
        encode, f"part long, record long, vocabulary long, tokens long, keys array<{kind}>, lengths array<long>, "
                "blocks array<struct<tokens: long, crc32: long, data: binary>>").write.parquet(path)


def read_token_ids(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(``key``, start, ids) of every document; ``start`` counts the ids of all documents before it.

    Records get their places before they are decoded, from a written table of
    their lengths, so that no decoded ids move. Fails if a block's ids do not
    match its checksum.
    """
    ship_package(spark)
    files = spark.read.parquet(path)
    places = scratch_path(spark, "record-places")
    running_sum(files.select("part", "record", "tokens"), [], ["part", "record"], F.col("tokens"), "upto") \
        .select("part", "record", (F.col("upto") - F.col("tokens")).alias("first")).write.parquet(places)
    placed = files.join(spark.read.parquet(places), ["part", "record"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                keys = one["keys"].flatten()
                part, number, first, size, lengths, blocks = (
                    one[c][0].as_py() for c in ("part", "record", "first", "vocabulary", "lengths", "blocks"))
                found = decode_blocks([b["data"] for b in blocks], [b["tokens"] for b in blocks], size)
                if any(crc32(ids.tobytes()) != b["crc32"] for ids, b in zip(found, blocks, strict=True)):
                    raise ValueError(f"damaged block in record {number} of part {part}")
                data = b"".join(ids.tobytes() for ids in found)
                ends = np.cumsum([0, *lengths])
                yield pa.RecordBatch.from_arrays([
                    keys, pa.array(ends[:-1] + first),
                    pa.array([data[4 * a:4 * b] for a, b in zip(ends, ends[1:], strict=False)], pa.binary()),
                ], [key, "start", "ids"])

    schema = StructType().add(key, files.schema["keys"].dataType.elementType).add("start", "long").add("ids", "binary")
    return placed.select("part", "record", "first", "vocabulary", "keys", "lengths", "blocks").mapInArrow(decode, schema)


def document_id_files(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's ids to new files, read them back, and return each one's place and checksum."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_path(spark, "token-ids")
    write_token_ids(read_table(spark, base, "documents"), path, tokenizer_file)
    return read_token_ids(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
