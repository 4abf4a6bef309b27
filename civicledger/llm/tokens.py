"""Token ids of documents: encoding, decoding, and a compressed file format.

Ids travel as binary columns of little-endian unsigned 32-bit integers.

The file format keeps a corpus in ascending id order. A chunk holds a run of
whole documents. Its ids are cut into blocks of a fixed size, each block is
transposed into four byte planes (or 32 bit planes), and every plane is
compressed with zstandard on its own: the high planes of token ids are nearly
constant and shrink to almost nothing. The chunk index (shard, chunk, number of
ids, and the documents with their lengths) is stored beside the planes, so a
reader finds a document without decompressing others. Chunks are rows of
Parquet files, which gives atomic commits on any store Spark can write to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicledger.llm import bpe
from civicledger.llm.words import binary_column, text_blocks
from civicledger.session import run_folder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
CHUNK_SCHEMA = "shard int, chunk long, n_ids long, doc_ids array<long>, doc_lengths array<long>, planes array<binary>"


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    encoder = bpe.load(tokenizer)
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            ids, counts = encoder.encode_block(block)
            yield batch.column(0).slice(block.first, len(counts)), ids.astype("<u4"), counts


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every whole text, without added special tokens.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library,
    readable on every executor. A NULL text encodes like an empty one, to no ids.
    Repeated rows are encoded each; other columns of ``docs`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, counts in _encoded(batches, tokenizer):
            yield pa.RecordBatch.from_arrays([doc_ids, binary_column(ids, counts)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, ids, text)`` with the text that each row's ids stand for, special tokens included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.load(tokenizer)
        for batch in batches:
            texts = [encoder.decode(np.frombuffer(x or b"", "<u4")) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def to_planes(ids: np.ndarray, bits: bool = False, level: int = 3) -> list[bytes]:
    """Compressed planes of one block: plane k holds byte (or bit) k of every id."""
    import zstandard

    table = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    planes = np.packbits(np.unpackbits(table[:, None, :], axis=1, bitorder="little").reshape(32, -1), axis=1) if bits else table
    squeeze = zstandard.ZstdCompressor(level=level)
    return [squeeze.compress(np.ascontiguousarray(p).tobytes()) for p in planes]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of one block, from either kind of planes."""
    import zstandard

    spread = zstandard.ZstdDecompressor()
    raw = [np.frombuffer(spread.decompress(p), np.uint8) for p in planes]
    if len(raw) == 32:
        bits = np.stack([np.unpackbits(p, count=n) for p in raw]).reshape(4, 8, n)
        raw = list(np.packbits(bits, axis=1, bitorder="little")[:, 0, :])
    return np.ascontiguousarray(np.stack(raw, axis=1)).view("<u4").ravel()


def _chunk(shard: int, number: int, docs: list, lengths: list[int], ids: list[np.ndarray], bits: bool) -> pa.RecordBatch:
    laid = np.concatenate(ids)
    planes = [p for i in range(0, len(laid), BLOCK_IDS) for p in to_planes(laid[i : i + BLOCK_IDS], bits)]
    row = {"shard": shard, "chunk": number, "n_ids": len(laid), "doc_ids": docs, "doc_lengths": lengths, "planes": planes}
    kinds = [("shard", pa.int32()), ("chunk", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))]
    return pa.RecordBatch.from_pylist([row], pa.schema(kinds))


def write_files(docs: DataFrame, tokenizer: str, path: str, end_id: int | None = None, bits: bool = False) -> None:
    """Encode all texts and write their ids under ``path`` in ascending ``doc_id`` order.

    ``end_id``, if given, closes every document. NULL ids come first; documents
    that share an id stay separate, in no fixed order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = TaskContext.get().partitionId(), 0
        names: list = []
        lengths: list[int] = []
        held: list[np.ndarray] = []
        size = 0
        for doc_ids, ids, counts in _encoded(batches, tokenizer):
            if end_id is not None:
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
            stops, start = np.cumsum(counts), 0
            while start < len(counts):
                before = int(stops[start - 1]) if start else 0
                stop = min(int(np.searchsorted(stops, before + CHUNK_IDS - size)) + 1, len(counts))
                names += doc_ids.slice(start, stop - start).to_pylist()
                lengths += counts[start:stop].tolist()
                held.append(ids[before : int(stops[stop - 1])])
                size += len(held[-1])
                start = stop
                if size >= CHUNK_IDS:
                    yield _chunk(shard, number, names, lengths, held, bits)
                    names, lengths, held, size, number = [], [], [], 0, number + 1
        if names:
            yield _chunk(shard, number, names, lengths, held, bits)

    keyed = docs.select(F.col("doc_id").cast("long"), "text")
    keyed.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, CHUNK_SCHEMA).write.parquet(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document written under ``path``.

    ``start`` counts the ids of all documents before it. It comes from the chunk
    index alone: totals by shard first, then chunks within their shard.
    """
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select("shard", before("n", Window.orderBy("shard")).alias("shard_start"))
    index = chunks.select("shard", "chunk", "n_ids").join(shards, "shard").select(
        "shard", "chunk", (F.col("shard_start") + before("n_ids", Window.partitionBy("shard").orderBy("chunk"))).alias("start")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n, planes = row["n_ids"], row["planes"]
                blocks = -(-n // BLOCK_IDS)
                per = len(planes) // blocks if blocks else 0
                parts = [from_planes(planes[b * per : (b + 1) * per], min(BLOCK_IDS, n - b * BLOCK_IDS)) for b in range(blocks)]
                ids = np.concatenate([np.zeros(0, "<u4"), *parts]).astype("<u4")
                counts = np.array(row["doc_lengths"], np.int64)
                starts = row["start"] + np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts), binary_column(ids, counts)], ["doc_id", "start", "ids"])

    return chunks.join(index, ["shard", "chunk"]).select("n_ids", "doc_lengths", "doc_ids", "planes", "start").mapInArrow(run, "doc_id long, start long, ids binary")


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Fingerprints of the ids of every text and of the text decoded from them, to compare runs."""
    decoded = decode(encode(docs, tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_file_digests(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write all texts as token files, read them back, and fingerprint each document's ids."""
    path = run_folder(docs.sparkSession, "llm", "token_files")
    write_files(docs, tokenizer, path, end_id)
    return read_files(docs.sparkSession, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
