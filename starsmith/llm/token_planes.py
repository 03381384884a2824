"""Token ids stored as compressed byte planes.

The ids of a text vary little in their high bytes and much in their low ones.
So blocks of a fixed number of ids are transposed: first the lowest byte of all
ids, then the next byte of all, and so on. Each plane is compressed on its own
with zstandard, and planes of zeros take no room at all.

A stored chunk holds whole documents, in ascending order of doc_id, as one
stream of planes with an index: the documents' ids and lengths, and the place of
every plane. Chunks are rows of Parquet files, so Spark commits them as it does
any table, a lost task writes its chunks anew, and any store that Spark reaches
will do. A reader needs one chunk at a time, and for a few documents only the
planes of their blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.llm.stored import new_folder, stored_in_order, with_running_totals
from starsmith.llm.tokens import default_tokenizer, encoder
from starsmith.sources.tables import read_source

BLOCK_IDS = 16_384
#: A chunk is closed once it has so many ids; its last document may reach beyond.
CHUNK_IDS = 16 * BLOCK_IDS
END_ID = 0
LEVEL = 3

_SCHEMA = ("first_doc_id long, chunk int, block_ids int, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
           "plane_offsets array<long>, planes binary")
_LONGS = pa.list_(pa.int64())
_CHUNK = pa.schema([("first_doc_id", pa.int64()), ("chunk", pa.int32()), ("block_ids", pa.int32()), ("n_ids", pa.int64()),
                    ("doc_ids", _LONGS), ("doc_lengths", _LONGS), ("plane_offsets", _LONGS), ("planes", pa.binary())])
_DOCUMENT = pa.schema([("first_doc_id", pa.int64()), ("chunk", pa.int32()), ("doc_id", pa.int64()),
                       ("start_in_chunk", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def encoded_planes(ids: np.ndarray, block_ids: int = BLOCK_IDS, level: int = LEVEL) -> tuple[bytes, list[int]]:
    """The planes of unsigned 32-bit ``ids`` block by block, and where each
    begins, with the end of the last one. A plane of zeros is empty."""
    from zstandard import ZstdCompressor

    compress = ZstdCompressor(level=level).compress
    out, offsets, at = [], [0], 0
    for start in range(0, len(ids), block_ids):
        block = np.ascontiguousarray(ids[start:start + block_ids], dtype="<u4")
        for plane in np.ascontiguousarray(block.view(np.uint8).reshape(-1, 4).T):
            data = compress(plane.tobytes()) if plane.any() else b""
            out.append(data)
            at += len(data)
            offsets.append(at)
    return b"".join(out), offsets


def decoded_planes(planes: bytes, offsets: list[int], n_ids: int, block_ids: int = BLOCK_IDS) -> np.ndarray:
    """The ids back from their planes."""
    from zstandard import ZstdDecompressor

    decompress = ZstdDecompressor().decompress
    ids = np.zeros((n_ids, 4), dtype=np.uint8)
    for nth, (start, stop) in enumerate(zip(offsets[:-1], offsets[1:])):
        if start < stop:
            first = nth // 4 * block_ids
            size = min(block_ids, n_ids - first)
            ids[first:first + size, nth % 4] = np.frombuffer(
                decompress(planes[start:stop], max_output_size=size), dtype=np.uint8)
    return ids.reshape(-1).view("<u4")


def write_token_planes(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                       block_ids: int = BLOCK_IDS, chunk_ids: int = CHUNK_IDS) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending
    order of doc_id, ``end_id`` after each. A null text is an empty document."""
    end = end_id.to_bytes(4, "little")

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        doc_ids: list[int | None] = []
        parts: list[bytes] = []
        size = nth = 0

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), dtype="<u4")
            planes, offsets = encoded_planes(ids, block_ids)
            row = (doc_ids[0], nth, block_ids, len(ids), doc_ids, [len(p) // 4 for p in parts], offsets, planes)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _CHUNK)], schema=_CHUNK)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                doc_ids.append(doc_id)
                parts.append(encode(text) + end)
                size += len(parts[-1]) // 4
                if size >= chunk_ids:
                    yield chunk()
                    doc_ids, parts, size, nth = [], [], 0, nth + 1
        if doc_ids:
            yield chunk()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # The planes are compressed already.
    ordered.mapInArrow(chunks, _SCHEMA).write.option("compression", "none").parquet(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document, decoded from its chunk: where its ids start in the chunk,
    n_tokens, and ids_crc32, the checksum of its ids as little-endian unsigned
    32-bit numbers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c in batch.to_pylist():
                ids = decoded_planes(c["planes"], c["plane_offsets"], c["n_ids"], c["block_ids"])
                sizes = np.array(c["doc_lengths"], dtype=np.int64)
                starts = np.cumsum(sizes) - sizes
                sums = [zlib.crc32(ids[start:start + size].tobytes()) for start, size in zip(starts, sizes)]
                n = len(sums)
                columns = ([c["first_doc_id"]] * n, [c["chunk"]] * n, c["doc_ids"], starts, sizes, sums)
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(columns, _DOCUMENT)], schema=_DOCUMENT)

    # Few chunks fit in memory at once, whatever the batch size; each is decoded alone.
    return spark.read.parquet(path).mapInArrow(
        documents, "first_doc_id long, chunk int, doc_id long, start_in_chunk long, n_tokens long, ids_crc32 long")


def chunk_starts(spark: SparkSession, path: str) -> DataFrame:
    """The chunk index: for every chunk, the ids in all chunks before it. Reads no planes."""
    index = spark.read.parquet(path).select("first_doc_id", "chunk", "n_ids")
    ordered = stored_in_order(index, [F.col("first_doc_id"), F.col("chunk")], "chunk-index")
    return with_running_totals(ordered, {"chunk_start": "n_ids"}).select("first_doc_id", "chunk", "chunk_start")


def stored_tokens(spark, source_dir: str) -> DataFrame:
    """Write all documents as token planes and report each as read back: where
    its ids start among all, how many they are, and their checksum."""
    path = new_folder(spark, "token-planes")
    write_token_planes(read_source(spark, source_dir, "documents"), path, default_tokenizer())
    documents, starts = read_token_index(spark, path).alias("d"), chunk_starts(spark, path).alias("c")
    same_chunk = F.col("d.first_doc_id").eqNullSafe(F.col("c.first_doc_id")) & (F.col("d.chunk") == F.col("c.chunk"))
    return documents.join(starts, same_chunk).select(
        "doc_id", (F.col("chunk_start") + F.col("start_in_chunk")).alias("start"), "n_tokens", "ids_crc32")
