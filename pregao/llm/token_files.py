"""Token files: one zstandard frame per document, with a seek table at the end.

A file is a row of independent frames, each the little-endian ids of one
document. Two skippable frames follow, which plain zstandard readers pass over:
the documents' ids (signed 64-bit, least value for null) after a byte that
tells the width of a token id, and a seek table in the public seekable layout:
compressed size, plain size and checksum (low 32 bits of XXH64) per frame, then
the number of frames, a byte of flags, and a magic number.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pregao.llm.encoding import text_encoder
from pregao.llm.tables import stored

SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
NO_ID = -(1 << 63)


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class TokenFile:
    """Reads the documents asked for, and decompresses no others."""

    def __init__(self, path: str):
        import zstandard

        store, name = _opened(path)
        self._file = store.open_input_file(name)
        size = self._file.size()
        count, flags, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != SEEKABLE or not flags & 128:
            raise ValueError(f"{path} has no seek table with checksums")
        at = size - 9 - 12 * count
        self.table = np.frombuffer(self._file.read_at(12 * count, at), "<u4").reshape(-1, 3)
        at -= 8 + 8 * count + 1
        head = self._file.read_at(8 * count + 1, at)
        self.dtype = f"<u{head[0]}"
        self.doc_ids = np.frombuffer(head, "<i8", offset=1)
        self.starts = np.concatenate([[0], np.cumsum(self.table[:, 0], dtype=np.int64)])
        self._plain = zstandard.ZstdDecompressor()

    def read(self, frame: int) -> np.ndarray:
        import xxhash

        packed, plain, checksum = self.table[frame].tolist()
        data = self._plain.decompress(self._file.read_at(packed, int(self.starts[frame])), max_output_size=plain)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {frame} is damaged")
        return np.frombuffer(data, self.dtype)

    def close(self) -> None:
        self._file.close()


def _write(path: str, documents: Iterator[tuple[int, np.ndarray]], width: int) -> tuple[int, int]:
    import xxhash
    import zstandard

    store, name = _opened(path)
    press = zstandard.ZstdCompressor(level=1, write_checksum=False)
    table, doc_ids, tokens = bytearray(), bytearray([width]), 0
    with store.open_output_stream(name) as out:
        for doc_id, ids in documents:
            plain = ids.tobytes()
            packed = press.compress(plain)
            out.write(packed)
            table += struct.pack("<III", len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF)
            doc_ids += struct.pack("<q", doc_id)
            tokens += len(ids)
        count = len(table) // 12
        out.write(struct.pack("<II", SKIPPABLE, len(doc_ids)) + doc_ids)
        out.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table + struct.pack("<IBI", count, 128, SEEKABLE))
    return count, tokens


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 1) -> DataFrame:
    """Encode every text, add ``end_id``, and write the ids in rising order of
    ``doc_id`` (nulls first), one file per partition.

    Returns one row per file: ``shard, path, documents, tokens``. A task that
    runs again writes a file of another name, and only files in the returned
    table count. A null text is the end id alone. Repeated ``doc_id``s stand
    beside each other. An empty table gives no file.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    _, local = _opened(folder)
    fs.FileSystem.from_uri(folder)[0].create_dir(local, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        end = np.array([end_id], encoder.dtype)

        def documents():
            for batch in batches:
                for i in range(0, len(batch), 256):
                    part = batch.slice(i, 256)
                    for doc_id, ids in zip(part[0].to_pylist(), encoder.encode(part[1].to_pylist())):
                        yield NO_ID if doc_id is None else doc_id, np.concatenate([ids, end])

        shard = TaskContext.get().partitionId()
        path = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.tokens"
        count, tokens = _write(path, documents(), end.itemsize)
        if count:
            yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [path], "documents": [count], "tokens": [tokens]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, "shard long, path string, documents long, tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of its ids as unsigned 32-bit)."""
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                sizes = file.table[:, 1].astype(np.int64) // np.dtype(file.dtype).itemsize
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(file.doc_ids, mask=file.doc_ids == NO_ID),
                        "start": row["first"] + np.cumsum(sizes) - sizes,
                        "n_tokens": sizes,
                        "ids_crc32": np.array([crc32(file.read(i).astype("<u4")) for i in range(len(sizes))], np.int64),
                    }
                )
                file.close()

    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("first"))
    spread = placed.repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
