"""Token ids in plane-shuffled, compressed files.

Ids of one block have much in common in their high bits and little in their low bits.  Stored side by side, these
spoil each other's compression.  So each block of ids is transposed into planes, one for each byte (or
bit) position, and every plane is compressed by itself with zstandard; planes of zeros shrink to nothing.

File layout: the compressed planes of all blocks one after another, then the documents (an Arrow stream of
``doc_id`` and ``n_tokens``), then a JSON index (planes' unit, and for each block its place, number of ids and plane
sizes), then the index's length in 8 bytes.  A reader can fetch any block by itself.

Documents are dealt out by ranges of ``doc_id``, so the files, in the order of their numbers, hold all documents in
ascending order (null first; equal ids by their text).  A task holds one block of ids at a time.  It writes to a name of its own and then
renames, so a repeated task does no harm.  A null or empty text has only its end id.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from kiln.llm.batches import record_batch, slices
from kiln.llm.storage import saved
from kiln.llm.tokens import shared_encoder, tokenizer_path
from kiln.session import work_path
from kiln.sources.tables import read_table

BLOCK_IDS = 1 << 18
END_ID = 2
ZSTD_LEVEL = 3


def to_planes(ids: np.ndarray, unit: str = "byte") -> list[bytes]:
    """The planes of 32-bit ids, lowest first."""
    data = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if unit == "byte":
        return [column.tobytes() for column in data.T]
    return [row.tobytes() for row in np.packbits(np.unpackbits(data, axis=1, bitorder="little").T, axis=1)]


def from_planes(planes: list[bytes], count: int, unit: str = "byte") -> np.ndarray:
    """The ids that ``to_planes`` took apart."""
    rows = np.stack([np.frombuffer(p, dtype=np.uint8) for p in planes])
    if unit == "bit":
        rows = np.packbits(np.unpackbits(rows, axis=1, count=count), axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def native_address(path: str) -> str:
    """``path`` as the file library knows it: Hadoop has more than one name for S3."""
    scheme, separator, rest = path.partition("://")
    return f"s3://{rest}" if separator and scheme in ("s3a", "s3n") else path


class _Writer:
    """Writes one file block by block."""

    def __init__(self, path: str, unit: str):
        self._fs, self._path = fs.FileSystem.from_uri(native_address(path))
        self._fs.create_dir(self._path.rpartition("/")[0], recursive=True)
        self._own = f"{self._path}.{uuid.uuid4().hex}"
        self._out = self._fs.open_output_stream(self._own)
        self._pack = zstandard.ZstdCompressor(level=ZSTD_LEVEL).compress
        self._unit, self._blocks, self._waiting, self._held, self.n_tokens = unit, [], [], 0, 0

    def add(self, ids: bytes) -> None:
        self._waiting.append(ids)
        self._held += len(ids) // 4
        self.n_tokens += len(ids) // 4
        if self._held >= BLOCK_IDS:
            data = np.frombuffer(b"".join(self._waiting), dtype="<u4")
            whole = len(data) - len(data) % BLOCK_IDS
            for i in range(0, whole, BLOCK_IDS):
                self._block(data[i:i + BLOCK_IDS])
            self._waiting, self._held = [data[whole:].tobytes()], len(data) - whole

    def _block(self, ids: np.ndarray) -> None:
        planes = [self._pack(p) for p in to_planes(ids, self._unit)]
        self._blocks.append({"at": self._out.tell(), "ids": len(ids), "planes": [len(p) for p in planes]})
        self._out.write(b"".join(planes))

    def close(self, documents: pa.Table) -> None:
        if self._held:
            self._block(np.frombuffer(b"".join(self._waiting), dtype="<u4"))
        at = self._out.tell()
        with pa.ipc.new_stream(self._out, documents.schema) as stream:
            stream.write_table(documents)
        index = json.dumps({"unit": self._unit, "blocks": self._blocks, "documents": at}).encode()
        self._out.write(index + len(index).to_bytes(8, "little"))
        self._out.close()
        self._fs.move(self._own, self._path)


def read_blocks(path: str) -> tuple[pa.Table, Iterator[np.ndarray]]:
    """A file's documents (``doc_id``, ``n_tokens``) and its blocks of ids in order."""
    store, name = fs.FileSystem.from_uri(native_address(path))
    source = store.open_input_file(name)
    end = source.size() - 8
    length = int.from_bytes(source.read_at(8, end), "little")
    index = json.loads(source.read_at(length, end - length))
    documents = pa.ipc.open_stream(source.read_at(end - length - index["documents"], index["documents"])).read_all()

    def blocks() -> Iterator[np.ndarray]:
        unpack = zstandard.ZstdDecompressor().decompress
        for block in index["blocks"]:
            data, planes, at = source.read_at(sum(block["planes"]), block["at"]), [], 0
            for size in block["planes"]:
                planes.append(unpack(data[at:at + size]))
                at += size
            yield from_planes(planes, block["ids"], index["unit"])
        source.close()

    return documents, blocks()


def write_tokens(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID,
                 unit: str = "byte") -> DataFrame:
    """Encode every text, append ``end_id`` and write all ids below ``folder`` in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a tokenizer file that the driver can read.  Returns the files in order: ``file``
    (path), ``start`` (ids in earlier files) and ``n_tokens``."""
    with open(tokenizer or tokenizer_path(), encoding="utf-8") as f:
        definition = f.read()
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(definition)  # a few megabytes, whatever the corpus holds
    fields = to_arrow_schema(StructType([docs.schema["doc_id"], StructField("n_tokens", LongType())]))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path, writer, written = f"{folder}/ids-{part:06d}.planes", None, []
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in slices(batches, limit=8 << 20):
            if writer is None:
                writer, encoder = _Writer(path, unit), shared_encoder(definition.value)
            ids = encoder.encode(batch.column("text"))
            for own in ids:
                writer.add(own + end)
            written.append(record_batch(fields, batch.column("doc_id"), [len(own) // 4 + 1 for own in ids]))
        if writer is not None:
            writer.close(pa.Table.from_batches(written))
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [path], "n_tokens": [writer.n_tokens]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    files = saved(ordered.mapInArrow(write, "part bigint, file string, n_tokens bigint")).orderBy("part").collect()
    starts = np.cumsum([0, *(f.n_tokens for f in files)]).tolist()
    return spark.createDataFrame([(f.file, s, f.n_tokens) for f, s in zip(files, starts)],
                                 "file string, start bigint, n_tokens bigint")


def read_tokens(files: DataFrame, id_type: StructField) -> DataFrame:
    """One row per stored document, read from ``files`` as ``write_tokens`` returns them: ``doc_id``, ``start`` (ids of
    all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    schema = StructType([id_type, StructField("start", LongType()), StructField("n_tokens", LongType()),
                         StructField("ids", BinaryType())])
    return _each_file(files, schema, lambda ids: ids)


def checksums(files: DataFrame, id_type: StructField) -> DataFrame:
    """As ``read_tokens``, with the ids' ``ids_crc32`` in their place."""
    schema = StructType([id_type, StructField("start", LongType()), StructField("n_tokens", LongType()),
                         StructField("ids_crc32", LongType())])
    return _each_file(files, schema, zlib.crc32)


def _each_file(files: DataFrame, schema: StructType, of_ids) -> DataFrame:
    arrow = to_arrow_schema(schema)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                documents, blocks = read_blocks(path)
                sizes = documents.column("n_tokens").to_numpy()
                starts = start + np.cumsum(sizes) - sizes
                held, at, done = b"", 0, 0
                results: list = []
                for block in blocks:
                    held, at = held[at:] + block.tobytes(), 0
                    while done + len(results) < len(sizes) and at + 4 * sizes[done + len(results)] <= len(held):
                        size = 4 * int(sizes[done + len(results)])
                        results.append(of_ids(held[at:at + size]))
                        at += size
                    if results:
                        upto = done + len(results)
                        ids = documents.column("doc_id").slice(done, len(results)).combine_chunks()
                        yield record_batch(arrow, ids, starts[done:upto], sizes[done:upto], results)
                        done, results = upto, []

    return files.select("file", "start").repartition(max(files.count(), 1)).mapInArrow(read, schema)


def token_store_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all stored documents, read the files back and return each document's place and checksum."""
    docs = read_table(spark, data_dir, "documents")
    files = write_tokens(docs, work_path(spark, "token-store"))
    return checksums(files, docs.schema["doc_id"])
