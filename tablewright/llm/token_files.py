"""Store a tokenized corpus as bit-packed ids, using the minimum bit width for the vocabulary.

A directory contains ``*.ids`` files and ``manifest.json``, which is written last and lists the
files in order. Each file has the following layout, with all numbers little-endian:

- blocks of ``block_ids`` ids (the last may be shorter), ``width`` bits per id, LSB first;
- the block table: each block's byte offset, size and CRC-32;
- the document table: each document's id, a not-null flag for it, and its end offset in tokens;
- a fixed-size trailer that locates the tables.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tablewright.llm.tokenizing import ENCODE_BYTES, ID_TYPE, Vocabulary
from tablewright.llm.words import binary_array, concat_bytes, sanitize_text, iter_slices
from tablewright.runtime import create_local_df
from tablewright.sources import folders
from tablewright.sources.files import entries, open_file_entry, whole_file

_MAGIC = b"BITIDS01"
# width, block_ids, n_blocks, n_documents, offset of the block table, magic
_TRAILER = "<IIQQQ8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER)
_BLOCK = np.dtype([("offset", "<u8"), ("size", "<u4"), ("crc32", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])
_IDS_PER_BATCH = 1 << 20

_Chunk = tuple[np.ndarray, np.ndarray]


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack ids into a bit stream. ``width`` must be 1 to 32, and ids must be below ``2 ** width``."""
    lanes = np.pad(ids, (0, -len(ids) % 8)).astype(np.uint64).reshape(-1, 8)
    # Eight ids fill exactly ``width`` bytes; the padding keeps 64-bit writes in bounds.
    groups = np.zeros((len(lanes), width + 8), np.uint8)
    for lane in range(8):
        byte, bit = divmod(lane * width, 8)
        window = groups[:, byte : byte + 8].view("<u8")[:, 0]
        window |= lanes[:, lane] << np.uint64(bit)
    return groups[:, :width].tobytes()[: -(-len(ids) * width // 8)]


def unpack_bits(packed: bytes, width: int, n_ids: int) -> np.ndarray:
    n_groups = -(-n_ids // 8)
    padded = packed.ljust((n_groups + 1) * width + 8, b"\0")
    lanes = np.empty((n_groups, 8), ID_TYPE)
    for lane in range(8):
        byte, bit = divmod(lane * width, 8)
        window = np.ndarray(n_groups, "<u8", padded, byte, (width,))
        lanes[:, lane] = (window >> np.uint64(bit)) & np.uint64((1 << width) - 1)
    return lanes.ravel()[:n_ids]


class TokenFile:
    """Random-access reader for an open token file. Does not require a Spark session."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        trailer = source.read_at(_TRAILER_BYTES, max(source.size() - _TRAILER_BYTES, 0))
        if len(trailer) < _TRAILER_BYTES or not trailer.endswith(_MAGIC):
            raise ValueError("This is no complete token file")
        self.width, self._block_ids, n_blocks, n_documents, table_offset, _ = (
            struct.unpack(_TRAILER, trailer)
        )
        tables = source.read_at(source.size() - table_offset, table_offset)
        self._blocks = np.frombuffer(tables, _BLOCK, n_blocks)
        self.documents = np.frombuffer(
            tables, _DOCUMENT, n_documents, self._blocks.nbytes
        )
        self.offsets = np.concatenate([[0], self.documents["end"]])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read ids ``start:stop`` from this file, fetching and verifying only the blocks needed."""
        first_block = start // self._block_ids
        blocks = [
            self._block(index)
            for index in range(first_block, -(-stop // self._block_ids))
        ]
        base_offset = first_block * self._block_ids
        return np.concatenate([np.empty(0, ID_TYPE), *blocks])[
            start - base_offset : stop - base_offset
        ]

    def _block(self, index: int) -> np.ndarray:
        offset, size, crc32 = self._blocks[index].item()
        packed = self._source.read_at(size, offset)
        if zlib.crc32(packed) != crc32:
            raise ValueError(f"Block {index} of a token file is damaged")
        n_ids = min(self._block_ids, int(self.offsets[-1]) - index * self._block_ids)
        return unpack_bits(packed, self.width, n_ids)


@dataclass(frozen=True)
class TokenStore:
    """A committed token directory. Each ``files`` entry has a ``name``, ``n_ids`` and ``start`` offset."""

    folder: str
    width: int
    files: list[dict]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        manifest = folders.read_json(spark, f"{folder}/manifest.json")
        return cls(
            folders.qualify_path(spark, folder), manifest["width"], manifest["files"]
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read ids ``start:stop`` across all files, clamping the range to the corpus."""
        parts = [np.empty(0, ID_TYPE)]
        for file in self.files:
            low = max(start - file["start"], 0)
            high = min(stop - file["start"], file["n_ids"])
            if low < high:
                with open_file_entry(
                    {"path": f"{self.folder}/{file['name']}"}
                ) as source:
                    parts.append(TokenFile(source).read(low, high))
        return np.concatenate(parts)

    def documents(self, spark: SparkSession) -> DataFrame:
        """Read documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""
        rows = [(f"{self.folder}/{file['name']}", file["start"]) for file in self.files]
        files_df = create_local_df(spark, rows, "path string, start long")
        return files_df.repartitionByRange(max(len(rows), 1), "start").mapInArrow(
            _read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    block_ids: int = 1 << 16,
    file_ids: int = 1 << 26,
) -> TokenStore:
    """Write each document's token ids and EOS id to a new directory, in ascending ``doc_id`` order.

    A file rolls over once it reaches ``file_ids`` ids; no document spans two files. A null or empty
    text yields only the EOS id. Null document ids sort first, ties are broken by a hash of the
    text, and duplicate rows are kept. Other columns are ignored, and empty input yields a manifest
    with no files. The manifest lists only files from task attempts that Spark accepted, so losing
    an executor causes no missing or duplicate data.
    """
    spark = docs.sparkSession
    if folders.exists(spark, f"{folder}/manifest.json"):
        raise FileExistsError(f"{folder} already holds token files")
    output_dir = folders.qualify_path(spark, folder)
    width = max(vocabulary.largest_id.bit_length(), 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _encode_documents(batches, vocabulary)
        for file_index, first_chunk in enumerate(chunks):
            name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}.ids"
            with whole_file(f"{output_dir}/{name}") as sink:
                n_ids = _write_file(
                    sink, chain([first_chunk], chunks), width, block_ids, file_ids
                )
            yield pa.record_batch({"name": [name], "n_ids": [n_ids]})

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text")).toDF(
        "doc_id", "text"
    )
    keyed_docs = texts.withColumns(
        {"tie": xxhash64("text"), "origin": spark_partition_id()}
    )
    partitioned_docs = keyed_docs.repartitionByRange("doc_id", "tie", "origin")
    sorted_docs = partitioned_docs.sortWithinPartitions("doc_id", "tie").select(
        "doc_id", "text"
    )
    written_files = sorted(
        sorted_docs.mapInArrow(write_partition, "name string, n_ids long").collect()
    )
    starts = accumulate((file.n_ids for file in written_files), initial=0)
    files = [
        file.asDict() | {"start": start} for file, start in zip(written_files, starts)
    ]
    manifest = {"width": width, "end_id": vocabulary.end_id, "files": files}
    folders.write_json(spark, f"{folder}/manifest.json", manifest)
    return TokenStore(output_dir, width, files)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[_Chunk]:
    """Yield chunks of document table rows and their token ids, with chunk-relative end offsets."""
    for batch in batches:
        for part in iter_slices(batch["text"], ENCODE_BYTES):
            raw, offsets = concat_bytes(vocabulary.encode(batch["text"][part]))
            doc_ids = batch["doc_id"][part]
            documents = np.empty(len(doc_ids), _DOCUMENT)
            documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
            documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
            documents["end"] = offsets[1:] // ID_TYPE.itemsize
            yield documents, np.frombuffer(raw, ID_TYPE)


def _write_file(
    sink: pa.NativeFile,
    chunks: Iterator[_Chunk],
    width: int,
    block_ids: int,
    file_ids: int,
) -> int:
    """Write chunks until the file is full or the input is exhausted, and return the number of ids."""
    blocks, doc_tables, n_ids = [], [], 0
    buffer = np.empty(0, ID_TYPE)

    def write_block(ids: np.ndarray) -> None:
        packed = pack_bits(ids, width)
        blocks.append((sink.tell(), len(packed), zlib.crc32(packed)))
        sink.write(packed)

    for documents, ids in chunks:
        documents["end"] += n_ids
        doc_tables.append(documents)
        n_ids += len(ids)
        buffer = np.concatenate([buffer, ids])
        while len(buffer) >= block_ids:
            write_block(buffer[:block_ids])
            buffer = buffer[block_ids:]
        if n_ids >= file_ids:
            break
    if len(buffer):
        write_block(buffer)
    doc_table = np.concatenate(doc_tables)
    trailer = struct.pack(
        _TRAILER, width, block_ids, len(blocks), len(doc_table), sink.tell(), _MAGIC
    )
    sink.write(np.array(blocks, _BLOCK).tobytes() + doc_table.tobytes() + trailer)
    return n_ids


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in entries(batches):
        with open_file_entry(entry) as source:
            file = TokenFile(source)
            batch_starts = np.flatnonzero(
                np.diff(file.offsets[:-1] // _IDS_PER_BATCH, prepend=-1)
            )
            for low, high in zip(
                batch_starts, [*batch_starts[1:], len(file.documents)]
            ):
                documents, offsets = (
                    file.documents[low:high],
                    file.offsets[low : high + 1],
                )
                ids = file.read(int(offsets[0]), int(offsets[-1]))
                byte_offsets = (offsets - offsets[0]) * ID_TYPE.itemsize
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": offsets[:-1] + entry["start"],
                        "n_tokens": np.diff(offsets),
                        "ids": binary_array(ids, byte_offsets).cast(pa.binary()),
                    }
                )
