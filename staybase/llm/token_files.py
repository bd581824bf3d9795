"""Token ids in seekable Zstandard files, from which single documents can be read.

A dataset folder holds data files and an index:

- ``<name>.zst``: one Zstandard frame per document with its ids as little-endian
  32-bit integers, then the seek table of the public seekable format: a skippable
  frame that lists the compressed size, the size and a checksum of every frame.
  Any Zstandard tool can decompress the file as a whole.
- ``index``: a Parquet table that says which file and frame holds a document.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staybase.llm.corpus import id_key, id_of, read_documents, whole_text
from staybase.llm.packing import END_ID, VOCABULARY
from staybase.llm.tokens import encoder, slices
from staybase.sources.tables import fresh_folder

SKIPPABLE, SEEKABLE, HAS_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
INDEX = "id long, file string, part int, frame int, start long, n_tokens long"
TOKENS = "id long, start long, n_tokens long, ids binary"


def checksum(data: bytes) -> int:
    """The checksum of a frame's content: the lower half of its XXH64."""
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def seek_table(frames: list[tuple[int, int, int]]) -> bytes:
    """The skippable frame that closes a file; ``frames`` has compressed size, size and checksum."""
    body = b"".join(struct.pack("<III", *x) for x in frames) + struct.pack("<IBI", len(frames), HAS_CHECKSUMS, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def read_seek_table(file: pa.NativeFile) -> tuple[np.ndarray, np.ndarray]:
    """Where each frame begins, with the end of the last, and the frames' (compressed size, size, checksum)."""
    size = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    frames = np.frombuffer(file.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3)
    return np.concatenate([[0], np.cumsum(frames[:, 0], dtype=np.int64)]), frames


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder``, a URI or a local path, and the path in it."""
    if ":/" in folder:
        return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", folder))
    return fs.LocalFileSystem(), folder


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text, with ``end_id`` after it, and write a dataset in ascending doc_id order.

    ``docs`` needs doc_id and text; a missing text is empty and a missing id the smallest.
    ``folder`` must be one that all executors see. Each attempt of a task writes a
    file of its own name, and the index lists only those of tasks that ended well,
    so lost executors leave at most a file that no reader opens.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        part, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.zst"
        compress, frames, start = zstandard.ZstdCompressor(level=1).compress, [], 0
        file = None
        for block in slices(batches, "text"):
            if file is None:
                store.create_dir(path)
                file = store.open_output_stream(f"{path}/{name}", compression=None)
            ids, bounds = encoder(tokenizer).encode(block["text"], end_id)
            data, first = memoryview(ids.astype("<u4")).cast("B"), len(frames)
            for a, b in zip((bounds[:-1] * 4).tolist(), (bounds[1:] * 4).tolist(), strict=True):
                frame = compress(data[a:b])
                frames.append((len(frame), b - a, checksum(data[a:b])))
                file.write(frame)
            n = len(block)
            yield pa.RecordBatch.from_arrays(
                [
                    block["id"],
                    pa.array([name] * n),
                    pa.array(np.full(n, part, np.int32)),
                    pa.array(np.arange(first, first + n, dtype=np.int32)),
                    pa.array(start + bounds[:-1]),
                    pa.array(np.diff(bounds)),
                ],
                names=["id", "file", "part", "frame", "start", "n_tokens"],
            )
            start += int(bounds[-1])
        if file is not None:
            file.write(seek_table(frames))
            file.close()

    (
        docs.select(id_key().alias("id"), whole_text().alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(write, INDEX)
        .write.parquet(f"{folder}/index")
    )


def read_token_files(spark: SparkSession, folder: str, wanted: DataFrame | None = None) -> DataFrame:
    """The ids of all documents, or of those whose doc_id is in ``wanted``, from a dataset folder.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids (32-bit,
    little-endian). Only the frames of the wanted documents are read and decompressed,
    and each is held against its checksum.
    """

    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    before, total = {}, 0  # one number per file
    for part, tokens in sorted(index.groupBy("part").agg(F.sum("n_tokens")).collect()):
        before[part], total = total, total + tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        decompress, name, file = zstandard.ZstdDecompressor().decompress, "", None
        for block in slices(batches, "n_tokens", 1000):
            found = []
            names, numbers = block["file"].to_pylist(), block["frame"].to_pylist()
            for i, frame in enumerate(numbers):
                if names[i] != name:
                    name = names[i]
                    file = store.open_input_file(f"{path}/{name}")
                    at, frames = read_seek_table(file)
                    have = (0, 0)
                if not have[0] <= frame < have[1]:  # read what follows without a gap at once
                    last = i
                    while last + 1 < len(numbers) and names[last + 1] == name and numbers[last + 1] == numbers[last] + 1:
                        last += 1
                    have = (frame, numbers[last] + 1)
                    data = memoryview(file.read_at(int(at[have[1]] - at[frame]), int(at[frame])))
                a = int(at[frame] - at[have[0]])
                ids = decompress(data[a : a + int(frames[frame, 0])], max_output_size=int(frames[frame, 1]))
                if checksum(ids) != frames[frame, 2]:
                    raise ValueError(f"frame {frame} of {name} is damaged")
                found.append(ids)
            start = block["start"].to_numpy() + np.array([before[p] for p in block["part"].to_pylist()])
            columns = [block["id"], pa.array(start), block["n_tokens"], pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "n_tokens", "ids"])

    if wanted is not None:
        index = index.join(wanted.select(id_key().alias("id")).distinct(), "id", "left_semi")
        index = index.sortWithinPartitions("file", "frame")
    return index.mapInArrow(read, TOKENS).select(id_of("id").alias("doc_id"), "start", "n_tokens", "ids")


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token files and read them back, with a checksum of each document's ids."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    folder = fresh_folder(spark, "token-files")
    write_token_files(read_documents(spark, root), folder, vocabulary)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
