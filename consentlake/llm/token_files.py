"""Token ids of a corpus in binary files that readers can enter at any document.

A file holds its documents' ids as little-endian unsigned 32-bit integers in independent zstandard
frames: one for each document, more for a very long one. Two skippable frames follow, so that any
zstandard reader can unpack the file: an index of the documents (an Arrow stream) and, last, a seek
table in zstandard's seekable format with the sizes and the checksum of every frame.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consentlake.llm import tables
from consentlake.llm.stretches import TokenIds, json_encoder
from consentlake.llm.text import text_slices

SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
FRAME_IDS = 1 << 20  # ids in a frame at most, so that readers need little memory for a document of any length
SLICE = 1 << 22
END_ID = 1
INDEX = pa.schema([("doc_id", pa.int64()), ("n_ids", pa.int64()), ("n_frames", pa.int64())])
FILES = "path string, part int, first_id long, last_id long, n_documents long, n_ids long"


def open_folder(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system and the path in it, for any folder that Spark's tasks share; a path without a scheme is local."""
    scheme, _, rest = path.partition(":")
    if not rest or scheme == "file":
        return pa.fs.LocalFileSystem(), "/" + (rest or path).lstrip("/")
    return pa.fs.FileSystem.from_uri({"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + ":" + rest)


@dataclass
class FrameWriter:
    """Writes one file: documents in order, then the index and the seek table."""

    sink: pa.NativeFile
    frames: list[tuple[int, int, int]] = field(default_factory=list)
    documents: list[tuple[int | None, int, int]] = field(default_factory=list)

    def __post_init__(self):
        self.compress = zstandard.ZstdCompressor(level=3, write_checksum=False, write_content_size=True).compress

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        parts = range(0, len(ids), FRAME_IDS)
        for k in parts:
            raw = ids[k : k + FRAME_IDS].astype("<u4").tobytes()
            packed = self.compress(raw)
            self.sink.write(packed)
            self.frames.append((len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.documents.append((doc_id, len(ids), len(parts)))

    def finish(self) -> None:
        index = pa.BufferOutputStream()
        with pa.ipc.new_stream(index, INDEX) as stream:
            stream.write_batch(pa.record_batch([pa.array(c, pa.int64()) for c in zip(*self.documents)], schema=INDEX))
        index = index.getvalue().to_pybytes()
        table = np.array(self.frames, "<u4").tobytes() + struct.pack("<IBI", len(self.frames), 0x80, SEEKABLE)
        self.sink.write(struct.pack("<II", SKIPPABLE, len(index)) + index + struct.pack("<II", SEEK_TABLE, len(table)) + table)


class FrameReader:
    """Reads the documents of one file; only the frames of those asked for are read and unpacked."""

    def __init__(self, source: pa.NativeFile):
        self.source, end = source, source.size()
        n, flags, magic = struct.unpack("<IBI", source.read_at(9, end - 9))
        if magic != SEEKABLE or flags != 0x80:
            raise ValueError("no seek table with checksums at the end of the file")
        self.frames = np.frombuffer(source.read_at(12 * n, end - 9 - 12 * n), "<u4").reshape(n, 3).astype(np.int64)
        self.at = np.concatenate([[0], np.cumsum(self.frames[:, 0])])
        size = struct.unpack("<II", source.read_at(8, int(self.at[-1])))[1]
        index = pa.ipc.open_stream(source.read_at(size, int(self.at[-1]) + 8)).read_all()
        self.doc_id = index["doc_id"].combine_chunks()
        self.n_ids, self.n_frames = index["n_ids"].to_numpy(), index["n_frames"].to_numpy()
        self.start = np.cumsum(self.n_ids) - self.n_ids
        self.first_frame = np.cumsum(self.n_frames) - self.n_frames

    def frame(self, k: int) -> bytes:
        packed, size, checksum = self.frames[k].tolist()
        raw = zstandard.ZstdDecompressor().decompress(self.source.read_at(packed, int(self.at[k])), max_output_size=size)
        if len(raw) != size or xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {k} doesn't match its checksum")
        return raw

    def ids(self, k: int) -> bytes:
        """The ids of the document at place `k`, as bytes."""
        first = int(self.first_frame[k])
        return b"".join(self.frame(f) for f in range(first, first + int(self.n_frames[k])))


def write_ids(docs: DataFrame, tokenizer: str, folder: str, end_id: int | None = END_ID) -> DataFrame:
    """Encode every text and write the ids to files in `folder`, in ascending order of `doc_id` over all files.

    `tokenizer` is the JSON of a tokenizer that ignores case and white space and keeps letters apart from punctuation;
    `end_id` is put after each document. Gives one row per file (see `FILES`), to be stored before it is
    used: a task that is run again writes another file, and only files listed in the result count. A null text is
    empty, rows without `doc_id` come first, rows that repeat one are all written, in the order of their texts, and
    other columns are left out. An empty table gives no file.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(TokenIds(functools.partial(json_encoder, tokenizer), folds=True))
    end = np.array([] if end_id is None else [end_id], np.int32)

    def write(batches):
        files, root = open_folder(folder)
        writer = None
        for rows, data, at in text_slices(batches, size=SLICE):
            if writer is None:
                files.create_dir(root)
                name = f"{uuid.uuid4().hex}.ids.zst"
                writer = FrameWriter(files.open_output_stream(f"{root}/{name}", compression=None))
            ids, to = encoder.value(data, at)
            for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), to[:-1].tolist(), to[1:].tolist()):
                writer.add(doc_id, np.concatenate([ids[a:b], end]))
        if writer is not None:
            writer.finish()
            writer.sink.close()
            known = [d for d, *_ in writer.documents if d is not None]
            total = sum(n for _, n, _ in writer.documents)
            row = [f"{folder}/{name}", TaskContext.get().partitionId(), min(known, default=None), max(known, default=None), len(writer.documents), total]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, (pa.string(), pa.int32(), *[pa.int64()] * 4))], [c.split()[0] for c in FILES.split(", ")])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(write, FILES)


def _rows(reader: FrameReader, part: int, places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents in batches of about a megabyte of ids."""
    size = np.cumsum(reader.n_ids[places]) // (1 << 18)
    for group in np.split(places, np.flatnonzero(np.diff(size)) + 1):
        if len(group):
            ids = pa.array([reader.ids(k) for k in group.tolist()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([part] * len(group), pa.int32()), reader.doc_id.take(pa.array(group)), pa.array(reader.start[group]), ids], ["part", "doc_id", "start", "ids"])


def read_ids(files: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """Read documents back from the files that `write_ids` listed: all, or those with one of a few given `doc_ids`.

    Gives `doc_id`, `start` (ids of all documents before it in all files) and `ids` (little-endian
    unsigned 32-bit integers, as stored). Raises an error where a frame doesn't match its checksum.
    """
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = files.select("part", before.alias("before"))  # one row per file
    wanted = None if doc_ids is None else pa.array(sorted(set(doc_ids)), pa.int64())
    if wanted is not None:
        files = files.where(F.exists(F.lit(wanted.to_pylist()), lambda i: i.between(F.col("first_id"), F.col("last_id"))))

    def read(batches):
        for batch in batches:
            for path, part in zip(batch.column("path").to_pylist(), batch.column("part").to_pylist()):
                system, name = open_folder(path)
                with system.open_input_file(name) as source:
                    reader = FrameReader(source)
                    asked = np.arange(len(reader.doc_id)) if wanted is None else np.flatnonzero(pa.compute.is_in(reader.doc_id, wanted))
                    yield from _rows(reader, part, asked)

    tasks = files.select("path", "part").repartitionByRange(max(1, files.count()), "part")  # a file for each task
    found = tasks.mapInArrow(read, "part int, doc_id long, start long, ids binary")
    return found.join(offsets, "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "ids")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def store_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids in binary files, described as they are read back: place, number of ids and checksum."""
    work = tables.Workspace(spark, "token-files")
    files = work.store(write_ids(tables.documents(spark, data_dir), default_tokenizer(), f"{work.root}/ids"))
    return read_ids(files).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
