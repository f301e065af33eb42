"""Tokenised text in Arrow files of equal-length sequences, for training jobs that map them into memory.

The ids of all documents, each closed by an end id, form one stream in
ascending document order.  It is cut into files at ends of documents and, within
a file, into sequences of one length; the last sequence of a file is filled up.
A file is in the Arrow IPC file format with the columns ``ids`` and ``mask``, both
fixed-size lists, where the mask is true on ids and false on filling.  All record batches
but the last have the same number of rows and none is compressed, so sequence
``i`` is found by arithmetic and read in place (:class:`SequenceFile`).

Beside the files lies a table of documents, written by Spark, which says where each
one is.  It names only files of tasks that succeeded; what a lost task left
behind is in no table.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from staffline.llm.frames import pick
from staffline.llm.words import packed_ids

SEQUENCE = 2048
#: Sequences in a record batch, and ids after which a file ends with the next document.
BATCH = 128
FILE_IDS = 1 << 25
#: Words that a process remembers, beside as many older ones, and texts that it encodes at a time.
_MEMO = 500_000
_ROWS = 1500
_PLACES = "doc_id long, part int, number int, file string, position long, n_tokens long"


class WordTokens:
    """Packed ids by word, for tokenizers to which white space only separates words."""

    def __init__(self, tokenizer: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """The packed ids of each text; none for null."""
        if len(self.known) > _MEMO:
            self.older, self.known = self.known, {}
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), "\n", " "), " ")
        # Each distinct word is looked up once.
        places = split.flatten().dictionary_encode()
        words = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        missing = [word for word in words if word not in self.known]
        self.known.update((word, self.older[word]) for word in missing if word in self.older)
        new = [word for word in missing if word not in self.known]
        self.known.update(zip(new, packed_ids(self.tokenizer, new, self.kind)))
        ids = pa.array(list(map(self.known.__getitem__, words)), pa.large_binary()).take(places.indices)
        for word in new:
            if len(word) > 40:
                del self.known[word]
        _, ends, content = ids.buffers()
        cuts = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist() if len(ids) else [0] * (len(texts) + 1)
        packed = content.to_pybytes() if content else b""
        return [packed[i:j] for i, j in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def word_tokens(tokenizer: bytes) -> WordTokens:
    """One memo for all tasks that a Python process runs."""
    return WordTokens(tokenizer)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri("/" + rest.lstrip("/") if scheme == "file" else path)


class _Writer:
    """One file, written batch by batch."""

    def __init__(self, folder: str, kind: np.dtype, length: int, batch: int):
        system, place = _file_system(folder)
        system.create_dir(place, recursive=True)
        self.name = f"{uuid.uuid4().hex}.arrow"
        self.length, self.kind, self.block = length, kind, length * batch * kind.itemsize
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(kind), length), "mask": pa.list_(pa.bool_(), length)})
        self.sink = system.open_output_stream(f"{place}/{self.name}")
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.waiting, self.position = bytearray(), 0

    def add(self, ids: bytes) -> None:
        self.waiting += ids
        self.position += len(ids) // self.kind.itemsize
        whole = len(self.waiting) // self.block * self.block
        for start in range(0, whole, self.block):
            self._write(bytes(self.waiting[start:start + self.block]))
        del self.waiting[:whole]

    def _write(self, packed: bytes) -> None:
        ids = np.frombuffer(packed, self.kind)
        size = -(-len(ids) // self.length) * self.length
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length)
                   for values in (np.pad(ids, (0, size - len(ids))), np.arange(size) < len(ids))]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            self._write(bytes(self.waiting))
        self.file.close()
        self.sink.close()


class SequenceFile:
    """Random access to the sequences of one file; a local file is mapped, not read."""

    def __init__(self, path: str):
        system, place = _file_system(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(place) if local else system.open_input_file(place))
        self.length = self.reader.schema.field("ids").type.list_size
        self.batches = self.reader.num_record_batches
        self.rows = self.reader.get_batch(0).num_rows if self.batches else 0
        self._held: tuple[int, pa.Array, pa.Array] | None = None

    def __len__(self) -> int:
        return (self.batches - 1) * self.rows + self.reader.get_batch(self.batches - 1).num_rows if self.batches else 0

    def _batch(self, number: int) -> tuple[pa.Array, pa.Array]:
        if self._held is None or self._held[0] != number:
            self._held = number, *(column.flatten() for column in self.reader.get_batch(number).columns)
        return self._held[1:]

    def __getitem__(self, sequence: int) -> tuple[pa.Array, pa.Array]:
        """Ids and mask of a sequence, as views of the file."""
        if not 0 <= sequence < len(self):
            raise IndexError(sequence)
        number, row = divmod(sequence, self.rows)
        ids, mask = self._batch(number)
        return ids.slice(row * self.length, self.length), mask.slice(row * self.length, self.length)

    def stretch(self, position: int, size: int) -> np.ndarray:
        """``size`` ids from ``position`` in the file on."""
        block, parts = self.rows * self.length, []
        while size:
            number, start = divmod(position, block)
            part = self._batch(number)[0].slice(start, size).to_numpy()
            parts.append(part)
            position, size = position + len(part), size - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts) if parts else np.array([], np.uint16)


def write(documents: DataFrame, folder: str, tokenizer: bytes, end_id: int, id_column: str = "doc_id", text: str = "text",
          length: int = SEQUENCE, batch: int = BATCH, file_ids: int = FILE_IDS) -> None:
    """Write the ids of every whole text to ``folder``, in ascending order of ids, nulls first.

    A null text counts as empty and leaves its end id alone.  Rows with the
    same document id stand side by side, ordered by their texts.  No documents
    give no files.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, number, file = word_tokens(tokenizer), TaskContext.get().partitionId(), 0, None
        end = np.array([end_id], words.kind).tobytes()
        for rows in (rows.slice(i, _ROWS) for rows in batches for i in range(0, rows.num_rows, _ROWS)):
            found = []
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), words.encode(rows.column("text"))):
                if file is None:
                    file = _Writer(f"{folder}/sequences", words.kind, length, batch)
                position = file.position
                file.add(ids + end)
                found.append((doc_id, part, number, file.name, position, file.position - position))
                if file.position >= file_ids:
                    file.close()
                    file, number = None, number + 1
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*found), (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                names=["doc_id", "part", "number", "file", "position", "n_tokens"])
        if file is not None:
            file.close()

    rows = pick(documents, doc_id=id_column, text=text).withColumn("doc_id", F.col("doc_id").cast("long"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order, "text")
    ordered.mapInArrow(run, _PLACES).write.parquet(f"{folder}/documents")


def places(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, file, position)``: where each document stands in the stream and in its file."""
    documents = spark.read.schema(_PLACES).parquet(f"{folder}/documents")
    # One row for each file, so this running sum stays small.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = (documents.groupBy("part", "number", "file").agg(F.sum("n_tokens").alias("ids"))
             .select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before")))
    return documents.join(files, "file").select("doc_id", (F.col("before") + F.col("position")).alias("start"), "n_tokens",
                                                "file", "position")


def read(located: DataFrame, folder: str, name: str, kind: str, value: Callable[[np.ndarray], object]) -> DataFrame:
    """``located``, which has ``file``, ``position`` and ``n_tokens``, with a column made from the ids of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for rows in batches:
            values = []
            for wanted, position, size in zip(*(rows.column(c).to_pylist() for c in ("file", "position", "n_tokens"))):
                if wanted != opened:
                    opened, file = wanted, SequenceFile(f"{folder}/sequences/{wanted}")
                values.append(value(file.stretch(position, size)))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(values, target)], names=[*rows.schema.names, name])

    target = {"array<int>": pa.list_(pa.int32()), "long": pa.int64()}[kind]
    return located.mapInArrow(run, T.StructType([*located.schema, *T.StructType.fromDDL(f"{name} {kind}")]))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its ids, read from the files."""
    return read(places(spark, folder), folder, "ids", "array<int>", lambda ids: ids.astype(np.int32))


def checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the CRC-32 of its ids, as unsigned 32-bit integers, read from the files."""
    return read(places(spark, folder), folder, "ids_crc32", "long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
