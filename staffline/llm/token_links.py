"""Links between the tokens of two tokenizers over the same texts.

Byte offsets where tokens of both tokenizers end cut a text into groups, and the
tokens of a group are linked, each of one side with each of the other.  Ends that
both share before tokens that begin with a space are anchors: between two anchors
lies a window, usually a word, whose groups depend on nothing but its tokens.

Neither tokenizer joins anything across a single space between two other
characters, so the tokens of a whole text are those of the parts between such
spaces.  Each part is a window.  A process encodes and aligns it once and looks up
repetitions by their text.

How many documents hold a pair of ids linked is counted over the whole corpus.
Documents are handled in blocks; a block sends each pair once, with the number of its
documents that hold it, and gets back the totals of its own pairs.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffline.llm.frames import pick, store
from staffline.llm.pieces import SPACE
from staffline.llm.words import packed_ids

#: A single space between two other characters.
_SPLIT = re.compile(r"(?<=\S) (?=\S)").split
#: Characters that are aligned at a time, and characters of a block.
_STEP = 1_000_000
_BLOCK = 16_000_000
#: Windows that a process remembers, and links in them.
_WINDOWS = 400_000
_LINKS = 5_000_000
_ID = np.dtype(np.int32)
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_DOCUMENTS = "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<int>, links array<int>"
_BLOCKS = f"{_DOCUMENTS}, codes array<long>, holders array<int>"
_LINKED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class _Side:
    """The bytes of one tokenizer's tokens."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = pa.array(tokens, pa.large_binary())
        self.sizes = np.array([len(token) for token in tokens])
        self.names = np.array([str(i) for i in range(len(tokens))], object)

    def spells(self, ids: np.ndarray, counts: list[int], texts: list[bytes]) -> list[bool]:
        """Whether the tokens of each text, ``counts`` of them, spell it out."""
        content = self.bytes.take(pa.array(ids)).buffers()[2]
        content = content.to_pybytes() if content else b""
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])[np.cumsum([0, *counts])].tolist()
        return [content[i:j] == text for i, j, text in zip(ends, ends[1:], texts)]


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones as they are, the others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Both tokenizers and the windows that this process has aligned."""

    def __init__(self, byte_tokenizer: bytes, piece_model: bytes):
        self.first = Tokenizer.from_buffer(byte_tokenizer)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        letters = _byte_letters()
        names = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        self.a = _Side([bytes(letters[c] for c in name) if letters.keys() >= set(name) else name.encode() for name in names])
        pieces = [self.second.id_to_piece(i) for i in range(self.second.piece_size())]
        self.b = _Side([bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(pieces)])
        self.forget()

    def forget(self) -> None:
        #: The window of each part of a text; 0 if one of the tokenizers doesn't spell it out exactly.
        self.numbers: dict[str, int] = {}
        #: By number of the window: its groups as text, the four counts, and how many of the pairs below are its own.
        self.texts = [""]
        self.counts = np.zeros((1, 4), np.int64)
        self.sizes = np.zeros(1, np.int64)
        self.codes = self.links = np.array([], np.int64)

    def _add(self, parts: list[str]) -> None:
        """Encodes and aligns new parts of texts, each with the space before it."""
        found = [packed_ids(self.first, parts, _ID),
                 [array("i", ids).tobytes() for ids in self.second.encode(parts, num_threads=1)]]
        raw = [(" " + part).encode() for part in parts]
        spelled = [side.spells(np.frombuffer(b"".join(ids), _ID), [len(i) // _ID.itemsize for i in ids], raw)
                   for side, ids in zip((self.a, self.b), found)]
        exact = np.logical_and(*spelled)
        self.numbers.update(zip(parts, np.where(exact, len(self.texts) - 1 + np.cumsum(exact), 0).tolist()))
        if exact.any():
            self._learn(list(compress(zip(*found), exact)))

    def _learn(self, windows: list[tuple[bytes, bytes]]) -> None:
        """Aligns new windows."""
        counts = np.array([[len(ids) // _ID.itemsize for ids in window] for window in windows])
        ids_a, ids_b = (np.frombuffer(b"".join(ids), _ID).astype(np.int64) for ids in zip(*windows))
        window = np.repeat(np.arange(len(windows)), counts[:, 0])
        # Tokens before whose ends both sides have ended together equally often form a group.
        ends = [np.cumsum(side.sizes[ids]) for side, ids in ((self.a, ids_a), (self.b, ids_b))]
        shared = np.intersect1d(*ends, assume_unique=True)
        group_a, group_b = (np.searchsorted(shared, end) for end in ends)
        window = window[np.searchsorted(group_a, np.arange(len(shared)))]
        # Ids and marks in the order of the text form: the a ids of a group, then its b ids.
        side = np.concatenate([group_a * 2, group_b * 2 + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        last = np.append(side[1:] != side[:-1], True)
        closing = last & (side % 2 == 1) & np.append(window[1:] != window[:-1], True)[side // 2]
        text = np.empty(2 * len(order), object)
        text[::2] = np.concatenate([self.a.names[ids_a], self.b.names[ids_b]])[order]
        text[1::2] = np.array([",", "|", ";", "\n"], object)[np.where(closing, 3, np.where(last, 1 + side % 2, 0))]
        self.texts += "".join(text).split("\n")[:-1]
        # Each distinct a id of a group with each distinct b id, and how often.
        of_a, times_a = np.unique(group_a * len(self.a.sizes) + ids_a, return_counts=True)
        of_b, times_b = np.unique(group_b * len(self.b.sizes) + ids_b, return_counts=True)
        group = of_a // len(self.a.sizes)
        bounds = np.searchsorted(of_b // len(self.b.sizes), np.arange(len(shared) + 1))
        partners = np.diff(bounds)[group]
        at = _ranges(bounds[group], partners)
        links = np.repeat(times_a, partners) * times_b[at]
        sizes = np.bincount(window[group], partners, len(windows)).astype(np.int64)
        total = np.add.reduceat(links, np.cumsum(sizes) - sizes)
        self.codes = np.concatenate([self.codes, np.repeat(of_a % len(self.a.sizes), partners) * len(self.b.sizes)
                                     + of_b[at] % len(self.b.sizes)])
        self.links = np.concatenate([self.links, links])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.counts = np.concatenate([self.counts, np.column_stack([counts, np.bincount(window, minlength=len(windows)), total])])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """The counts and the digest of each text, and rows of (text, pair of ids, links), ordered by text."""
        if len(self.numbers) > _WINDOWS or len(self.codes) > _LINKS:
            self.forget()
        split = [_SPLIT(text) if text else [] for text in texts]
        new = [part for part in set(chain.from_iterable(split)) if part not in self.numbers]
        if new:
            self._add(new)
        windows = [list(map(self.numbers.__getitem__, parts)) for parts in split]
        windows = [[] if 0 in numbers else numbers for numbers in windows]
        digests = [hashlib.sha256(";".join(map(self.texts.__getitem__, numbers)).encode()).hexdigest() if numbers else ""
                   for numbers in windows]
        cuts = np.cumsum([0, *map(len, windows)])
        window = np.fromiter(chain.from_iterable(windows), np.int64, cuts[-1])
        counts = np.diff(np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.counts[window], 0)])[cuts], axis=0)
        # Links by text and window, then by text and pair.
        text = np.repeat(np.arange(len(texts)), np.diff(cuts))
        text_window, times = np.unique(text * len(self.texts) + window, return_counts=True)
        text, window = np.divmod(text_window, len(self.texts))
        sizes = self.sizes[window]
        at = _ranges((np.cumsum(self.sizes) - self.sizes)[window], sizes)
        span = len(self.a.sizes) * len(self.b.sizes)
        pairs, links = np.repeat(text, sizes) * span + self.codes[at], np.repeat(times, sizes) * self.links[at]
        order = np.argsort(pairs)
        pairs, begins = np.unique(pairs[order], return_index=True)
        links = np.add.reduceat(links[order], begins) if len(begins) else links
        return counts, digests, np.column_stack([pairs // span, pairs % span, links])


@lru_cache(maxsize=1)
def aligner(byte_tokenizer: bytes, piece_model: bytes) -> Aligner:
    """One set of windows for all tasks that a Python process runs."""
    return Aligner(byte_tokenizer, piece_model)


def _packed(values: np.ndarray, cuts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts, some ``_STEP`` characters at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            texts.append(text.as_py())
            size += len(texts[-1] or "") + 50
            if size >= _STEP:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def blocks(documents: DataFrame, byte_tokenizer: bytes, piece_model: bytes, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Aligned documents in blocks: a row for each document, and one with the distinct pairs of each block.

    The documents name pairs by their places in the block's ``codes``, and
    ``holders`` says how many of them hold each.
    """
    def closed(ids: list, counts: list[np.ndarray], digests: list[str], found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        block, links = uuid.uuid4().int >> 65, np.concatenate(found)
        codes, place = np.unique(links[:, 1], return_inverse=True)
        cuts = np.searchsorted(links[:, 0], np.arange(len(ids) + 1))
        columns = {"block": pa.array([block] * len(ids), pa.int64()), "doc_id": pa.array(ids, pa.int64())}
        columns |= dict(zip(_COUNTS, map(pa.array, np.concatenate(counts).T.copy()))) | {"groups_sha256": pa.array(digests, pa.string())}
        columns |= {"pairs": _packed(place, cuts, pa.int32()), "links": _packed(links[:, 2], cuts, pa.int32()),
                    "codes": pa.nulls(len(ids), pa.list_(pa.int64())), "holders": pa.nulls(len(ids), pa.list_(pa.int32()))}
        yield pa.RecordBatch.from_pydict(columns)
        own = {"block": pa.array([block], pa.int64()), "codes": _packed(codes, [0, len(codes)], pa.int64()),
               "holders": _packed(np.bincount(place, minlength=len(codes)), [0, len(codes)], pa.int32())}
        yield pa.RecordBatch.from_pydict({name: own.get(name, pa.nulls(1, column.type)) for name, column in columns.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, size, waiting = aligner(byte_tokenizer, piece_model), 0, ([], [], [], [])
        for some, texts in _steps(batches):
            counts, digests, links = both.align(texts)
            links[:, 0] += len(waiting[0])
            for held, more in zip(waiting, (some, [counts], digests, [links])):
                held.extend(more)
            size += sum(len(text or "") for text in texts)
            if size >= _BLOCK:
                yield from closed(*waiting)
                size, waiting = 0, ([], [], [], [])
        if waiting[0]:
            yield from closed(*waiting)

    rows = pick(documents, doc_id=id_column, text=text).withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(run, _BLOCKS)


def pair_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """``(code, first_id, second_id, documents, best)``: in how many documents each pair is linked.

    ``best`` marks the pairs with the highest count of their first id, ties included.
    """
    pairs = aligned.where("codes is not null").select(F.explode(F.arrays_zip("codes", "holders")).alias("p"))
    counts = (pairs.groupBy(F.col("p.codes").alias("code")).agg(F.sum("p.holders").alias("documents"))
              .withColumn("first_id", F.expr(f"code div {second_size}")))
    counts = store(counts, "token_pairs")
    top = counts.groupBy("first_id").agg(F.max("documents").alias("most"))
    return counts.join(top, "first_id").select(
        "code", "first_id", (F.col("code") % second_size).alias("second_id"), "documents",
        (F.col("documents") == F.col("most")).alias("best"))


def _summed(key: tuple, documents: pa.Table, totals: pa.Table) -> pa.Table:
    """Adds up the counts of each document's links."""
    place = totals.column("place").to_numpy()
    documents_with, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    documents_with[place], best[place] = totals.column("documents").to_numpy(), totals.column("best").to_numpy()
    pairs, links = (documents.column(name).combine_chunks() for name in ("pairs", "links"))
    of = np.repeat(np.arange(len(documents)), pairs.value_lengths().to_numpy())
    pairs, links = pairs.flatten().to_numpy(), links.flatten().to_numpy().astype(np.int64)
    sums = {}
    for name, values in (("n_best", best), ("count_sum", documents_with)):
        sums[name] = np.zeros(len(documents), np.int64)
        np.add.at(sums[name], of, links * values[pairs])
    names = [field.split(" ")[0] for field in _LINKED.split(", ")]
    return pa.table({name: pa.array(sums[name]) if name in sums else documents.column(name) for name in names})


def linked(documents: DataFrame, byte_tokenizer: bytes, piece_model: bytes, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens, groups and links of every document, and how common its links are in the corpus.

    ``n_best`` counts links that are the most common ones of their first token,
    and ``count_sum`` adds up over all links how many documents hold them.  A text that
    is null or empty, or that the tokens of either side don't spell exactly, has no
    tokens: zeros and an empty digest.  Repeated rows count as documents of their own.
    """
    size = sentencepiece.SentencePieceProcessor(model_proto=piece_model).piece_size()
    aligned = store(blocks(documents, byte_tokenizer, piece_model, id_column, text), "aligned_blocks")
    places = aligned.where("codes is not null").select("block", F.posexplode("codes").alias("place", "code"))
    totals = places.join(pair_counts(aligned, size), "code").select(F.col("block").alias("of_block"), "place", "documents", "best")
    rows = aligned.where("codes is null").select([field.split(" ")[0] for field in _DOCUMENTS.split(", ")])
    return rows.groupBy("block").cogroup(totals.groupBy("of_block")).applyInArrow(_summed, _LINKED)
