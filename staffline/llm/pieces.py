"""Encoding and decoding with a SentencePiece vocabulary.

An Aho-Corasick automaton over the pieces reads a text once.  At each position
it reports, along its output links, every piece that ends there, and each of
them relaxes the best score of a segmentation up to that position (Viterbi).
Characters that no piece covers are spelled in byte pieces, so that decoding
gives back every text exactly.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.frames import pick

SPACE = "▁"
#: No piece has a space after another character, so segmentations of these parts are independent.
_PART = re.compile(r" *[^ ]+| +")
#: The same where no piece has a line break beside another character either.
_PART_OF_LINE = re.compile(r" *[^ \n]+| +|\n+")
#: Score of a character in byte pieces, below any other way to write a part of normal length.
SPELLED = -1000.0
_MEMO = 300_000
_ROWS = 500
_ID = np.dtype(np.int32)


def default_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """A vocabulary with its automaton."""

    def __init__(self, model: bytes):
        known = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = known.piece_size()
        self.texts: list[bytes] = [b""] * size
        self.bytes = [0] * 256
        self.automaton = ahocorasick.Automaton()
        scores = [known.get_score(i) for i in range(size)]
        # Scores of merge vocabularies are ranks; a rank stands for a frequency by Zipf's law.
        ranked = min(scores) < -1000
        for i in range(size):
            piece = known.id_to_piece(i)
            if known.is_byte(i):
                self.bytes[int(piece[3:-1], 16)] = i
                self.texts[i] = bytes([int(piece[3:-1], 16)])
            elif not (known.is_control(i) or known.is_unknown(i) or known.is_unused(i)):
                text = piece.replace(SPACE, " ")
                self.texts[i] = text.encode()
                score = -math.log(i + 1) - 2.0 if ranked else scores[i]
                self.automaton.add_word(text, (len(text), i, score))
        self.automaton.make_automaton()
        #: Characters that are pieces themselves; a part of these is never spelled.
        self.covered = {text for text in self.automaton if len(text) == 1}
        self.lengths = [len(text.decode("utf-8", "replace")) for text in self.texts]
        breaks = any("\n" in text and text.strip("\n") for text in self.automaton)
        self.parts = (_PART if breaks else _PART_OF_LINE).findall
        self.memo = _Memo(self)
        self.column = pa.array(self.texts, pa.large_binary())

    def _segment(self, part: str) -> list[int]:
        size = len(part)
        best = [0.0] + [-math.inf] * size
        last = [-1] * (size + 1)
        lengths = self.lengths
        if self.covered.issuperset(part):
            for end, (length, piece, score) in self.automaton.iter(part):
                end += 1
                score += best[end - length]
                if score > best[end]:
                    best[end] = score
                    last[end] = piece
            ids = []
            while size:
                ids.append(last[size])
                size -= lengths[last[size]]
            return ids[::-1]
        settled = 0

        def spell(since: int, until: int) -> None:
            """Positions that are better reached by spelling the character before them."""
            for i in range(since, until):
                if best[i - 1] + SPELLED > best[i]:
                    best[i], last[i] = best[i - 1] + SPELLED, -1

        for end, (length, piece, score) in self.automaton.iter(part):
            if end > settled:
                if best[end] < SPELLED / 2:
                    spell(settled + 1, end + 1)
                settled = end
            reached = best[end + 1 - length] + score
            if reached > best[end + 1]:
                best[end + 1] = reached
                last[end + 1] = piece
        spell(settled + 1, size + 1)
        ids = []
        while size:
            piece = last[size]
            if piece < 0:
                ids.extend(self.bytes[b] for b in reversed(part[size - 1].encode("utf-8", "surrogatepass")))
                size -= 1
            else:
                ids.append(piece)
                size -= lengths[piece]
        return ids[::-1]

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The piece ids of each text, null for null."""
        known, parts = self.memo.__getitem__, self.parts
        found = [None if t is None else b"".join(map(known, parts(t))) for t in texts]
        ends = np.cumsum([0, *(len(ids or b"") // _ID.itemsize for ids in found)], dtype=np.int32)
        ids = np.frombuffer(b"".join(filter(None, found)), _ID)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids), mask=pa.array([ids is None for ids in found]))

    def decode(self, pieces: pa.ListArray) -> pa.Array:
        """The text of each list of piece ids, null for null."""
        spelled = self.column.take(pieces.flatten())
        _, ends, content = spelled.buffers()
        found = np.frombuffer(ends, np.int64)[np.cumsum([0, *pc.fill_null(pc.list_value_length(pieces), 0).to_pylist()])].tolist()
        text = content.to_pybytes() if content else b""
        return pa.array([text[i:j].decode("utf-8", "surrogatepass") if valid else None
                         for i, j, valid in zip(found, found[1:], pieces.is_valid().to_pylist())], pa.string())


class _Memo(dict):
    """Piece ids, as bytes, by part of a text; only short parts are kept."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, part: str) -> bytes:
        ids = array("i", self.pieces._segment(part)).tobytes()
        if len(part) < 40:
            if len(self) >= _MEMO:
                self.clear()
            self[part] = ids
        return ids


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Pieces:
    """One automaton and one memo for all tasks that a Python process runs."""
    return Pieces(model)


def read_model(path: str) -> bytes:
    """The bytes of a vocabulary file, small enough to travel with each task."""
    with open(path, "rb") as file:
        return file.read()


def encode(documents: DataFrame, model: bytes, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, pieces)``: the piece ids of each whole text.

    A null text has null pieces, an empty one none; repeated rows stay.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pieces.encode(part.column("text").to_pylist())],
                                                 names=["doc_id", "pieces"])

    rows = pick(documents, doc_id=id_column, text=text).withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(run, "doc_id long, pieces array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, pieces, text)``: the texts that ``encode`` was given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                ids = part.column("pieces")
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pieces.decode(ids)],
                                                 names=["doc_id", "pieces", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id long, pieces array<int>, text string")


def encoded_corpus(documents: DataFrame, model: str | None = None) -> DataFrame:
    """Piece ids of every document, with a digest of the text that they decode to."""
    content = read_model(model or default_model())
    return (decode(encode(documents, content), content)
            .select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
                    F.sha2("text", 256).alias("text_sha256")))
