"""Language-model scoring with a weighted backoff automaton.

The model holds every word, pair and triple of the training texts.  A state is
a context of two words; an arc for each word seen after it carries the smoothed
probability, and a failure arc leads to the next shorter context at the price
of the backoff weight.  A context weighs its own counts against PRIOR
occurrences spread as the shorter context has it, so both weights follow from
counts alone.

The automaton grows with the corpus, so no task holds it whole.  Texts are
split into words once and packed into blocks.  Each block asks for the counts of
the n-grams that it uses, each once, and says how often its training texts have
them.  The requests are grouped by n-gram, added up and answered, and every
block walks its texts over the part of the automaton that it got back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.frames import pick, store
from staffline.llm.hashing import mix

#: How many occurrences the shorter context is worth after one word and after two.
PRIOR = (100.0, 5.0)
#: The end of a text, as a word, and what stands twice before its first; no word holds white space.
END, START = b"\n", b" "
#: Characters in a block of texts, and in the texts whose n-grams of one length a group adds up.
BLOCK, SHARE = 12_000_000, 12_000_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_STEP, _ONE = np.uint64(0x9E3779B97F4A7C15), np.uint64(1)
_ASKED = pa.schema({"block": pa.int64(), "length": pa.int32(), "part": pa.int32(), "n": pa.int64(), "ngrams": pa.binary(), "times": pa.binary()})


def words(text: str | None) -> list[bytes]:
    """Lower-case (A-Z) words between white space, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers, first bytes together, since these hardly differ and so take little room."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]


def _hashes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def _blocks(size: int):
    """Packs texts of about ``size`` characters into one row: the hash of each distinct word, and the text as their numbers."""
    def packed(ids: list, held: list, sizes: list, tokens: list, chars: int) -> pa.RecordBatch:
        coded = pa.array(tokens, pa.large_binary()).dictionary_encode()
        row = {"doc_ids": pa.array([ids], pa.list_(pa.int64())), "held_out": pa.array([held], pa.list_(pa.bool_())),
               "sizes": pa.array([sizes], pa.list_(pa.int32())), "words": pa.array([_pack(_hashes(coded.dictionary.to_pylist()))], pa.binary()),
               "tokens": pa.array([_pack(coded.indices.to_numpy())], pa.binary()), "chars": pa.array([chars], pa.int64())}
        return pa.RecordBatch.from_pydict(row)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, sizes, tokens, chars = [], [], [], [], 0
        for batch in batches:
            for doc_id, out, text in zip(*(batch.column(c) for c in ("doc_id", "held_out", "text")), strict=True):
                text = text.as_py() or ""
                found = words(text)
                tokens += (START, START, *found, END)
                ids.append(doc_id.as_py()), held.append(out.as_py()), sizes.append(len(found) + 3)
                chars += len(text) + 10
                if chars >= size:
                    yield packed(ids, held, sizes, tokens, chars)
                    ids, held, sizes, tokens, chars = [], [], [], [], 0
        if ids:
            yield packed(ids, held, sizes, tokens, chars)
    return run


def _ngrams(block: dict) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the words, pairs and triples that end at each place, and the text of each place.

    A text has a place for its start, for each word and for its end.  Hashes have 63 bits.
    """
    one = _unpack(block["words"], "<u8")[_unpack(block["tokens"], "<i4")]
    two = mix(mix(np.roll(one, 1) + _STEP) + one)
    three = mix(mix(np.roll(two, 1) + _STEP) + one)
    sizes = np.array(block["sizes"], int)
    inside = np.ones(len(one), bool)
    inside[np.cumsum(sizes) - sizes] = False
    return [keys[inside] >> _ONE for keys in (one, two, three)], np.repeat(np.arange(len(sizes)), sizes - 1)


def _ask(parts: int):
    """For each block the n-grams of its texts, by the range of hashes that is added up together."""
    limits = np.array([(i << 63) // parts for i in range(1, parts)], np.uint64)

    def asked(block: dict) -> Iterator[dict]:
        ngrams, owner = _ngrams(block)
        trained = ~np.array(block["held_out"], bool)[owner]
        for length, keys in enumerate(ngrams, 1):
            # The last bit says whether an occurrence counts.
            keys = np.sort(keys << _ONE | trained)
            first = np.flatnonzero(np.append(True, np.diff(keys >> _ONE) > 0))
            times, keys = np.add.reduceat(keys & _ONE, first).astype("<u4"), keys[first] >> _ONE
            ends = [0, *np.searchsorted(keys, limits).tolist(), len(keys)]
            for part, (start, end) in enumerate(zip(ends, ends[1:], strict=False)):
                if start < end:
                    yield {"block": block["block"], "length": length, "part": part, "n": end - start,
                           "ngrams": _pack(np.diff(keys[start:end], prepend=np.uint64(0))), "times": _pack(times[start:end])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist(list(asked(batch.slice(i, 1).to_pylist()[0])), _ASKED)
    return run


def _answer(rows: pa.Table) -> pa.Table:
    """How often the training texts of all blocks have each n-gram; of words also the sum and how many there are."""
    keys = np.concatenate([np.cumsum(_unpack(asked.as_py(), "<u8")) for asked in rows.column("ngrams")])
    times = np.concatenate([_unpack(asked.as_py(), "<u4") for asked in rows.column("times")])
    distinct, at = np.unique(keys, return_inverse=True)
    totals = np.bincount(at, times, len(distinct)).astype("<u4")
    words_ = totals[distinct != _hashes([START])[0] >> _ONE] if rows.column("length")[0].as_py() == 1 else totals[:0]
    first = np.arange(rows.num_rows) == 0
    counts = np.split(totals[at], np.cumsum(rows.column("n").to_numpy())[:-1])
    return pa.table({"block": rows.column("block"), "length": rows.column("length"), "part": rows.column("part"),
                     "counts": pa.array(map(_pack, counts), pa.binary()),
                     "tokens": first * words_.sum(dtype=np.int64), "words": first * np.count_nonzero(words_)})


def _walk(tokens: int, distinct: int):
    """Scores the texts of a block with the counts that it asked for."""
    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = rows.to_pylist()[0]
        ngrams, owner = _ngrams(block)
        # Part by part, the answers are in the order of the hashes.
        found = [[], [], []]
        for answer in answers.sort_by("part").select(["length", "counts"]).to_pylist():
            found[answer["length"] - 1].append(_unpack(answer["counts"], "<u4"))
        count, pair, triple = (np.concatenate(counts)[np.unique(keys, return_inverse=True)[1]] for counts, keys in zip(found, ngrams, strict=True))
        # The state before a word is what ended at the place before; a text's first place is its start.
        at = np.flatnonzero(np.diff(owner, prepend=-1) == 0)
        owner, size, texts = owner[at], tokens + distinct + 1, len(block["sizes"])
        chance = base = (count[at] + 1) / size
        for prior, arc, context in zip(PRIOR, (pair, triple), (count, pair), strict=True):
            chance = (arc[at] + prior * chance) / (context[at - 1] + prior)

        def sums(values: np.ndarray) -> np.ndarray:
            return np.bincount(owner, values, texts)

        return pa.table({"doc_id": pa.array(block["doc_ids"], pa.int64()), "held_out": pa.array(block["held_out"], pa.bool_()),
                         "n_tokens": np.bincount(owner, minlength=texts), "n_known": sums(count[at] > 0).astype(np.int64),
                         "train_tokens": np.full(texts, tokens, np.int64), "base_score": sums(np.log10(base)), "score": sums(np.log10(chance))})
    return run


def held_out(identity: Column) -> Column:
    """One document in seven is kept from training, by its id; a null id is trained on."""
    return F.crc32(F.coalesce(identity.cast("string"), F.lit(""))) % 7 == 2


def score_corpus(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores every document with a model of those that are not held out.

    ``base_score`` is the log10 probability under single-word frequencies with
    add-one smoothing, ``score`` under the automaton.  Both count the end of
    the text.  A null text is empty; repeated rows count, and are scored, each.
    """
    texts = (pick(documents, doc_id=id_column, text=text).withColumn("doc_id", F.col("doc_id").cast("long"))
             .withColumn("held_out", held_out(F.col("doc_id"))))
    packed = texts.mapInArrow(_blocks(BLOCK), "doc_ids array<long>, held_out array<boolean>, sizes array<int>, words binary, tokens binary, chars long")
    blocks = store(packed.withColumn("block", F.monotonically_increasing_id()), "lm_blocks")
    parts = blocks.agg(F.coalesce(F.sum("chars"), F.lit(0))).first()[0] // SHARE + 1
    asked = blocks.mapInArrow(_ask(parts), "block long, length int, part int, n long, ngrams binary, times binary")
    answers = store(asked.groupBy("length", "part").applyInArrow(
        _answer, "block long, length int, part int, counts binary, tokens long, words long"), "lm_counts")
    tokens, distinct = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    return blocks.groupBy("block").cogroup(answers.select("block", "length", "part", "counts").groupBy("block")).applyInArrow(
        _walk(tokens, distinct),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
