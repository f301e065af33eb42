"""Near-duplicate documents by weighted MinHash of their word shingles.

A document is the multiset of its five-word shingles.  Every shingle owns a
fixed random process of points in the plane of time and weight, built from one
Poisson process for each weight interval (0, 1], (1, 2], (2, 4], (4, 8] ...; a
document sees the points below the shingle's count in it.  Each point falls on
one of the signature's registers, which keeps its earliest point.  Two
documents agree on a register with the probability of their weighted Jaccard
similarity, whatever the counts, at a cost that hardly depends on them.

Signatures are cut into bands.  Documents that share a band are compared with
the most central document of that band by exact multiset overlap, and linked
documents form a class.  Where a band still holds several classes, all of its
documents of different classes are compared.  In large bands this begins with
counts of shingles by hash, which show for most pairs that they cannot be
similar; the texts decide about the others.  So every pair that shares a band
is settled, however large the band is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.components import components
from staffline.llm.frames import pick, store, text_key, unused
from staffline.llm.hashing import WordHashes, mix, shingles

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 32
ROWS = 6
#: In bands of up to so many documents texts are compared at once, in larger ones the shingle counts come first.
SMALL_BAND = 16
#: Large bands are cut into blocks of about so many documents, and each pair of blocks is a group of its own.
BLOCK = 4000
#: Shingles are counted by hash in so many cells.
CELLS = 248

_WORD = re.compile(r"\w+")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 100_000


def words(text: str) -> list[str]:
    """Lower-case runs of letters, digits and underscores."""
    return _WORD.findall(text.lower())


def signatures(keys: np.ndarray, counts: np.ndarray, owner: np.ndarray, documents: int, size: int) -> np.ndarray:
    """Weighted MinHash registers for each document: the earliest point seen by each, as its bits.

    ``keys`` and ``counts`` are the distinct shingles of document ``owner``.
    All points up to a time horizon are drawn; documents with a register still
    empty then are drawn again up to twice the horizon.
    """
    best = np.full(documents * size, np.inf)
    weight = np.bincount(owner, counts, documents)
    horizon = size * (np.log(size) + 4) / np.maximum(weight, 1)
    todo = np.ones(len(keys), bool)
    while todo.any():
        key, count, own = keys[todo], counts[todo], owner[todo]
        # One process for each interval (low, high] of weights that the count reaches into.
        levels = np.ceil(np.log2(count)).astype(np.int64) + 1
        at = np.repeat(np.arange(len(key)), levels)
        level = np.arange(len(at)) - np.repeat(np.cumsum(levels) - levels, levels)
        low = np.where(level == 0, 0, 2 ** np.maximum(level - 1, 0))
        width = np.maximum(low, 1)
        seed, above, own = mix(key[at] + level.astype(np.uint64) * _STEP), count[at] - low, own[at]
        time = np.zeros(len(at))
        while len(seed):
            seed = seed + _STEP
            draw = mix(seed)
            time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / width
            alive = time <= horizon[own]
            seed, above, own, width, time, draw = (x[alive] for x in (seed, above, own, width, time, draw))
            place = mix(draw)
            register = (place % np.uint64(size)).astype(np.int64)
            height = (place >> np.uint64(32)).astype(np.int64) % width
            seen = height < above
            np.minimum.at(best, own[seen] * size + register[seen], time[seen])
        empty = np.isinf(best.reshape(documents, size)).any(axis=1) & (weight > 0)
        todo = empty[owner]
        horizon = np.where(empty, 2 * horizon, horizon)
    return best.view(np.uint64).reshape(documents, size)


def _band_hashes(registers: np.ndarray, bands: int) -> np.ndarray:
    rows = registers.reshape(len(registers), bands, -1)
    value = np.tile(np.arange(1, bands + 1, dtype=np.uint64) * _STEP, (len(registers), 1))
    for i in range(rows.shape[2]):
        value = mix(value ^ rows[:, :, i]) + _STEP
    return value.view(np.int64)


def _register_bytes(keys: np.ndarray, counts: np.ndarray, owner: np.ndarray, documents: int) -> list[bytes]:
    """For each document its number of shingles, in eight bytes, and how many fall into each cell, 255 at most."""
    cell = owner * CELLS + (keys % np.uint64(CELLS)).astype(np.int64)
    cells = np.minimum(np.bincount(cell, counts, documents * CELLS), 255).astype(np.uint8).reshape(documents, CELLS)
    sizes = np.bincount(owner, counts, documents).astype("<i8")
    return [size.tobytes() + row.tobytes() for size, row in zip(sizes, cells, strict=True)]


def _sketch(bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = WordHashes()
        for batch in batches:
            texts = batch.column("text")
            start = 0
            while start < batch.num_rows:
                keys, counts, sizes = [], [], []
                end, held = start, 0
                while end < batch.num_rows and held < _CHUNK:
                    hashes = shingles(words_of.of(words(texts[end].as_py() or "")), SHINGLE_WORDS)
                    key, count = np.unique(hashes, return_counts=True)
                    keys.append(key), counts.append(count), sizes.append(len(key))
                    held += len(key)
                    end += 1
                owner = np.repeat(np.arange(end - start), sizes)
                keys, counts = np.concatenate(keys), np.concatenate(counts)
                hashes = _band_hashes(signatures(keys, counts, owner, end - start, bands * rows), bands)
                short = pa.array(_register_bytes(keys, counts, owner, end - start), pa.binary())
                part = batch.slice(start, end - start)
                lists = pa.array([row if size else None for row, size in zip(hashes, sizes, strict=True)],
                                 pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_key"), lists, short],
                                                 names=["doc_id", "text_key", "bands", "registers"])
                start = end
    return run


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose shingle multisets have an overlap of SIMILARITY or more."""
    words_of, held = WordHashes(), {}

    def bag(node: int, text: str) -> tuple[np.ndarray, np.ndarray]:
        if node not in held:
            if len(held) > 100:
                held.clear()
            held[node] = np.unique(shingles(words_of.of(words(text)), SHINGLE_WORDS), return_counts=True)
        return held[node]

    for batch in batches:
        keep = []
        a, b, text_a, text_b = (batch.column(c) for c in ("a", "b", "text_a", "text_b"))
        for i in range(batch.num_rows):
            (x, n), (y, m) = bag(a[i].as_py(), text_a[i].as_py()), bag(b[i].as_py(), text_b[i].as_py())
            _, at_x, at_y = np.intersect1d(x, y, assume_unique=True, return_indices=True)
            shared = np.minimum(n[at_x], m[at_y]).sum()
            keep.append(bool(shared >= SIMILARITY * (n.sum() + m.sum() - shared)))
        yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _bodies(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``(node, text)``, one text for each node.

    Both sides grow with the corpus, so this is a join by shuffle at any size;
    the document's id keeps the copies of one text from meeting in one task.
    """
    wanted = nodes.select("node", "text_key", F.col("doc_id").alias("first_id")).hint("shuffle_merge")
    found = texts.join(wanted, (texts["text_key"] == wanted["text_key"]) & texts["doc_id"].eqNullSafe(wanted["first_id"]))
    return found.dropDuplicates(["node"]).select("node", "text")


def _verify(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of nodes that are similar."""
    left = bodies.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = bodies.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(_overlaps, "a long, b long")


def _pairs(left: str, right: str) -> list[Column]:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def _shared(nodes: DataFrame) -> DataFrame:
    """``(node, company, bands)``: the bands that a node shares, and how many nodes they hold in all."""
    each = nodes.select("node", F.explode("bands").alias("band"))
    full = each.groupBy("band").agg(F.count("*").alias("found")).where("found > 1")
    return each.join(full, "band").groupBy("node").agg(F.sum("found").alias("company"), F.collect_list("band").alias("bands"))


def _mixed(members: DataFrame) -> DataFrame:
    """The members of bands that hold several classes, with the size of their band and its largest class."""
    classes_ = members.groupBy("band", "component").agg(F.count("*").alias("size"))
    bands = (classes_.groupBy("band").agg(F.sum("size").alias("found"), F.max("size").alias("most"), F.max_by("component", F.struct("size", "component")).alias("main"))
             .where("found > most"))
    return members.join(bands, "band")


def _possible(left: pa.Table, right: pa.Table) -> pa.Table:
    """The pairs of different classes whose shingle counts leave room for SIMILARITY."""
    def unpacked(table: pa.Table) -> tuple[np.ndarray, ...]:
        packed = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint8).reshape(table.num_rows, -1)
        return (table.column("node").to_numpy(), table.column("component").to_numpy(),
                np.ascontiguousarray(packed[:, :8]).view("<i8")[:, 0], packed[:, 8:])

    found = [np.zeros((0, 2), np.int64)]
    if left.num_rows and right.num_rows:
        nodes, components_, sizes, cells = unpacked(right)
        for node, component, size, own in zip(*unpacked(left), strict=True):
            # Similar texts differ in at most this many shingles, and in no fewer than their counts do.
            room = (1 - SIMILARITY) / (1 + SIMILARITY) * (sizes + size) + 1e-6
            at = np.flatnonzero((components_ != component) & (np.abs(sizes - size) <= room))
            apart = (np.maximum(cells[at], own) - np.minimum(cells[at], own)).sum(axis=1, dtype=np.int64)
            other = nodes[at[apart <= room[at]]]
            found.append(np.stack([np.minimum(other, node), np.maximum(other, node)], axis=1))
    a, b = np.concatenate(found).T
    return pa.table({"a": a, "b": b})


def _blockwise(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of different classes in large bands that may be similar.

    The largest class of a band is not compared with itself, so a few others beside it cost little.
    """
    main_parts, parts = F.ceil(F.col("most") / BLOCK), F.ceil((F.col("found") - F.col("most")) / BLOCK)
    part = F.when(F.col("component") == F.col("main"), -1 - F.pmod(F.xxhash64("node"), main_parts)).otherwise(F.pmod(F.xxhash64("node"), parts))
    places = members.select("node", "component", F.struct("band", part.alias("part"), main_parts.alias("main_parts"), parts.alias("parts")).alias("place"))
    # The counts are joined once for each text, not for each of its bands.
    each = (places.groupBy("node", "component").agg(F.collect_list("place").alias("places")).join(nodes.select("node", "registers"), "node")
            .select("node", "component", "registers", F.inline("places")))
    rows = ["band", "first", "second", "node", "component", "registers"]
    left = (each.where("part >= 0").withColumn("first", F.col("part"))
            .withColumn("second", F.explode(F.concat(F.sequence(-F.col("main_parts"), F.lit(-1).cast("long")), F.sequence("part", F.col("parts") - 1)))))
    right = (each.withColumn("second", F.col("part"))
             .withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("part") < 0, F.col("parts") - 1).otherwise(F.col("part"))))))
    key = ["band", "first", "second"]
    return (left.select(*rows).groupBy(*key).cogroup(right.select(*rows).toDF(*rows).groupBy(*key))
            .applyInArrow(_possible, "a long, b long"))


def _components(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes that are similar to another one."""
    shared = store(_shared(nodes), "near_shared")
    bodies = store(_bodies(nodes.join(shared.select("node"), "node"), texts), "near_texts")
    each = shared.select("node", "company", F.explode("bands").alias("band"))
    # The centre of a band shares the most company over all its bands.
    centres = store(each.groupBy("band").agg(F.max_by("node", F.struct("company", "node")).alias("centre")), "near_centres")
    links = store(_verify(each.join(centres, "band").where("node != centre").select(*_pairs("node", "centre")).distinct(),
                          bodies), "near_links")
    grouped = store(components(links), "near_components")
    # A centre has met its whole band; the others of its class have not, and stay to meet the other classes.
    left = (shared.join(grouped, "node", "left").select("node", F.coalesce("component", "node").alias("component"), F.explode("bands").alias("band"))
            .join(centres, "band").where("node != centre").drop("centre"))
    open_ = store(_mixed(left), "near_open")
    small = open_.where(F.col("found") <= SMALL_BAND)
    other = small.select("band", F.col("node").alias("other"), F.col("component").alias("other_component"))
    pairs = (small.join(other, "band").where("node < other and component != other_component").select(*_pairs("node", "other"))
             .union(_blockwise(open_.where(F.col("found") > SMALL_BAND), nodes)))
    found = store(_verify(store(pairs.distinct(), "near_pairs"), bodies), "near_links")
    return grouped if found.isEmpty() else store(components(links.union(found)), "near_components")


def classes(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text_key, class_id)`` for every document; similar documents share a class.

    ``class_id`` is the smallest document id of the class.  Equal texts are one
    class, blank texts too.  A null text is a class of its own, under its
    document's id.  Texts of fewer than five words are one shingle.
    """
    texts = (pick(documents, doc_id=id_column, text=text).withColumn("doc_id", F.col("doc_id").cast("long"))
             .withColumn("text_key", text_key(F.col("text"))))
    sketches = store(texts.mapInArrow(_sketch(BANDS, ROWS), "doc_id long, text_key binary, bands array<long>, registers binary"),
                     "near_sketches")
    distinct = (sketches.where("text_key is not null").groupBy("text_key")
                .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"),
                     F.first("registers").alias("registers")))
    nodes = store(distinct.withColumn("node", F.monotonically_increasing_id()), "near_nodes")
    grouped = _components(nodes.where("bands is not null"), texts)
    labelled = nodes.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = labelled.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    known = store(labelled.join(named, "component").select("text_key", "class_id"), "near_known")
    return (sketches.select("doc_id", "text_key").join(known, "text_key", "left")
            .withColumn("class_id", F.when(F.col("text_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))))


def keep_one(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, the one with the smallest id; all columns stay.

    Of repeated rows (same id and text) one stays; null texts all stay.
    """
    found = classes(documents, id_column, text)
    # Of equal texts the smallest id is the first; of a class, the text whose first id is the smallest.
    texts = found.where("text_key is not null").groupBy("text_key", "class_id").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    best = store(texts.groupBy("class_id").agg(F.min_by(F.struct("text_key", "doc_id", "copies"),
                                                        F.struct("doc_id", "text_key")).alias("best"))
                 .select("best.*"), "near_best")
    key, kept_key, kept_id, copies = (unused(documents, c) for c in ("text_key", "kept_key", "kept_id", "copies"))
    names = best.select(F.col("text_key").alias(kept_key), F.col("doc_id").alias(kept_id), F.col("copies").alias(copies))
    marked = documents.withColumn(key, text_key(F.col(f"`{text}`")))
    kept = marked.join(names, (F.col(key) == F.col(kept_key))
                       & F.col(f"`{id_column}`").cast("long").eqNullSafe(F.col(kept_id)))
    single = kept.where(F.col(copies) == 1)
    repeated = kept.where(F.col(copies) > 1).dropDuplicates([key])
    return (single.union(repeated).select(*[f"`{c}`" for c in documents.columns])
            .union(documents.where(F.col(f"`{text}`").isNull())))
