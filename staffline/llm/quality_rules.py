"""Quality rules: text statistics and line frequency across documents.

A line that recurs over a host's documents is page furniture, not prose.  Lines
are normalised and hashed, distinct documents are counted per host and line,
lines above the limit are removed, and a document that loses most of its words
with them is rejected, as are documents that are too short or repeat themselves.

Copies of one document must not turn its own prose into furniture.  Documents
are therefore told apart by a sketch of their content, the smallest hash of
their three-word windows, which copies and near copies nearly always share.
Pages that are mostly furniture share it too.  Where different texts have the
same sketch, what most of them have in common is set aside, and a text that still
has whole passages of its own gets a sketch of these, until no text is left that
could be told apart.  The few changed words of a near copy are no passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.frames import pick, store, text_key, unused
from staffline.llm.hashing import WordHashes, shingles

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line is furniture if at least so many distinct documents of its host have it, and so large a share of them.
MIN_LINE_DOCUMENTS = 20
MIN_LINE_SHARE = 0.05
#: A document that keeps a smaller share of its words without such lines is rejected.
MIN_WORDS_LEFT = 0.5
#: A changed word changes three windows in a row; so many in a row are a passage of a text's own.
PASSAGE_WINDOWS = 12
#: What a group of texts has in common is sent out once for about so many of them.
TEXTS_TOGETHER = 1000
#: Texts to be read again are marked in so many bits.
MARKS = 2 ** 26

SYMBOLS = "#*$%&|<>"
_SPACES = b" \t\n\x0b\x0c\r"
_ROWS = 500
_DIGITS = re.compile(rb"[0-9]+")

WINDOWS = "host string, text_key binary, sketch long, windows array<long>"
FEATURES = ("doc_id long, host string, text_key binary, sketch long, n_words long, word_chars long, "
            "n_symbols long, n_dup_lines long, n_repeat_words long, lines array<long>, line_words array<int>")


def normal_line(line: bytes) -> bytes:
    """Lower case (A-Z), single spaces, and 0 for each run of digits."""
    return _DIGITS.sub(b"0", b" ".join(line.lower().split()))


def _statistics(text: str, words_of: WordHashes) -> tuple:
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    windows = shingles(words_of.of(words), 3) if n >= 3 else np.zeros(0, np.uint64)
    repeated = 0
    if len(windows):
        _, index, counts = np.unique(windows, return_inverse=True, return_counts=True)
        again = counts[index] > 1
        covered = np.zeros(n, bool)
        for i in range(3):
            covered[i:i + len(again)] |= again
        repeated = int(covered.sum())
    lines = data.split(b"\n")
    sizes = [len(line.split()) for line in lines]
    hashes = [xxhash.xxh3_64_intdigest(normal_line(line)) if size else 0 for line, size in zip(lines, sizes, strict=True)]
    filled = [line for line, size in zip(lines, sizes, strict=True) if size]
    sketch = windows.min() if len(windows) else np.uint64(xxhash.xxh3_64_intdigest(b" ".join(words)))
    return (int(sketch.astype(np.int64)), n, len(text) - sum(text.count(c) for c in " \t\n\x0b\x0c\r"),
            sum(text.count(c) for c in SYMBOLS), len(filled) - len(set(filled)), repeated,
            np.array(hashes, np.uint64).astype(np.int64), np.array(sizes, np.int32))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words_of = WordHashes()
    for batch in (whole.slice(at, _ROWS) for whole in batches for at in range(0, whole.num_rows, _ROWS)):
        rows = [_statistics(text or "", words_of) for text in batch.column("text").to_pylist()]
        columns = list(zip(*rows, strict=True)) or [[] for _ in range(8)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), batch.column("host"), batch.column("text_key")]
            + [pa.array(c, pa.int64()) for c in columns[:6]]
            + [pa.array(columns[6], pa.list_(pa.int64())), pa.array(columns[7], pa.list_(pa.int32()))],
            names=["doc_id", "host", "text_key", "sketch", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                   "n_repeat_words", "lines", "line_words"])


def _narrow(documents: DataFrame, id_column: str, text: str, host: str) -> DataFrame:
    return (pick(documents, doc_id=id_column, host=host, text=text)
            .withColumn("doc_id", F.col("doc_id").cast("long"))
            .withColumn("text_key", text_key(F.coalesce("text", F.lit("")))))


def features(documents: DataFrame, id_column: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Per document: word and line statistics, its content sketch and its hashed lines."""
    return _narrow(documents, id_column, text, host).mapInArrow(_features, FEATURES)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of each text's three-word windows, in order."""
    words_of = WordHashes()
    for batch in (whole.slice(at, _ROWS) for whole in batches for at in range(0, whole.num_rows, _ROWS)):
        found = [shingles(words_of.of((text or "").encode("utf-8", "surrogatepass").split()), 3).view(np.int64)
                 for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("host", "text_key", "sketch")),
                                          pa.array(found, pa.list_(pa.int64()))], names=["host", "text_key", "sketch", "windows"])


def _own_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts with passages outside ``usual``, with a sketch of these; all other windows become 0."""
    for batch in (whole.slice(at, _ROWS) for whole in batches for at in range(0, whole.num_rows, _ROWS)):
        at, sketches, left = [], [], []
        for i, (windows, usual) in enumerate(zip(batch.column("windows"), batch.column("usual"), strict=True)):
            windows = windows.values.to_numpy()
            own = (windows != 0) & ~np.isin(windows, usual.values.to_numpy())
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False))
            lengths = edges[1::2] - edges[::2]
            own[own] = np.repeat(lengths >= PASSAGE_WINDOWS, lengths)
            if own.any():
                at.append(i)
                sketches.append(int(windows[own].view(np.uint64).min().astype(np.int64)))
                left.append(np.where(own, windows, 0))
        some = batch.select(["host", "text_key"]).take(pa.array(at, pa.int64()))
        yield pa.RecordBatch.from_arrays([*some.columns, pa.array(sketches, pa.int64()), pa.array(left, pa.list_(pa.int64()))],
                                         names=["host", "text_key", "sketch", "windows"])


def _marked(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts that may be among ``wanted``, so that few others are shuffled.

    Bitmaps of MARKS bits in all, 8 MB at most, go to every task; the join that follows is exact.
    """
    place = lambda *key: F.pmod(F.xxhash64(*key), F.lit(MARKS))
    marks = (wanted.select(place("wanted", "first_id").alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("marks")))
    bit = F.bitmap_bit_position(place("text_key", "doc_id")).cast("int")
    byte = F.conv(F.hex(F.substring("marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.join(F.broadcast(marks), F.bitmap_bucket_number(place("text_key", "doc_id")) == F.col("bucket"))
            .where(byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0).drop("bucket", "marks"))


def _shared_sketches(facts: DataFrame, texts: DataFrame) -> DataFrame:
    """The windows of every text that has lines in question, and its sketch in common with another such text of its host."""
    # Only lines that enough different texts have can be furniture, however these are told apart.
    lines = store(furniture(facts.withColumn("sketch", F.xxhash64("text_key")), min_share=0), "quality_candidates")
    each = store(facts.groupBy(F.coalesce("host", F.lit("")).alias("host"), "sketch", "text_key").agg(F.min("doc_id").alias("first_id"))
                 .join(losses(facts, lines), ["host", "text_key"], "left_semi"), "quality_concerned")
    several = each.groupBy("host", "sketch").agg(F.count("*").alias("texts")).where("texts > 1").drop("texts")
    wanted = store(each.join(several, ["host", "sketch"]).withColumnRenamed("text_key", "wanted"), "quality_shared")
    # The document's id keeps the copies of one text from meeting in one task.
    found = _marked(texts.drop("host"), wanted).join(wanted, (F.col("text_key") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    return found.dropDuplicates(["host", "text_key"]).select("host", "text_key", "sketch", "text").mapInArrow(_windows, WINDOWS)


def told_apart(facts: DataFrame, texts: DataFrame) -> DataFrame:
    """Host, text key, sketch and lines of every document, with sketches that tell furniture pages apart.

    Texts that have the same sketch lose what more than half of them contain; those
    with passages left get a sketch of these, and are compared again with the texts that share it.
    """
    group, found = F.xxhash64("host", "sketch").alias("group"), []
    alike = store(_shared_sketches(facts, texts), "quality_windows")
    while not alike.isEmpty():
        groups = store(alike.groupBy(group).agg(F.count("*").alias("texts")).where("texts > 1")
                       .withColumn("parts", F.ceil(F.col("texts") / TEXTS_TOGETHER)), "quality_groups")
        # Windows that most texts of a group have are at most twice as many as a text has on average.
        usual = (alike.select(group, F.explode(F.array_distinct("windows")).alias("window")).where("window != 0")
                 .groupBy("group", "window").agg(F.count("*").alias("times")).where("times > 1")
                 .join(groups, "group").where("2 * times > texts")
                 .groupBy("group", "parts").agg(F.collect_list("window").alias("usual"))
                 .select("group", "usual", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")))
        # There is at most one large group for each TEXTS_TOGETHER texts.
        large = F.broadcast(groups.where("parts > 1").select("group", "parts"))
        placed = (alike.withColumn("group", group).join(large, "group", "left")
                  .withColumn("part", F.pmod(F.xxhash64("text_key"), F.coalesce("parts", F.lit(1)))))
        alike = store(placed.join(usual, ["group", "part"]).select("host", "text_key", "windows", "usual")
                      .mapInArrow(_own_passages, WINDOWS), "quality_windows")
        found.append(alike.select("host", "text_key", F.struct(F.lit(len(found)).alias("pass"), "sketch").alias("own")))
    lines = facts.select(F.coalesce("host", F.lit("")).alias("host"), "text_key", "sketch", "lines")
    if not found:
        return lines
    last = store(reduce(DataFrame.union, found).groupBy("host", "text_key").agg(F.max("own")["sketch"].alias("own")), "quality_own")
    return lines.join(last, ["host", "text_key"], "left").withColumn("sketch", F.coalesce("own", "sketch")).drop("own")


def furniture(facts: DataFrame, min_documents: int = MIN_LINE_DOCUMENTS, min_share: float = MIN_LINE_SHARE) -> DataFrame:
    """The (host, line) pairs in too many distinct documents of the host; a null host is a host."""
    host = F.coalesce("host", F.lit(""))
    lines = F.array_distinct(F.filter("lines", lambda h: h != 0))
    seen = facts.select(host.alias("host"), "sketch", F.explode(lines).alias("line")).distinct()
    sizes = facts.select(host.alias("host"), "sketch").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    counts = seen.groupBy("host", "line").agg(F.count("*").alias("found")).where(F.col("found") >= min_documents)
    return (counts.join(sizes, "host").where(F.col("found") >= min_share * F.col("documents"))
            .select("host", "line", "found"))


def losses(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Per host and text with furniture: where those lines stand and how many words they hold."""
    texts = (facts.select(F.coalesce("host", F.lit("")).alias("host"), "text_key", "lines", "line_words")
             .dropDuplicates(["host", "text_key"]))
    each = (texts.select("host", "text_key", "line_words", F.posexplode("lines").alias("at", "line"))
            .where("line != 0").withColumn("words", F.expr("line_words[at]")).drop("line_words"))
    return (each.join(lines.select("host", "line"), ["host", "line"]).groupBy("host", "text_key")
            .agg(F.sum("words").alias("lost"), F.collect_list("at").alias("removed")))


def verdicts(documents: DataFrame, id_column: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row per document with its statistics, its furniture lines and whether it is kept.

    A null or blank text has no words and fails; a null host is a host of its
    own; repeated rows each get the same verdict; no rows give no rows.
    """
    facts = store(features(documents, id_column, text, host), "quality_features")
    lines = store(furniture(told_apart(facts, _narrow(documents, id_column, text, host))), "quality_lines")
    lost = store(losses(facts, lines), "quality_losses").withColumnRenamed("host", "lost_host")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    return (facts.drop("lines", "line_words", "sketch")
            .join(lost.withColumnRenamed("text_key", "lost_key"),
                  (F.coalesce("host", F.lit("")) == F.col("lost_host")) & (F.col("text_key") == F.col("lost_key")), "left")
            .drop("lost_host", "lost_key")
            .withColumn("n_furniture_words", F.coalesce("lost", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= MIN_WORDS_LEFT * F.col("n_words"))))


def clean(documents: DataFrame, id_column: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """The documents that are kept, without their furniture lines; all columns stay."""
    judged = verdicts(documents, id_column, text, host)
    key, hosts, lines = (unused(documents, name) for name in ("text_key", "text_host", "furniture_at"))
    kept = store(judged.where("kept").select(F.col("text_key").alias(key), F.coalesce("host", F.lit("")).alias(hosts),
                                             F.col("removed").alias(lines)).dropDuplicates([key, hosts]), "quality_kept")
    body = F.col(f"`{text}`")
    marked = documents.withColumn(key, text_key(body)).withColumn(hosts, F.coalesce(F.col(f"`{host}`"), F.lit("")))
    rest = F.array_join(F.filter(F.split(body, "\n", -1), lambda line, at: ~F.array_contains(F.col(lines), at)), "\n")
    return (marked.join(kept, [key, hosts])
            .withColumn(text, F.when(F.col(lines).isNull(), body).otherwise(rest))
            .select(*[f"`{c}`" for c in documents.columns]))


def quality_report(documents: DataFrame) -> DataFrame:
    """Statistics and verdict of every document, without working columns."""
    return verdicts(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "n_furniture_words", "base_failed", "kept")
