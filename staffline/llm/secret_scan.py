"""Secret scans: fixed patterns, and character Markov models for the rest.

Three patterns find assigned values, access keys and long hexadecimal strings.
What they cannot name is found by its look: one first-order Markov model of
characters is trained on random strings, another on ordinary identifiers, and a
run of characters is a secret if it is much likelier under the first.
Everything is plain column expressions over whole texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.frames import pick, store, unused

#: Kind, pattern, the group that holds the value, and the value's least length.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Runs that the models judge.
RUN = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Nats per character by which the random model must be likelier.
MARGIN = 0.7
#: Share of the random model that is uniform, since its samples favour the alphabets of known patterns.
UNIFORM_SHARE = 0.5
#: How many pairs the character frequencies of ordinary identifiers weigh in each of their contexts.
PRIOR_PAIRS = 1000

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _places(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Where ``pattern`` matches, leftmost first and not overlapping, as code point offsets."""
    none = F.expr(f"cast(array() as {_SPANS})")
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    # The text between the matches gives their offsets.
    gaps = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(whole)), whole,
                      lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("length")))
    parts = F.zip_with(gaps, values, lambda at, value: F.struct(at["gap"].alias("gap"), at["length"].alias("length"),
                                                               value.alias("value")))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + part["length"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        part["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    found = F.filter(F.aggregate(parts, start, step)["spans"], lambda span: F.length(span["value"]) >= least)
    return F.when(text.rlike(pattern), found).otherwise(none)


def _scanned(texts: DataFrame, run: str) -> DataFrame:
    """Adds ``fixed``, the spans of the fixed patterns, and ``runs``, the spans of ``run`` that don't lie within one of them."""
    kinds = {kind: _places(F.col("text"), kind, rank, *rest) for rank, (kind, *rest) in enumerate(PATTERNS)}
    placed = texts.withColumns(kinds | {"runs": _places(F.col("text"), "random", len(PATTERNS), run, 0, 1)})
    apart = F.filter("runs", lambda r: ~F.exists("fixed", lambda f: (f["start"] <= r["start"]) & (r["end"] <= f["end"])))
    return placed.withColumn("fixed", F.array_sort(F.concat(*kinds))).drop(*kinds).withColumn("runs", apart)


def labelled_samples(texts: DataFrame) -> DataFrame:
    """``(value, secret, times)``: what the fixed patterns caught, and the ordinary identifiers around it.

    An identifier is ordinary if each of its parts between underscores recurs
    in other texts, and counts once.  Random strings and encoded data don't
    recur, so they teach the ordinary model nothing, however many there are.
    """
    beside = F.filter("runs", lambda r: ~F.exists("fixed", lambda f: (f["start"] < r["end"]) & (r["start"] < f["end"])))
    found = _scanned(texts, "[A-Za-z0-9_]{12,}").select(F.xxhash64("text").alias("within"), F.explode(F.concat(
        F.transform("fixed", lambda s: F.struct(s["value"].alias("value"), F.lit(True).alias("secret"))),
        F.transform(beside, lambda s: F.struct(s["value"].alias("value"), F.lit(False).alias("secret"))))).alias("s"))
    seen = store(found.groupBy("s.value", "s.secret").agg(
        F.count("*").alias("times"), F.min("within").alias("low"), F.max("within").alias("high")), "secret_samples")
    each = seen.where("not secret").select("value", "low", "high", F.explode(F.array_distinct(F.split("value", "_+"))).alias("part"))
    once = each.where("part != ''").groupBy("part").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low = high")
    odd = each.join(once.select("part"), "part").select("value").distinct()
    ordinary = seen.where("not secret").join(odd, "value", "left_anti")
    return (seen.where("secret").select("value", "secret", "times")
            .union(ordinary.select("value", "secret", F.lit(1).cast("long"))))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each pair of characters of ALPHABET.

    Only the pair counts, at most two for each pair, reach the driver.  Without
    samples of a kind its model is uniform.
    """
    steps = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring(F.col("value"), i, F.lit(2)))
    pairs = samples.where(F.length("value") > 1).select("secret", "times", F.explode(steps).alias("pair"))
    size = len(ALPHABET)
    counts = {label: [[0] * size for _ in range(size)] for label in (True, False)}
    for secret, pair, count in pairs.groupBy("secret", "pair").agg(F.sum("times")).collect():
        if pair[0] in ALPHABET and pair[1] in ALPHABET:
            counts[secret][ALPHABET.index(pair[0])][ALPHABET.index(pair[1])] = count
    # Pairs that ordinary identifiers never showed are judged by how common their second character is.
    common = [sum(row[i] for row in counts[False]) + 0.5 for i in range(size)]
    common = [c / sum(common) for c in common]
    ratios = []
    for random, ordinary in zip(counts[True], counts[False], strict=True):
        total_random, total_ordinary = sum(random) + size, sum(ordinary) + PRIOR_PAIRS
        for r, o, c in zip(random, ordinary, common, strict=True):
            likely = UNIFORM_SHARE / size + (1 - UNIFORM_SHARE) * (r + 1) / total_random
            ratios.append(math.log(likely / ((o + PRIOR_PAIRS * c) / total_ordinary)))
    return ratios


def likelihood_ratio(value: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair of ``value``."""
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in model)), ",").cast("array<double>")
    place = lambda i: F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1))) - 1
    steps = F.sequence(F.lit(1), F.length(value) - 1)
    total = F.aggregate(steps, F.lit(0.0), lambda sum_, i: sum_ + F.get(table, place(i) * len(ALPHABET) + place(i + 1)))
    return total / (F.length(value) - 1)


def scan(documents: DataFrame, model: list[float], text: str = "text", spans: str = "spans") -> DataFrame:
    """Adds ``spans``: start, end (exclusive), kind and value of each secret, by start and then kind.

    Kinds are those of PATTERNS and ``random`` for what the models find, which may
    reach beyond a fixed pattern within it;
    a null text has no secrets.  An existing column of that name is replaced.
    """
    row, body = unused(documents, "row"), F.coalesce(F.col(f"`{text}`"), F.lit(""))
    found = _scanned(documents.select(F.struct(*[f"`{c}`" for c in documents.columns]).alias(row), body.alias("text")), RUN)
    random = F.filter("runs", lambda r: likelihood_ratio(r["value"], model) > MARGIN)
    every = F.transform(F.array_sort(F.concat("fixed", random)),
                        lambda s: F.struct(s["start"], s["end"], s["kind"], s["value"]))
    return found.select(*[F.col(row)[c].alias(c) for c in documents.columns if c != spans], every.alias(spans))


def redact(documents: DataFrame, model: list[float], text: str = "text") -> DataFrame:
    """Each secret in the texts gives way to ``[secret]``; all other columns stay."""
    spans, body = unused(documents, "secret_spans"), F.col(f"`{text}`")

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        before = F.substring(body, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], before, F.lit("[secret]"))).otherwise(state["out"]).alias("out"))

    clean = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda state: F.concat(state["out"], F.substring(body, state["at"] + 1, F.length(body))))
    found = scan(documents, model, text, spans)
    return (found.withColumn(text, F.when(F.size(spans) > 0, clean).otherwise(body))
            .select(*[f"`{c}`" for c in documents.columns]))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: how often each fixed pattern matched, a digest of those spans, and all spans."""
    texts = pick(documents, doc_id=id_column, text=text)
    found = scan(texts, train(labelled_samples(texts)))
    fixed = F.filter("spans", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), count("assign").alias("n_assign"),
                        count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
