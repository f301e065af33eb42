"""Message screening: decode topic records and flag reserved words.

A record's value is UTF-8 JSON ``{"sender", "receiver", "message"}``; its
timestamp is the only time a message has.  A message is flagged when one of
its tokens is a *flag word*: a reserved word that also occurs in the
vocabulary.  Everything runs as built-in expressions inside whole-stage
codegen; no Python touches a message.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions.dates import utc_day_of_timestamp
from staffline.functions.text import parse_id, plain_form, raw_tokens, tokens

# The JSON reader stops at the end of a value and ignores what follows.  A value is
# therefore read as the only element of a list, with a mark behind the list: the mark is
# only reached, and the list only has one element, if nothing follows the value.
PAYLOAD_SCHEMA = "record array<struct<sender string, receiver string, message string>>, whole boolean"
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
MESSAGE_COLUMNS = ["sender_id", "receiver_id", "msg_text", "time_stamp"]
RECORD_KEY = ["partition", "offset"]

# Up to this many flag words travel inside the plan as one array value;
# a larger set is joined to the exploded tokens instead.
INLINE_WORD_LIMIT = 10_000


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (partition, offset); redelivered copies are identical."""
    return records.dropDuplicates(RECORD_KEY)


def _payload() -> Column:
    """The fields of ``value``; ``_is_object`` tells whether it is one whole JSON object.

    It is exploded from an array of one element: Spark moves no filter below
    that, so filters on the fields don't parse the value again.
    """
    text = F.col("value").cast("string")
    return F.explode_outer(F.array(F.from_json(
        F.concat(F.lit('{"record":['), text, F.lit('],"whole":true}')), PAYLOAD_SCHEMA, JSON_OPTIONS)))


def _is_object(payload: Column) -> Column:
    return F.coalesce(payload["whole"].isNotNull() & (F.size(payload["record"]) == 1)
                      & F.get(payload["record"], F.lit(0)).isNotNull(), F.lit(False))


def _field(payload: Column, name: str) -> Column:
    return F.get(payload["record"], F.lit(0))[name]


def _decoded_fields() -> list[Column]:
    payload, ok = F.col("_p"), _is_object(F.col("_p"))
    return [F.when(ok, parse_id(_field(payload, "sender"))).alias("sender_id"),
            F.when(ok, parse_id(_field(payload, "receiver"))).alias("receiver_id"),
            F.when(ok, _field(payload, "message")).alias("msg_text")]


def parsed(records: DataFrame) -> DataFrame:
    """Records with the decoded fields and a ``reason``, if there is a problem, in place of ``value``.

    :func:`decode`, :func:`decode_problems` and :func:`flag` take these rows too, so
    that a job which calls several of them parses each value once.
    """
    if "value" not in records.columns:
        return records
    unreadable = F.when(F.col("value").isNull(), F.lit("null value")).when(~_is_object(F.col("_p")), F.lit("bad json"))
    unattributable = (F.when(F.col("sender_id").isNull(), F.lit("bad sender"))
                      .when(F.col("receiver_id").isNull(), F.lit("bad receiver")))
    return (records.select("partition", "offset", "timestamp", "value", _payload().alias("_p"))
            .select("partition", "offset", "timestamp", *_decoded_fields(), unreadable.alias("reason"))
            .withColumn("reason", F.coalesce("reason", unattributable)))


def decode(records: DataFrame) -> DataFrame:
    """Typed sender, receiver, text and time per record (duplicates are not removed here).

    Each value is parsed once.  JSON numbers give their digits as text.  A
    value that is NULL, not a JSON object or cut off decodes to NULL in all
    three fields.
    """
    time = F.col("timestamp").alias("time_stamp")
    if "value" not in records.columns:
        return records.select(*RECORD_KEY, "sender_id", "receiver_id", "msg_text", time)
    rows = records.select("partition", "offset", "timestamp", _payload().alias("_p"))
    return rows.select(*RECORD_KEY, *_decoded_fields(), time)


def decode_problems(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded or attributed, with the first reason that applies."""
    return parsed(records).where(F.col("reason").isNotNull()).select("partition", "offset", "timestamp", "reason")


def flag_words(word_lists: DataFrame) -> DataFrame:
    """Reserved words that also occur in the vocabulary; exact, non-empty, distinct.

    Each list is stored as one row, so the two arrays are intersected in place
    without a join.
    """
    def words(name: str) -> Column:
        return F.first(F.when(F.col("list_name") == name, F.col("words")), ignorenulls=True)
    both = word_lists.agg(F.array_intersect(words("marked"), words("vocab")).alias("_w"))
    return (both.select(F.explode("_w").alias("word"))
            .where(F.col("word").isNotNull() & (F.col("word") != "")))


class FlagWords:
    """The flag word set, inlined as an array when small, joined when large.

    Reading at most ``inline_limit + 1`` words is the size check: a set within
    the limit travels inside the plan as a literal; a larger one stays a
    DataFrame and flagging becomes a join of exploded tokens to it.
    """

    def __init__(self, word_lists: DataFrame, inline_limit: int = INLINE_WORD_LIMIT):
        self.words = flag_words(word_lists)
        head = [r.word for r in self.words.limit(inline_limit + 1).collect()]
        self.inline = len(head) <= inline_limit
        self.size = len(head) if self.inline else self.words.count()
        self._array = F.array(*[F.lit(w) for w in sorted(head)]).cast("array<string>") if self.inline else None

    def hits(self, toks: Column) -> Column:
        """The distinct flag words among ``toks`` (inline form only).

        The short token array goes on the right, where Spark builds its
        per-row hash set.
        """
        return F.array_intersect(self._array, toks)

    def mark(self, messages: DataFrame, key: list[str]) -> DataFrame:
        """Add ``is_flagged`` to messages; ``key`` identifies a message."""
        # Flag words are never empty, so the empty token split may leave is harmless.
        toks = raw_tokens("msg_text")
        if self.inline:
            return messages.withColumn("is_flagged", F.coalesce(F.arrays_overlap(toks, self._array), F.lit(False)))
        hit_keys = (messages.select(*key, F.explode(F.array_distinct(toks)).alias("word"))
                    .join(self.words, on="word", how="left_semi").select(*key).distinct()
                    .withColumn("_hit", F.lit(True)))
        return (messages.join(hit_keys, on=key, how="left")
                .withColumn("is_flagged", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit"))

    def record_hits(self, decoded: DataFrame) -> DataFrame:
        """(partition, offset, word): each flag word of each distinct record, once.

        The words are found row by row before copies are removed, so only
        record keys and words are shuffled, never the message text.
        """
        if self.inline:
            toks = raw_tokens("msg_text")
            per_record = (decoded.select(*RECORD_KEY, toks.alias("_toks"))
                          .where(F.arrays_overlap("_toks", self._array))
                          .select(*RECORD_KEY, self.hits(F.col("_toks")).alias("_words")))
            return distinct_records(per_record).select(*RECORD_KEY, F.explode("_words").alias("word"))
        exploded = decoded.select(*RECORD_KEY, F.explode(F.array_distinct(raw_tokens("msg_text"))).alias("word"))
        return exploded.join(self.words, on="word", how="left_semi").select(*RECORD_KEY, "word").distinct()


def missed_words(records: DataFrame, word_lists: DataFrame, words: FlagWords) -> DataFrame:
    """Tokens that are no flag words but read like a reserved word, and the messages that hold them.

    ``missed`` counts messages without any flag word.  Tokens are compared with the reserved
    words where they are read, so that only those that fit are ever shuffled or sorted.
    """
    held = (words.mark(decode(records), RECORD_KEY)
            .select(*RECORD_KEY, "is_flagged", F.explode(F.array_distinct(tokens("msg_text"))).alias("token")))
    reserved = (word_lists.where(F.col("list_name") == "marked").select(F.explode("words").alias("word"))
                .select(plain_form("word").alias("word")).where(F.col("word") != "").distinct())
    # A list is stored as one row, so its words fit into every task.
    slipping = (held.join(F.broadcast(reserved), plain_form("token") == F.col("word"))
                .join(F.broadcast(words.words.withColumnRenamed("word", "token")), "token", "left_anti"))
    return (slipping.dropDuplicates([*RECORD_KEY, "token"]).groupBy("token", "word")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("is_flagged")).alias("missed")))


def attributable(messages: DataFrame) -> DataFrame:
    """Messages between two readable, different employee ids."""
    return messages.where(F.col("sender_id").isNotNull() & F.col("receiver_id").isNotNull()
                          & (F.col("sender_id") != F.col("receiver_id")))


def flag(records: DataFrame, words: FlagWords, keep_key: bool = False) -> DataFrame:
    """Flagged, attributable messages, one row per distinct record.

    Copies of a record are identical, so flagging happens before removing
    them and only the flagged share of the log is shuffled.
    """
    decoded = attributable(decode(records))
    flagged = words.mark(decoded, RECORD_KEY).where("is_flagged")
    out = distinct_records(flagged)
    cols = (RECORD_KEY if keep_key else []) + MESSAGE_COLUMNS
    return out.select(*cols)


def sent_before(day: dt.date) -> Column:
    """Condition on raw records, which reaches the scan: sent before the start of the UTC day."""
    return F.col("timestamp") < F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))


def retention(flagged: DataFrame, as_of: dt.date) -> DataFrame:
    """Drop messages from UTC days before ``as_of``; a NULL time keeps the row."""
    return flagged.where(~F.coalesce(utc_day_of_timestamp("time_stamp") < F.lit(as_of), F.lit(False)))


def expiring(flagged: DataFrame, as_of: dt.date) -> DataFrame:
    """The rows :func:`retention` drops, with their UTC day as ``yyyy-MM-dd`` text."""
    day = utc_day_of_timestamp("time_stamp")
    return (flagged.where(day < F.lit(as_of))
            .withColumn("date", F.date_format(day, "yyyy-MM-dd")))


def redelivered(records: DataFrame) -> DataFrame:
    """(partition, offset) keys delivered more than once, with the number of copies."""
    return (records.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))
