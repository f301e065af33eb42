"""Tokens that read like reserved words, against a plain loop over the messages."""

import os
import string
from collections import Counter

from staffline.plans import messages
from staffline.sources.tables import Tables


def test_missed_words_equal_a_plain_loop(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    # A few made-up list entries that only count in their plain form, or not at all.
    lists = {r.list_name: list(r.words) for r in t.word_lists.collect()}
    lists["marked"] += [" (Padded)! ", "...", None, "\u00c9tude?"]
    word_lists = spark.createDataFrame(list(lists.items()), "list_name string, words array<string>")
    edge = string.whitespace + string.punctuation + "\x1c\x1d\x1e\x1f\x85\xa0\u3000"

    def plain(text):
        return "".join(c.lower() if c in string.ascii_uppercase else c for c in text.strip(edge))

    reserved = {plain(w) for w in lists["marked"] if w is not None} - {""}
    flag = {w for w in lists["marked"] if w} & set(lists["vocab"])
    held, missed = Counter(), Counter()
    for row in messages.distinct_records(messages.decode(t.message_log)).collect():
        found = set((row.msg_text or "").split())
        for token in found - flag:
            if plain(token) in reserved:
                held[token] += 1
                missed[token] += not found & flag
    got = messages.missed_words(t.message_log, word_lists, messages.FlagWords(word_lists)).collect()
    assert {r.token: (r.word, r.messages, r.missed) for r in got} == {w: (plain(w), n, missed[w]) for w, n in held.items()}
    assert len(got) == len(held) > 5


def test_messages_are_read_once_and_only_fitting_tokens_move(spark):
    # Made-up records: a repeated one, one without a value, one without a message and one that holds a flag word too.
    texts = ['{"message": "Bad! bad! ok"}', '{"message": "Bad! bad! ok"}', None, '{"message": null}', '{"message": "Bad! worse ..."}']
    records = spark.createDataFrame([(0, offset, None, text and text.encode()) for offset, text in zip([1, 1, 2, 3, 4], texts, strict=True)],
                                    "partition int, offset long, timestamp timestamp, value binary")
    lists = spark.createDataFrame([("marked", ["bad", "worse", None, ""]), ("vocab", ["worse", "ok"])], "list_name string, words array<string>")
    found = messages.missed_words(records, lists, messages.FlagWords(lists))
    assert sorted(map(tuple, found.collect())) == [("Bad!", "bad", 2, 1), ("bad!", "bad", 1, 1)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("from_json") == 1 and "SortMergeJoin" not in plan
