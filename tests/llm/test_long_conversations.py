"""Windows of conversations with many turns don't depend on the turn numbers."""

import hashlib

from staffline.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string"


def _talk(conv, first, count, system=True):
    """A made-up conversation whose turns are numbered from ``first``."""
    roles = (["system"] if system else []) + ["user", "assistant"] * count
    return [(conv, first + i, role, f"{role} says thing {i} " * (i % 5 + 1)) for i, role in enumerate(roles[:count])]


def test_turn_numbers_make_no_difference(spark):
    rows = {conv: _talk(conv, first, 2300, system) for conv, first, system in ((1, 0, True), (2, 990, True), (3, 5, False), (4, 777, False))}
    rows |= {5: _talk(5, 990, 20), None: _talk(None, 995, 9)}
    turns = spark.createDataFrame([row for talk in rows.values() for row in talk], SCHEMA).repartition(5)
    windows = {}
    for row in chat_format.windows(turns).orderBy("span").collect():
        windows.setdefault(row.conv_id, []).append((row.text, row.repeated, row.loss))
    assert windows[1] == windows[2] and windows[3] == windows[4] and len(windows[1]) > 20
    assert len(windows[None]) == 1 and len(windows[5]) < 3
    # Every window but the first repeats what was said just before it.
    assert windows[3][0][1] == 0 and all(repeated > 0 for _, repeated, _ in windows[3][1:])
    assert all(text.startswith("<|im_start|>system") for text, _, _ in windows[1])
    found = {r.conv_id: r for r in chat_format.format_report(turns).collect()}
    for conv, talk in rows.items():
        said = "".join(f"{role}\n{text}\n" for _, _, role, text in talk)
        assert (found[conv].n_turns, found[conv].turns_sha256) == (len(talk), hashlib.sha256(said.encode()).hexdigest())
        trained = "".join(text for _, _, role, text in talk if role == "assistant")
        assert found[conv].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
