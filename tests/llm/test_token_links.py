"""Token links against plain loops over whole texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from staffline.llm import token_links


def _file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def models():
    return _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model")


def plain(texts, models):
    """The expected rows, one link after another."""
    first, second = Tokenizer.from_buffer(models[0]), sentencepiece.SentencePieceProcessor(model_proto=models[1])
    first.encode_special_tokens = True
    letters = token_links._byte_letters()
    documents = []
    for text in texts:
        if not text:
            documents.append(([], [], []))
            continue
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        parts = [[bytes(letters[c] for c in first.id_to_token(i)) for i in a],
                 [bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i)
                  else second.id_to_piece(i).replace("▁", " ").encode() for i in b]]
        if any(b"".join(p) != (" " + text).encode() for p in parts):
            documents.append(([], [], []))
            continue
        groups, i, j = [], 0, 0
        while i < len(a):
            start, at_a, at_b = (i, j), len(parts[0][i]), len(parts[1][j])
            i, j = i + 1, j + 1
            while at_a != at_b:
                if at_a < at_b:
                    at_a, i = at_a + len(parts[0][i]), i + 1
                else:
                    at_b, j = at_b + len(parts[1][j]), j + 1
            groups.append((a[start[0]:i], b[start[1]:j]))
        documents.append((a, b, groups))
    links = [[(x, y) for xs, ys in groups for x in xs for y in ys] for _, _, groups in documents]
    count = Counter(pair for pairs in links for pair in set(pairs))
    most = {}
    for (x, _), n in count.items():
        most[x] = max(n, most.get(x, 0))
    for (a, b, groups), pairs in zip(documents, links):
        written = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        yield (len(a), len(b), len(groups), len(pairs), sum(count[p] == most[p[0]] for p in pairs), sum(count[p] for p in pairs),
               hashlib.sha256(written.encode()).hexdigest() if a else "")


# Made-up texts: odd characters, control strings, runs on which the tokenizers never agree, repeated rows.
TEXTS = [None, "", " ", "  two  spaces ", "plain words and plain words", "plain words", "plain words", "<|endoftext|></s><unk>",
         "▁ is a mark", "tabs\tand\r\nbreaks\n\n\n end", "\U0001f600\U0001f469‍\U0001f680 你好世界 Ünïcödé é", "=" * 5000, "-=" * 300 + " x",
         "\x00\x01 control", "unbelievably 1234567890 antidisestablishmentarianism", "the cat sat on the mat. " * 2000]


def test_links_equal_plain_loops(spark, models, monkeypatch):
    monkeypatch.setattr(token_links, "_STEP", 2000)
    rows = [(i, text, 1, "x") for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, block long, codes string").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in token_links.linked(documents, *models).collect()}
    for i, expected in enumerate(plain(TEXTS, models)):
        assert found[i] == expected, TEXTS[i]
    assert len(found) == len(TEXTS)


def test_windows_may_be_forgotten(models):
    aligner = token_links.Aligner(*models)
    before = aligner.align(TEXTS)
    again = aligner.align(TEXTS)
    aligner.forget()
    for counts, digests, links in (again, aligner.align(TEXTS)):
        assert counts.tolist() == before[0].tolist() and digests == before[1] and links.tolist() == before[2].tolist()


def test_no_documents(spark, models):
    assert token_links.linked(spark.createDataFrame([], "doc_id long, text string"), *models).count() == 0


def test_parts_of_texts_are_remembered_by_their_text(models):
    both = token_links.Aligner(*models)
    texts = ["one two one", None, "", "two three"]
    first = both.align(texts)
    assert both.numbers.keys() == {"one", "two", "three"}
    for before, again in zip(first, both.align(texts), strict=True):
        assert np.array_equal(before, again)
