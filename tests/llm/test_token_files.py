"""Token files against the tokenizer run on whole texts."""

import os
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from staffline.llm import token_files

SCHEMA = "doc_id long, text string, file string, position string, part string"


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        return file.read()


# Made-up texts with odd characters, repeated rows and one long text.
TEXTS = ["It's 10 o'clock,\n\n don't  panic!", None, "", " \t\r\n", "<|endoftext|> x<|startoftext|>y", "é ́e İİ ΣΣ",
         "a\x1cb\x85c d e　f", "\U0001f600\U0001f600 你好世界", "same", "same", "word1 Word2\n" * 3000]


def test_documents_come_back_in_order(spark, tokenizer):
    rows = [(i // 2 * 7 if i > 7 else 50 - i, text, "f", "p", "q") for i, text in enumerate(TEXTS)] + [(None, "no id", "", "", "")]
    folder = tempfile.mkdtemp() + "/files"
    token_files.write(spark.createDataFrame(rows, SCHEMA).repartition(3), folder, tokenizer, 1, length=16, batch=4, file_ids=500)
    plain = Tokenizer.from_buffer(tokenizer)
    expected = {}
    for doc_id, text, *_ in rows:
        expected.setdefault(doc_id, []).append([*plain.encode(text or "", add_special_tokens=False).ids, 1])
    found = sorted(token_files.documents(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    start = 0
    for row in found:
        assert row.start == start and row.n_tokens == len(row.ids)
        expected[row.doc_id].remove(row.ids)
        start += row.n_tokens
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in token_files.checksums(spark, folder).collect()}
    assert sums == {(r.doc_id, r.start): zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in found}


def test_sequences_are_views_of_equal_length(spark, tokenizer):
    folder = tempfile.mkdtemp() + "/files"
    texts = spark.createDataFrame([(i, f"number {i} " * (i % 50), "", "", "") for i in range(200)], SCHEMA).coalesce(1)
    token_files.write(texts, folder, tokenizer, 1, length=8, batch=3)
    total = 0
    for name in os.listdir(f"{folder}/sequences"):
        file = token_files.SequenceFile(f"{folder}/sequences/{name}")
        stream = []
        for i in range(len(file)):
            ids, mask = file[i]
            assert len(ids) == len(mask) == 8 and (i == len(file) - 1 or mask.true_count == 8)
            # Both are views of the batch, whose buffers are the file's.
            batch = file.reader.get_batch(i // file.rows)
            assert ids.buffers()[1].address == batch.column("ids").flatten().buffers()[1].address
            assert mask.buffers()[1].address == batch.column("mask").flatten().buffers()[1].address
            stream.extend(ids.filter(mask).to_pylist())
        assert stream == file.stretch(0, len(stream)).tolist()
        with pytest.raises(IndexError):
            file[len(file)]
        total += len(stream)
    assert total == sum(r.n_tokens for r in token_files.places(spark, folder).collect())


def test_no_documents(spark, tokenizer):
    folder = tempfile.mkdtemp() + "/files"
    token_files.write(spark.createDataFrame([], SCHEMA), folder, tokenizer, 1)
    assert token_files.documents(spark, folder).count() == 0


def test_words_of_many_texts_are_encoded_together(tokenizer):
    plain, words = Tokenizer.from_buffer(tokenizer), token_files.WordTokens(tokenizer)
    # A slice begins within the memory of its array.
    texts = pa.array(["left out", *TEXTS]).slice(1)
    for _ in range(2):
        assert [np.frombuffer(ids, words.kind).tolist() for ids in words.encode(texts)] == [
            plain.encode(text or "", add_special_tokens=False).ids for text in TEXTS]
    assert words.encode(pa.array([None, ""], pa.string())) == [b"", b""]
