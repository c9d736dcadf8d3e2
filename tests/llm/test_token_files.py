"""Token files against the tokenizers library, read back from disk."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventfuse.llm.bpe import encode_by_word
from eventfuse.llm.token_files import WordEncoder, read_token_files, write_token_files

SCHEMA = "doc_id long, text string, part string, name string, ids string"
END = 2


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_words_encode_like_whole_texts(tokenizer):
    rng = random.Random(6)
    odd = [*map(chr, range(1, 400)), "the", "Lesson", "ñandú", "中文", "😀", "'s", "\r\n", "<|endoftext|>", *" " * 60]
    texts = ["".join(rng.choices(odd, k=rng.randint(0, 30))) for _ in range(3000)]
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encode_by_word(pa.array(texts), WordEncoder(tokenizer)).to_pylist() == want


def test_a_pre_token_is_merged_once_whatever_follows_it(tokenizer):
    encoder, texts = WordEncoder(tokenizer), [" so", " go", " so,", " go,", " so.\ngo"]
    assert encoder(pa.array(texts)).to_pylist() == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert set(encoder.known) == {" so", " go", ",", ".", "\n", "go"}


def test_files_hold_every_document_in_order(spark, tokenizer, tmp_path):
    texts = ["one two", None, "", "a very long text " * 40_000, "one two", " \n ", "é ü ñ"] * 9
    rows = [(7 * i if i else None, t, "clash", "clash", "clash") for i, t in enumerate(texts)]
    folder = str(tmp_path / "tokens")
    # Otherwise so few rows would share one part.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    parts = write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(5), tokenizer, END, folder)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts.count() > 1
    at = 0
    for r, (doc_id, text, *_) in zip(read_token_files(spark, folder).orderBy("start").collect(), rows, strict=True):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (doc_id, at, len(want))
        assert np.frombuffer(r["ids"], "<u4").tolist() == want
        at += len(want)


def test_no_documents(spark, tokenizer, tmp_path):
    folder = str(tmp_path / "tokens")
    assert write_token_files(spark.createDataFrame([], SCHEMA), tokenizer, END, folder).count() == 0
    assert read_token_files(spark, folder).count() == 0
