import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tablestage.llm import byte_bpe


@pytest.fixture(scope="module")
def codec():
    with open(byte_bpe.default_ranks(), "rb") as file:
        return byte_bpe._codec(file.read(), byte_bpe.SPLIT_PATTERN)


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def test_random_texts_encode_as_the_library_does(codec, library):
    rng = random.Random(7)
    for letters in ("ab", "aeinst", "the and of", "äöüß é", "日本語の漢字", "😀é1a .,\n\t", "0123456789 ", "aA'st "):
        for length in (1, 7, 40, 300, 2500):
            text = "".join(rng.choice(letters) for _ in range(length))
            ids = codec.encode(text)
            assert ids == library.encode_ordinary(text)
            assert codec.decode(ids) == text.encode()


def test_a_very_long_piece(codec):
    text = "a" * 100_000 + "ab" * 20_000
    ids = codec.encode(text)
    assert ids == codec.merge_long(text.encode()) and codec.decode(ids) == text.encode()


def test_columns_nulls_and_empty_tables(spark, library):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, None, "y"), (None, "", None)], "doc_id int, text string, token_ids string")
    path = byte_bpe.default_ranks()
    coded = byte_bpe.encode(docs, path)
    rows = byte_bpe.decode(coded, path).collect()
    assert [np.frombuffer(r.token_ids, "<u4").tolist() for r in rows] == [library.encode_ordinary("a b"), [], []]
    assert [bytes(r.decoded) for r in rows] == [b"a b", b"", b""]
    assert byte_bpe.encode(docs.where(F.lit(False)), path).count() == 0
    assert "TOKENIZER_DIR" in os.environ
