"""The token automaton against the tokenizers library, and whole-text encoding in Spark."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from seqlens.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = ["a", "b", "É", "é", "Σ", "İ", "ß", "1", "½", "中", "😀", "'s", " ", "\n", "\xa0", "_", "-", "ing", "the", "aaa", "!!!", "\x00",
         "<|endoftext|>", "<|start"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_random_texts_encode_like_the_library(library):
    encoder = bpe.compile_automaton(PATH).encoder
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 15)))
        got = np.frombuffer(encoder.encode(text), np.int32).tolist()
        assert got == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_whole_column_round_trip(spark, library):
    texts = [None, "", "   ", "Hello world's end", "x" * 50_000, "Hello world's end", "naïve café " * 3000]
    df = spark.createDataFrame([(i, t, [7]) for i, t in enumerate(texts)], "doc_id long, text string, Token_Ids array<int>")
    encoded = bpe.encode(df, PATH)
    assert encoded.columns == ["doc_id", "text", "token_ids"]
    for row in bpe.decode(encoded, PATH).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.decode(bpe.encode(df.limit(0), PATH), PATH).count() == 0
