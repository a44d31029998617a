"""Byte pair encoding against the tokenizers library, on texts made up for these tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from touchline.llm import byte_pairs


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    rng = random.Random(1)
    texts = ["Hello World's café's <|endoftext|>x <|ENDOFTEXT|> a<|startoftext|><|endoftext|> don't 123",
             None, "", " \n", "x\xa0y é é ́a ΑΣ İ ẞ \x00 \x85a b", "a" * 1000, "ab" * 777, "漢字" * 3000]
    for _ in range(400):
        letters = rng.choice(["ab", "aab", "the ", "etaoin", "thaneri'", "漢字仮名交", "éèà́ ", "!?.-_|<>"])
        texts.append("".join(rng.choice(letters) for _ in range(rng.choice([3, 10, 50, 200, 900]))))
    return texts


def test_ids_and_decoded_text_equal_those_of_the_library(spark, path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    rows = [(i, t, "kept") for i, t in enumerate(odd_texts())]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, ids string")
    encoded = byte_pairs.with_token_ids(docs, path)
    found = byte_pairs.with_decoded_text(encoded, path).collect()
    assert len(found) == len(rows) + 3
    for row in found:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == want, row.text
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_joined_halves_equal_the_encoding_of_the_whole(path):
    model = byte_pairs.load_model(path)
    rng = np.random.default_rng(2)
    letters = model.inner[[ord(c) for c in "aehnrt"]]
    parts = [rng.choice(letters[:k], n) for k in (1, 2, 6) for n in (1, 2, 7, 33, 400, 2001)]
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    symbols = np.concatenate(parts)
    whole, _ = byte_pairs.merge_symbols(model, symbols, offsets)
    for leaf in (1, 5, 32):
        ids, cuts = byte_pairs.encode_parts(model, symbols, offsets, leaf)
        assert np.array_equal(ids, whole) and len(cuts) == len(offsets)


def test_files_that_keep_white_space_are_refused():
    with pytest.raises(ValueError):
        byte_pairs.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_an_empty_table_has_no_rows(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.with_decoded_text(byte_pairs.with_token_ids(docs, path), path).collect() == []
    assert byte_pairs.Encoder(byte_pairs.load_model(path)).encode(pa.array([None, ""], pa.string())).to_pylist() == [[], []]
