"""Texts through a store of token ids and back."""

import os
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from geodensity.llm.token_store import encode_texts, read_token_store, write_token_store

from .corpora import ODD_TEXTS, documents, random_texts


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def definition(request):
    return Path(os.environ["TOKENIZER_DIR"], request.param).read_text(encoding="utf-8")


# Made-up texts whose tokens depend on what stands around a space.
SPACED = [" a b", "a  b c ", "a \n b", "it 's won't we' re", "1 2 3", "é à x \xa0 y", "a <|endoftext|> b", "<|endoftext|>", "- -- ---"]


tokenizer = cache(Tokenizer.from_str)


def plain_ids(definition, text):
    return tokenizer(definition).encode(text or "", add_special_tokens=False).ids + [2]


def test_ids_are_those_of_whole_texts(definition):
    import pyarrow as pa

    texts = SPACED + ODD_TEXTS + random_texts(50)
    assert [ids.tolist() for ids in encode_texts(pa.array(texts), definition, 2)] == [plain_ids(definition, t) for t in texts]
    assert encode_texts(pa.array([], pa.string()), definition, 2) == []


def test_store_round_trip(spark, tmp_path, definition):
    texts = SPACED + ODD_TEXTS + random_texts(300, longest=900)
    docs = documents(spark, texts).repartition(6)
    path = f"{tmp_path}/ids"
    write_token_store(docs, path, definition, end_id=2)
    rows = sorted(read_token_store(spark, path).collect())
    start = 0
    for doc_id, (row, text) in enumerate(zip(rows, texts, strict=True)):
        ids = plain_ids(definition, text)
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(row["ids"], dtype="<u4").tolist() == ids
        start += len(ids)
    assert read_token_store(spark, path, 17).collect() == [rows[17]]


def test_repeated_null_and_no_ids(spark, tmp_path, definition):
    docs = spark.createDataFrame([(None, "x y"), (4, "b"), (4, "a"), (None, None)], "doc_id int, text string")
    write_token_store(docs, f"{tmp_path}/odd", definition)
    rows = read_token_store(spark, f"{tmp_path}/odd").orderBy("start", "n_tokens").collect()
    assert [r["doc_id"] for r in rows] == [None, None, 4, 4] and sum(r["n_tokens"] for r in rows) == 4
    write_token_store(docs.filter("false"), f"{tmp_path}/none", definition)
    assert read_token_store(spark, f"{tmp_path}/none").count() == 0
