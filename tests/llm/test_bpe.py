from __future__ import annotations

import hashlib
import os
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from punctual.llm.bpe import ByteBpe, decode, encode, round_trip_digests

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="needs the tokenizer file")

TEXTS = [None, "", "  ", "Don't  stop \n\n now", "aaaaaaaaa aaaa", "<|endoftext|>x<|endoftext|>", "héé 12½ 日本語 🎈", "lorem ipsum " * 5000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH), ByteBpe(PATH)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=4))
def test_same_ids_and_text_as_the_library(library, texts):
    reference, own = library
    ids, offsets = own.encode(texts)
    expected = [e.ids for e in reference.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == expected
    assert own.decode(ids, offsets) == [reference.decode(e, skip_special_tokens=False) for e in expected]


def test_columns_and_digests(documents, library):
    docs = documents(list(enumerate(TEXTS)))
    rows = {r["doc_id"]: r for r in decode(encode(docs, PATH), PATH).collect()}
    digests = {r["doc_id"]: r for r in round_trip_digests(docs, PATH).collect()}
    for i, text in enumerate(TEXTS):
        ids = library[0].encode(text or "", add_special_tokens=False).ids
        assert rows[i]["ids"] == ids and rows[i]["decoded"] == (text or "")
        assert digests[i]["n_tokens"] == len(ids)
        assert digests[i]["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert digests[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode(docs.limit(0), PATH).count() == 0


def test_bytes_that_are_not_utf8_are_replaced(library):
    reference, own = library
    ids, offsets = own.encode(["日"])
    part = ids[:1]
    assert own.decode(part, offsets * 0 + [0, 1]) == [reference.decode(part.tolist(), skip_special_tokens=False)]


def test_taken_column_names(documents):
    docs = documents([(1, "some text"), (1, "some text"), (2, None)]).withColumn("ids", F.lit("own")).withColumn("decoded", F.lit("own"))
    rows = decode(encode(docs, PATH), PATH, "ids_").collect()
    assert sorted((r["doc_id"], r["ids"], r["decoded"], r["decoded_"]) for r in rows) == [(1, "own", "own", "some text")] * 2 + [(2, "own", "own", "")]
    assert encode(docs.limit(0), PATH).count() == 0
