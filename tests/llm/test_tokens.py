"""Token ids, packing and training order against the tokenizers library and exact round trips."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dimflow.llm.bpe import Encoder, read_vocabulary, vocabulary_path
from dimflow.llm.lexicon import compile_lexicon, frequent_words
from dimflow.llm.packing import pack_documents, plan_packing
from dimflow.llm.token_shards import permute, read_sequences, write_shards
from dimflow.llm.tokens import token_digests

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

TEXTS = [None, "", " ", "Hello  world's", "x<|endoftext|>Y <|endofText|><|startoftext|>", "İstanbul ΣΑΣ ŉ", "a\x1cb\x85c\xa0d",
         "日本語 👍🏽 ٣٤", "'S'T can't WE'LL", "a" * 500, "thethe" * 9, "ab " * 9000, "Hello  world's", "\x00 é é ﬁ"]


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_file(vocabulary_path())
    t.no_truncation()
    t.no_padding()
    return t


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, ids string, length int")


def plain(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_encoder_on_random_characters(library):
    draw = random.Random(2)
    pools = [range(32, 127), range(1, 0x250), range(1, 0x3000), [32, 97, 98, 101, 116, 104]]
    texts = ["".join(chr(draw.choice(draw.choice(pools))) for _ in range(draw.randrange(90))) for _ in range(1500)]
    coder = Encoder(read_vocabulary())
    for _ in range(2):  # the second time from memory
        ids, ends = coder.encode(texts)
        for text, got in zip(texts, np.split(ids, ends[:-1])):
            assert got.tolist() == plain(library, text), repr(text)


def test_lexicon_holds_exactly_its_words():
    coder = Encoder(read_vocabulary())
    words = ["the", "then", "than", "hen", "en", "a", "été", "zzz" * 30]
    lexicon = compile_lexicon(words + ["the"], coder)
    asked = [w.encode() for w in words + ["th", "thenn", "", "b", "ét"]]
    found, ids, count = lexicon.find(asked, np.array([len(w) for w in asked]))
    assert sorted(found) == list(range(len(words)))
    for row, got in zip(found, np.split(ids, np.cumsum(count)[:-1])):
        assert got.tolist() == coder.encode_words([asked[row]])[0].tolist()
    assert len(lexicon.final) < sum(map(len, words))


def test_frequent_words(spark):
    docs = spark.createDataFrame([("b B a 1 1 1",), (None,), ("a b, c",)], "text string")
    assert frequent_words(docs, k=2) == ["a", "b"]


def test_token_digests(spark, docs, library):
    found = {r["doc_id"]: r for r in token_digests(docs).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = plain(library, text)
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert found[i]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_pack_documents(spark, docs, library):
    capacity = 64
    pieces = pack_documents(docs, capacity).collect()
    filled = {}
    for r in pieces:
        ids = plain(library, TEXTS[r["doc_id"]]) + [1]
        part = ids[r["start"]:r["start"] + r["length"]]
        assert len(part) == r["length"] and r["start"] == r["piece"] * capacity
        assert r["length"] == capacity or r["start"] + r["length"] == len(ids)
        assert r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in pieces) == sum(len(plain(library, t)) + 1 for t in TEXTS)
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


@pytest.mark.parametrize("lengths, most", [({}, 0), ({5: 3, 7: 1, 3: 2}, 3), ({1: 40, 10: 2}, 6), ({6: 9}, 9),
                                           ({4: 2, 3: 2, 2: 3}, 2)])
def test_plan_packing(lengths, most):
    rows = plan_packing(lengths, 10)
    numbers = {n: [] for n in lengths}
    used = {}
    for length, first, until, copies, sequence, offset in rows:
        numbers[length] += range(first, until)
        for k in range(until - first):
            place = offset + k % copies * length
            used.setdefault(sequence + k // copies, []).append((place, place + length))
    assert {n: sorted(v) for n, v in numbers.items()} == {n: list(range(c)) for n, c in lengths.items()}
    assert len(used) <= most
    for places in used.values():
        places.sort()
        assert places[0][0] == 0 and places[-1][1] <= 10
        assert all(a[1] == b[0] for a, b in zip(places, places[1:]))


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_one_to_one(total):
    slots = permute(np.arange(total), total, key=9)
    assert sorted(slots) == list(range(total))
    assert total < 100 or (slots != permute(np.arange(total), total, key=10)).any()


def test_shards_hold_every_document_and_resume_anywhere(spark, docs, library, tmp_path):
    folder = str(tmp_path / "shards")
    index = {r["slot"]: r for r in write_shards(docs, folder, length=32, shard_sequences=7).collect()}
    stored = list(read_sequences(folder))
    assert sorted(index) == list(range(len(stored)))
    for slot, ids in enumerate(stored):
        assert len(ids) == 32 and index[slot]["ids_crc32"] == zlib.crc32(ids.tobytes())
    tokens = sorted(t for s, ids in enumerate(stored) for t in ids[:index[s]["tokens"]].tolist())
    assert tokens == sorted(t for text in TEXTS for t in plain(library, text) + [1])
    assert [x.tolist() for x in read_sequences(folder, 9)] == [x.tolist() for x in stored[9:]]


def test_large_ids_survive_beside_a_missing_one(spark, tmp_path):
    ids = [None, 2 ** 53 + 1, 2 ** 62 + 3]
    few = spark.createDataFrame([(i, "some words") for i in ids], "doc_id long, text string").coalesce(1)
    for found in (token_digests(few), pack_documents(few)):
        assert {r["doc_id"] for r in found.collect()} == set(ids)
    shards = write_shards(few, str(tmp_path / "ids"), length=4).collect()
    assert {i for r in shards for i in r["doc_ids"]} == set(ids)


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert token_digests(none).count() == 0
    assert pack_documents(none).count() == 0
    assert write_shards(none, str(tmp_path / "none")).count() == 0
    assert list(read_sequences(str(tmp_path / "none"))) == []
