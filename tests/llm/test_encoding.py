"""Encoding and packing against the public tokeniser libraries, on small made-up texts."""

import gc
import os
import random
import weakref
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from cadence.llm import bpe_codec, packing
from cadence.llm.encoding import (
    PATTERN,
    RANK_FILE,
    PrefixTable,
    keep_for_worker,
    library_encoder,
    load_ranks,
    prefix_encoder,
    release_kept,
)
from cadence.llm.vocabulary import Vocabulary

VOCABULARY = Vocabulary(RANK_FILE)
TEXTS = [
    "", " ", "\n", "a", "  a  ", "It's  we'll\n\n  end ", "x\n y", "x \ny", "a\n \nb", "a  b", "tab\t\tb \t c\r\n",
    "naïve — 12345 ½ №5 日本語テキスト 👩‍👩‍👧 é", "=" * 300, "ab" * 900, "<|endoftext|> x", "don't'sll", " \x1c \x85 x",
]


def random_texts(n):
    rng = random.Random(3)
    return ["".join(rng.choices(["the", "Ab", "é", " ", "  ", "\n", "'s", ".", "12", "ß", "\t", "ing"], k=40)) for _ in range(n)]


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("r", pat_str=PATTERN, mergeable_ranks=load_ranks(VOCABULARY.read()), special_tokens={})


def test_encoders_agree_with_the_libraries(reference):
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    by_prefix, _ = prefix_encoder(VOCABULARY.read())
    for text in TEXTS + random_texts(400):
        want = reference.encode_ordinary(text)
        assert np.frombuffer(by_prefix(text), "<u4").tolist() == want, text
        assert np.frombuffer(library_encoder(VOCABULARY.read())(text), "<u4").tolist() == want, text
        if "\x1c" not in text:
            assert other.encode(text, add_special_tokens=False).ids == want, text


def test_prefix_table_appends_and_edits():
    _, table = prefix_encoder(VOCABULARY.read())
    rng = random.Random(1)
    for _ in range(60):
        data = bytes(rng.choices(b"theingration=", k=rng.randint(0, 400)))
        last = table.extend(data, table.extend(data[: len(data) // 2], []))
        assert table.read(last) == table.encode(data)
        a, b = sorted(rng.choices(range(len(data) + 1), k=2))
        edited, changed = table.edit(data, last, a, b, b"ing" * rng.randint(0, 3))
        assert changed == table.extend(edited, [])


def test_round_trip_of_documents(spark, reference):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([None, *TEXTS])], "doc_id long, text string, ids string")
    coded = bpe_codec.decode_documents(bpe_codec.encode_documents(docs, VOCABULARY), VOCABULARY)
    for row in coded.collect():
        assert bytes(row.decoded) == (row.text or "").encode()
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode_ordinary(row.text or "")
    assert bpe_codec.encode_documents(docs.limit(0), VOCABULARY).count() == 0


def test_packing(spark, reference):
    texts = [None, *TEXTS, *random_texts(60), "the " * 63, "the " * 64, "the " * 200]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(3, "b", 1)] * 9, "doc_id long, text string, piece int")
    rows = packing.pack_documents(docs, VOCABULARY, size=64).collect()
    used = {}
    for row in rows:
        used.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in used.values():
        ends = [0, *[a + n for a, n in sorted(places)]]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    least = max(sum(r.length for r in rows) / 64, sum(r.length > 32 for r in rows))
    assert len(used) <= 1.05 * least + 1
    for i, text in enumerate(texts):
        ids = [*reference.encode_ordinary(text or ""), 2]
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        if i == 3:
            continue
        assert [p[0] for p in pieces] == list(range(-(-len(ids) // 64))) and all(p[2] == 64 for p in pieces[1:])
        for _, start, length, crc in pieces:
            assert zlib.crc32(np.array(ids[start : start + length], "<u4").tobytes()) == crc
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0




def test_short_strings_encode_alike_with_shared_and_with_own_prefix_tables():
    table = PrefixTable(load_ranks(VOCABULARY.read()))
    for data in (b"", b"a", b" unbelievable", b" unbelievably", b"aaaaaaaaaaaaaaaa", b"\xff\xfe\x00", b" \xc3\xa9t\xc3\xa9s", b"x" * 65):
        assert table.encode(data) == table.read(table.extend(data, []))


def test_a_worker_frees_what_earlier_operators_kept():
    class Table:
        pass

    table = weakref.ref(keep_for_worker(Table)())
    release_kept()
    gc.collect()
    assert table() is None
