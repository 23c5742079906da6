"""Packed sequences: every token once, no gaps, nothing over the capacity, few sequences."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollwright.llm import packing

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = f"{TOKENIZERS}/word_bpe_49k.json"
TEXTS = [None, "", " \n ", "One two.", "It's  two\n\nlines, don't", "<|endoftext|> <|ENDOFTEXT|> a<|endoftext|>b", "Straße'S É é H̱ ΑΣ İ ½x²",
         "日本語 text", "many Words, and more. " * 40, "x" * 3000, "same text", "same text"]


def library_ids(name, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{TOKENIZERS}/{name}")
    return [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_pieces_are_the_documents_and_lie_without_gaps(spark, name):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").repartition(3)
    # Columns called like the result's are not read.
    docs = docs.withColumns({"piece": F.lit("old"), "key": F.lit("old"), "_task": F.lit(7)})
    rows = packing.pack(docs, f"{TOKENIZERS}/{name}", capacity=50).collect()
    wanted = library_ids(name, TEXTS)
    for doc, ids in enumerate(wanted):
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.ids for r in own] == [ids[at:at + 50] for at in range(0, len(ids), 50)]
        assert [r.start for r in own] == list(range(0, len(ids), 50)) and [r.piece for r in own] == list(range(len(own)))
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0) and r.length == len(r.ids)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 50
    assert len(used) <= -(-sum(map(len, wanted)) // 50) + 1


def test_sequences_hold_the_pieces_in_order(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)] + [(3, "a repeated key")], "doc_id bigint, text string")
    packed = packing.pack(docs, WORDS, capacity=40).cache()
    joined = {r.sequence_id: r for r in packing.sequences(packed).collect()}
    for r in packed.collect():
        assert joined[r.sequence_id].ids[r.offset:r.offset + r.length] == r.ids
    assert sum(len(r.ids) for r in joined.values()) == sum(r.length for r in packed.collect())
    assert sum(len(r.documents) for r in joined.values()) == packed.count()


def test_no_documents(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id bigint, text string"), WORDS).collect() == []


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 60), st.lists(st.tuples(st.integers(1, 60), st.integers(1, 10 ** 6)), max_size=12))
def test_plan_places_every_piece_once(capacity, stock):
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in stock:
        counts[min(length, capacity)] += n
    placed = np.zeros(capacity + 1, np.int64)
    for filling in packing.fillings(counts, capacity):
        assert filling.times > 0 and sum(n * length for length, n in filling.copies.items()) <= capacity
        for length, n in filling.copies.items():
            placed[length] += n * filling.times
    assert (placed == counts).all()


def test_plan_needs_hardly_more_than_the_volume():
    # Lengths as in a corpus: many short documents, few long ones.
    drawn = np.minimum(np.random.default_rng(5).lognormal(6.3, 1, 200_000), 4096).astype(int) + 0
    counts = np.bincount(np.maximum(drawn, 1), minlength=4097)
    lower = -(-int((counts * np.arange(4097)).sum()) // 4096)
    assert sum(f.times for f in packing.fillings(counts, 4096)) <= lower + 3
    # A knapsack by hand: at these prices one 3 and two 2s beat everything else in 7 units.
    assert sorted(packing.dearest_configuration(np.array([2.1, 3.2]), np.array([2, 3]), 7)) == [0, 0, 1]
