"""Phrases against a plain count of every phrase of every text."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rollwright.llm import phrases


def plain(rows, at_least, longest, first):
    times, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, longest + 1):
                times[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, held in times.items():
        frequent = {p: a for p, a in held.items() if a >= at_least and len(p) > 1}
        inside = {part for whole, a in frequent.items() for size in range(2, len(whole)) for i in range(len(whole) - size + 1)
                  if a >= held[part := whole[i:i + size]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, cut = min((1000 * a * words[lang] // (held[p[:k]] * held[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), held[p[:cut]], held[p[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:first], 1)]
    return sorted(out)


def made_up_rows():
    draw = random.Random(3)
    words = ["the", "The", "of", "city", "hall", "new", "York", "é", "É", "a-b", "x y", "'s"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ". ", "\n", "\x0b", "!?"]) for _ in range(draw.randint(0, 60)))
             for _ in range(150)]
    rows = [(draw.choice(["en", "de", None, "und", ""]), t) for t in texts]
    passage = "new york city hall of the city " * 3
    return rows + [("en", passage + t) for t in texts[:20]] + [("en", texts[0])] * 30 + [
        ("en", None), (None, None), ("en", ""), ("fr", " . , \n"), ("en", "one two three " * 5000), ("de", "loop " * 4000)]


@pytest.mark.parametrize(("at_least", "longest", "first", "chunk"), [(5, 5, 2000, 64), (2, 3, 10, 4), (20, 2, 3, 1)])
def test_phrases_equal_a_plain_count(spark, at_least, longest, first, chunk):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    # Columns called like the result's are not read.
    docs = docs.withColumns({"phrase": F.lit("old"), "language": F.lit("old"), "times": F.lit(0)})
    got = sorted(map(tuple, phrases.collocations(docs, at_least=at_least, longest=longest, first=first, chunk_words=chunk).collect()))
    assert got == plain(rows, at_least, longest, first)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    row = spark.range(1).select(phrases.cut_score(*[F.lit(n).cast("bigint") for n in (10 ** 14 + 1, 10 ** 15 + 7, 10 ** 14 + 3, 10 ** 14 + 9)]))
    assert row.first()[0] == 1000 * (10 ** 14 + 1) * (10 ** 15 + 7) // ((10 ** 14 + 3) * (10 ** 14 + 9))
