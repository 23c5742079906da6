"""Toxicity of texts: FTRL-proximal logistic regression over hashed words, word pairs and skip-grams.

Features are the words of a text, their first four and five bytes (inflected
forms of one stem), pairs of neighbours and pairs with one word between, each
hashed to one of 2 ** 20 places and counted once a text. Learning reads a
bounded sample of labelled texts as a stream, with a learning rate for each
coordinate; the L1 term leaves few weights that differ from zero, and only
those are sent to the tasks that score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.llm.texts import ALPHANUMERIC, Words, list_array, map_texts, release_memory, run_hashes

PLACES_BITS = 20
ROWS_PER_LABEL = 5000
TOXIC_FROM = 0.7
# Features take many times the room of their texts.
SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class Ftrl:
    """Rates and penalties of the learner."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.1
    epochs: int = 4
    toxic_weight: float = 2.0


def features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and place of every feature, kind by kind."""
    place = lambda h, kind: ((h * np.uint64(2 * kind + 1)) >> np.uint64(64 - PLACES_BITS)).astype(np.int32)
    owner = words.owners()
    yield owner, place(words.hashes, 0)
    yield owner, place(words.prefixes(4), 1)
    yield owner, place(words.prefixes(5), 2)
    at, pairs = words.runs(2)
    yield owner[at], place(pairs, 3)
    at, _ = words.runs(3)
    yield owner[at], place(run_hashes(words.hashes, at, 1) ^ words.hashes[at + 2], 4)


def distinct(owner: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(owner.astype(np.int64) << 32 | place)
    return both >> 32, (both & 0xFFFFFFFF).astype(np.int32)


def with_features(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    def setup():
        def places(texts: pa.Array) -> list[pa.Array]:
            owner, place = (np.concatenate(x) for x in zip(*features(Words(texts, ALPHANUMERIC)), strict=True))
            owner, place = distinct(owner, place)
            return [list_array(pa.array(place), np.searchsorted(owner, np.arange(len(texts) + 1)))]

        return places

    return map_texts(docs, text, "places array<int>", setup, keep, SLICE_BYTES)


def learn(rows: list[tuple[np.ndarray, int]], how: Ftrl) -> np.ndarray:
    """Weights by place; the last one is the intercept, which has no L1 penalty."""
    z, n = np.zeros((1 << PLACES_BITS) + 1), np.zeros((1 << PLACES_BITS) + 1)

    def weights(z, n, l1):
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((how.beta + np.sqrt(n)) / how.alpha + how.l2)

    for _ in range(how.epochs):
        for places, label in rows:
            at = np.append(places, 1 << PLACES_BITS)
            penalty = np.full(len(at), how.l1)
            penalty[-1] = 0
            z_at, n_at = z[at], n[at]
            w = weights(z_at, n_at, penalty)
            slope = (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label) * (how.toxic_weight if label else 1)
            z[at] = z_at + slope - (np.sqrt(n_at + slope ** 2) - np.sqrt(n_at)) / how.alpha * w
            n[at] = n_at + slope ** 2
    penalty = np.full(len(z), how.l1)
    penalty[-1] = 0
    return weights(z, n, penalty)


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
          rows_per_label: int = ROWS_PER_LABEL, how: Ftrl = Ftrl()) -> tuple[np.ndarray, np.ndarray]:
    """Places and weights learned from at most ``rows_per_label`` texts of either label.

    The sample is taken by a hash of the key. Keys without a label, or with
    contradictory ones, are left out; texts with the same features count once, so
    that copies do not teach their rare words.
    Without any labelled text, the only weight is an intercept of 0.
    """
    one = (labels.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(label).alias("label"), F.max(label).alias("_top"))
           .filter("label = _top and label in (0, 1)").withColumn("_turn", F.xxhash64(F.col(key).cast("string"))))
    chosen = [one.filter(F.col("label") == v).orderBy("_turn", key).limit(rows_per_label) for v in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]).select(F.col(key).alias("_key"), "label", "_turn"))
    rows = (with_features(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(sample, "_key"),
                          "_text", ["_key", "label", "_turn"])
            .groupBy(F.xxhash64("places").alias("_copy")).agg(F.min(F.struct("_turn", "_key", "label", "places")).alias("_one"))
            .select("_one.*"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = [(places, label) for b in batches
                for places, label in zip(b.column(0).to_numpy(zero_copy_only=False), b.column(1).to_pylist(), strict=True)]
        weights = learn(data, how)
        data.clear()
        release_memory()
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([list_array(pa.array(kept, pa.int32()), [0, len(kept)]),
                                          list_array(pa.array(weights[kept]), [0, len(kept)])], names=["places", "weights"])

    # The bounded sample is one stream: the learner is sequential.
    stream = rows.repartition(1).sortWithinPartitions("_turn", "_key").select("places", "label")
    found = stream.mapInArrow(run, "places array<int>, weights array<double>").first()
    if found is None:
        return np.zeros(0, np.int32), np.zeros(0)
    return np.array(found[0], np.int32), np.array(found[1])


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text",
          keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, from 0 to 1, higher for texts more like the toxic ones. Null and empty texts get the intercept's."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        table = np.zeros((1 << PLACES_BITS) + 1)
        table[shared.value[0]] = shared.value[1]

        def scores(texts: pa.Array) -> list[pa.Array]:
            owners, places = [], []
            for owner, place in features(Words(texts, ALPHANUMERIC)):
                known = np.flatnonzero(table[place])
                owners.append(owner[known])
                places.append(place[known])
            owner, place = distinct(np.concatenate(owners), np.concatenate(places))
            total = table[-1] + np.bincount(owner, table[place], minlength=len(texts))
            return [pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))]

        return scores

    return map_texts(docs, text, "score double", setup, keep, SLICE_BYTES)


def held_out(key: str = "doc_id") -> Column:
    """A third of the keys, never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = train(docs, labels.filter(~held_out()))
    return score(docs, model, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "score",
                                                      (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
