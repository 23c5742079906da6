"""Phrases whose words stand together more often than chance: counted exactly by prefix-free parsing.

Texts are cut into chunks at places that their own words choose: where the hash
of a short run of words is a multiple of 64. Copies and repeated
passages therefore give equal chunks wherever they stand. The distinct chunks
form a dictionary with the number of times each was parsed, and phrases are
counted only there, weighted by that number. Chunks overlap by one word less
than the longest phrase; a phrase belongs to the chunk that owns its first
word, so none is lost or counted twice.

Phrases grow word by word. One can only be frequent if the phrases without its
last and without its first word are, which a bitmap of fixed size tells the
tasks; it may let others through, and exact counts of the words themselves decide
at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwright.llm.texts import Words, mix, plain_texts, run_hashes, text_offsets, text_slices
from rollwright.session import work_path

LONGEST_PHRASE = 5
FREQUENT = 100
CHUNK_WORDS = 64
SLICE_BYTES = 1 << 22
MARK_BITS = 24

# Bytes that end a piece of text, which no phrase crosses: punctuation and line ends.
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(10, 14)]] = True
WORD_BYTES = ~BREAKS
WORD_BYTES[[9, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_bytes(texts: pa.Array) -> np.ndarray:
    offsets = text_offsets(texts)
    data = texts.buffers()[2]
    return np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]


def spans_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes ``starts[i]:ends[i]`` as strings."""
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.repeat(starts - bounds[:-1], ends - starts) + np.arange(bounds[-1])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[at]))


def parse(docs: DataFrame, text: str, group: str, missing_group: str, overlap: int, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """The dictionary of distinct chunks: ``language``, ``chunk``, ``owned`` words and ``parsed``, how often it was found.

    In a chunk, words are lower case and followed by one space, or by a line end where a piece of text ends.
    """
    source = docs.select(F.coalesce(F.col(f"`{group}`").cast("string"), F.lit(missing_group)).alias("language"),
                         F.col(f"`{text}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain_texts(batch.column(1))
            for start, stop in text_slices(texts, SLICE_BYTES):
                rows, chunks, owned = _chunks(texts.slice(start, stop - start), overlap, chunk_words)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows + start)), chunks.cast(pa.string()),
                                                  pa.array(owned, pa.int32())], names=["language", "chunk", "owned"])

    parsed = source.mapInArrow(run, "language string, chunk string, owned int")
    return parsed.groupBy("language", "chunk", "owned").agg(F.count("*").alias("parsed"))


def _chunks(texts: pa.Array, overlap: int, chunk_words: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Text, words and number of owned words of each chunk."""
    data, words = text_bytes(texts), Words(texts, WORD_BYTES)
    count = len(words.hashes)
    if not count:
        return np.zeros(0, np.int64), pa.array([], pa.large_string()), np.zeros(0, np.int64)
    broken = np.concatenate([[0], np.cumsum(BREAKS[data])])
    first = words.bounds[:-1][words.counts() > 0]
    # Whether a new piece begins with the word; one more entry stands for the end.
    opens = np.ones(count + 1, bool)
    opens[1:count] = broken[words.starts[1:]] > broken[words.ends[:-1]]
    opens[first] = True
    at, hashes = words.runs(min(overlap, 64) or 1)
    begins = np.unique(np.concatenate([first, at[hashes % np.uint64(chunk_words) == 0]]))
    # Where the words never choose a place, as in endless repetitions, a chunk ends at sixteen times the usual length.
    longest = 16 * chunk_words
    sizes = np.diff(begins, append=count)
    extra = (sizes - 1) // longest
    begins = np.repeat(begins, extra + 1) + longest * (np.arange(len(begins) + extra.sum())
                                                             - np.repeat(np.cumsum(extra + 1) - extra - 1, extra + 1))
    ends = np.append(begins[1:], count)
    next_piece = np.minimum.accumulate(np.where(opens, np.arange(count + 1), count)[::-1])[::-1]
    last = np.minimum(ends + overlap, next_piece[ends])
    # All words in a row, each followed by one byte.
    place = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])
    source = np.repeat(words.starts - place[:-1], np.diff(place)) + np.arange(place[-1])
    row = LOWER[data[np.minimum(source, len(data) - 1)]]
    row[place[1:] - 1] = np.where(opens[1:], 10, 32)
    owner = np.searchsorted(words.bounds, begins, side="right") - 1
    return owner, spans_of(row, place[begins], place[last]), ends - begins


class Phrases:
    """The phrases that the chunks of a slice own, found by the places of their first words."""

    _inside = np.ones(256, bool)
    _inside[[10, 32]] = False

    def __init__(self, languages: pa.Array, chunks: pa.Array, owned: np.ndarray, parsed: np.ndarray):
        self.languages, self.parsed = languages, parsed
        self.data, self.words = text_bytes(chunks), Words(chunks, self._inside)
        self.chunk = self.words.owners()
        self.first = np.flatnonzero(np.arange(len(self.chunk)) - self.words.bounds[self.chunk] < owned[self.chunk])
        # The word after which each word's piece of text ends, or its chunk.
        last = self.data[self.words.ends] == 10
        last[self.words.bounds[1:][self.words.counts() > 0] - 1] = True
        stops = np.flatnonzero(last)
        self.stop = stops[np.searchsorted(stops, np.arange(len(self.chunk)))]
        named = languages.dictionary_encode()
        seeds = np.array([int.from_bytes(hashlib.md5(name.encode()).digest()[:8]) for name in named.dictionary.to_pylist()], np.uint64)
        self.seed = seeds[named.indices.to_numpy()]

    def keys(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hashes of language and words."""
        return mix(run_hashes(self.words.hashes, at, size) ^ self.seed[self.chunk[at]])

    def possible(self, size: int, known: list[np.ndarray]) -> np.ndarray:
        """Places of phrases of ``size`` words whose parts of one word less may both be frequent."""
        at = self.first[self.first + size - 1 <= self.stop[self.first]]
        if size > 1:
            at = at[known[size - 2][_marks(self.keys(at, size - 1))]]
            at = at[known[size - 2][_marks(self.keys(at + 1, size - 1))]]
        return at

    def times(self, at: np.ndarray, keys: dict[str, pa.Array]) -> pa.Table:
        """How often each of the phrases was parsed, by the given columns."""
        table = pa.table(keys | {"times": self.parsed[self.chunk[at]]})
        found = table.group_by(list(keys), use_threads=False).aggregate([("times", "sum")])
        return found.select([*keys, "times_sum"]).rename_columns([*keys, "times"])


def _marks(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def map_phrases(dictionary: DataFrame, known: list[np.ndarray], results: str,
                find: Callable[[Phrases, list[np.ndarray]], Iterator[pa.Table]]) -> DataFrame:
    """Tables that ``find`` makes of every slice of chunks and the bitmaps ``known`` by number of words, which are sent packed."""
    shared = dictionary.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmaps = [np.unpackbits(bits, bitorder="little").view(bool) for bits in shared.value]
        for batch in batches:
            chunks = plain_texts(batch.column("chunk"))
            for start, stop in text_slices(chunks, SLICE_BYTES):
                some = [batch.column(name).slice(start, stop - start) for name in ("language", "owned", "parsed")]
                slice_ = Phrases(some[0], chunks.slice(start, stop - start), some[1].to_numpy(), some[2].to_numpy())
                for table in find(slice_, bitmaps):
                    yield from table.to_batches()

    return dictionary.mapInArrow(run, results)


def frequent_marks(dictionary: DataFrame, size: int, known: list[np.ndarray], at_least: int) -> np.ndarray:
    """Packed bitmap of the marks of all phrases of ``size`` words that may be frequent: 2 MiB, whatever their number.

    They are counted by hash, which moves far fewer bytes than their words.
    """
    def find(some: Phrases, bitmaps: list[np.ndarray]) -> Iterator[pa.Table]:
        at = some.possible(size, bitmaps)
        yield some.times(at, {"key": pa.array(some.keys(at, size).view(np.int64))})

    frequent = (map_phrases(dictionary, known, "key bigint, times bigint", find).groupBy("key").agg(F.sum("times").alias("times"))
                .filter(F.col("times") >= at_least))
    place = F.shiftrightunsigned("key", 64 - MARK_BITS) + 1
    blocks = frequent.groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)))
    bits = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for block, some in blocks.collect():
        bits[(block - 1) * len(some):block * len(some)] = np.frombuffer(some, np.uint8)
    return bits


def count_phrases(dictionary: DataFrame, known: list[np.ndarray]) -> DataFrame:
    """Exact number of ``times`` of every phrase that may be frequent: ``language``, ``phrase``, ``size`` (words), ``times``."""
    def find(some: Phrases, bitmaps: list[np.ndarray]) -> Iterator[pa.Table]:
        for size, bitmap in enumerate(bitmaps, 1):
            at = some.possible(size, bitmaps)
            at = at[bitmap[_marks(some.keys(at, size))]]
            found = some.times(at, {"language": some.languages.take(pa.array(some.chunk[at])),
                                    "phrase": spans_of(some.data, some.words.starts[at], some.words.ends[at + size - 1])})
            yield pa.table({"language": found["language"], "phrase": found["phrase"].cast(pa.string()),
                            "size": pa.array(np.full(len(found), size, np.int32)), "times": found["times"]})

    counted = map_phrases(dictionary, known, "language string, phrase string, size int, times bigint", find)
    return counted.groupBy("language", "phrase", "size").agg(F.sum("times").alias("times"))


def frequent_phrases(docs: DataFrame, text: str = "text", language: str = "lang", missing_language: str = "und",
                     at_least: int = FREQUENT, longest: int = LONGEST_PHRASE,
                     chunk_words: int = CHUNK_WORDS) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to ``longest`` words that occur ``at_least`` times in a language, and the words of each language.

    The first table has ``language``, ``phrase``, ``size`` (words) and ``times``, the second ``language`` and ``words``.
    """
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "phrases", fresh=True)
    parse(docs, text, language, missing_language, longest - 1, chunk_words).write.option("compression", "zstd").parquet(f"{folder}/dictionary")
    dictionary = spark.read.parquet(f"{folder}/dictionary")
    known: list[np.ndarray] = []
    for size in range(1, longest + 1):
        known.append(frequent_marks(dictionary, size, known, at_least))
    count_phrases(dictionary, known).filter(F.col("times") >= at_least).write.parquet(f"{folder}/phrases")
    totals = dictionary.groupBy("language").agg(F.sum(F.col("owned") * F.col("parsed")).alias("words"))
    return spark.read.parquet(f"{folder}/phrases"), totals


def cut_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """``floor(1000 * a * n / (left * right))`` of positive whole numbers, also where the products pass 64 bits."""
    whole = "decimal(18,0)"
    return F.call_function("div", (F.lit(1000) * a.cast(whole)).cast("decimal(20,0)") * n.cast(whole), left.cast(whole) * right.cast(whole))


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", missing_language: str = "und",
                 at_least: int = FREQUENT, longest: int = LONGEST_PHRASE, first: int = 2000,
                 chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """The ``first`` phrases of each language by how much more often they occur than their parts would by chance.

    Words are separated by spaces and tabs, A-Z is lower-cased, and phrases of
    two to ``longest`` words end at punctuation and line ends. A phrase that
    occurs ``a`` times scores ``floor(1000 * a * n / (l * r))`` where it is
    cut into parts that occur ``l`` and ``r`` times among ``n`` words; its lowest
    score counts, at the earliest such cut. Phrases that only occur inside one
    longer frequent phrase are left out. Null texts have no words, a null
    language is ``missing_language``, and repeated rows count each time. The
    result does not depend on ``chunk_words``, about how many words a chunk has.

    Returns ``lang``, ``rank`` (by score, ``a``, then the phrase's bytes), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    phrases, totals = frequent_phrases(docs, text, language, missing_language, at_least, longest, chunk_words)
    word = F.split("phrase", " ")
    cuts = (phrases.filter("size > 1").select("language", "phrase", "size", F.col("times").alias("a"), word.alias("word"),
                                              F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .select("language", "phrase", "size", "a", "cut", F.array_join(F.slice("word", 1, F.col("cut")), " ").alias("head"),
                    F.array_join(F.slice("word", F.col("cut") + 1, F.col("size")), " ").alias("tail")))
    times = phrases.select("language", "phrase", "times")
    cuts = (cuts.join(times.toDF("language", "head", "l"), ["language", "head"])
            .join(times.toDF("language", "tail", "r"), ["language", "tail"]).join(totals.withColumnRenamed("words", "n"), "language"))
    cuts = cuts.withColumn("score", cut_score(*map(F.col, ("a", "n", "l", "r"))))
    best = cuts.groupBy("language", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    # A longer phrase covers a shorter one if it occurs as often; then so does one with just one more word.
    covered = (cuts.select("language", F.inline(F.array(
        F.struct(F.col("head").alias("phrase"), ((F.col("cut") == F.col("size") - 1) & (F.col("l") == F.col("a"))).alias("covers")),
        F.struct(F.col("tail").alias("phrase"), ((F.col("cut") == 1) & (F.col("r") == F.col("a"))).alias("covers")))))
        .filter("covers").select("language", "phrase").distinct())
    order = Window.partitionBy("language").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (best.join(covered, ["language", "phrase"], "left_anti").withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= first)
            .select(F.col("language").alias("lang"), F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))


def run_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 most telling phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
