"""Benchmark passages in documents, found by a prefix-filtered set join.

An item is cut into windows of 13 words (a shorter item is one window). A
document that holds a window holds all of its three-word shingles, so joining
the rarest one is enough: shingles are counted over the whole corpus, every
window is filed under its rarest shingle, and documents are joined on that
single token. The shingle's offset in the window says where the window would
begin (positional bound), it has to fit into the document (length bound), and
then all its words are compared.

Documents never move: the windows go to them, in blocks of at most
``BLOCK_WORDS`` item words. A benchmark of several blocks takes several passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.llm.texts import ALPHANUMERIC, Words, list_array, map_texts, plain_texts, run_hashes, text_slices

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
BLOCK_WORDS = 1_000_000


@dataclass
class Shingles:
    """Distinct shingle hashes in order, with a bitmap that turns most others away."""

    hashes: np.ndarray
    sizes: list[int]

    def __post_init__(self):
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def among(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Position and index of every occurrence of these shingles."""
        ats, found = [], []
        for size in self.sizes:
            at, hashes = words.runs(size)
            maybe = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
            at, hashes = at[maybe], hashes[maybe]
            index = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            same = self.hashes[index] == hashes
            ats.append(at[same])
            found.append(index[same])
        return np.concatenate(ats), np.concatenate(found)


class Windows:
    """Windows of a block of items, filed under their rarest shingle."""

    def __init__(self, items: list[str | None], texts: list[str]):
        words = Words(pa.array(texts, pa.large_string()), ALPHANUMERIC)
        self.items, self.words = items, words.hashes
        counts = words.counts()
        sizes = np.minimum(counts, WINDOW_WORDS)
        per_item = np.where(counts > 0, counts - sizes + 1, 0)
        self.item = np.repeat(np.arange(len(texts)), per_item)
        first = np.cumsum(per_item) - per_item
        self.begin = words.bounds[:-1][self.item] + np.arange(len(self.item)) - first[self.item]
        self.size = sizes[self.item]
        # Every shingle of every window: which window, where in it, and its hash.
        shingle = np.minimum(self.size, SHINGLE_WORDS)
        each = self.size - shingle + 1
        self._window = np.repeat(np.arange(len(self.item)), each)
        self._offset = np.arange(len(self._window)) - np.repeat(np.cumsum(each) - each, each)
        self._hash = np.zeros(len(self._window), np.uint64)
        for size in np.unique(shingle):
            own = np.flatnonzero(shingle[self._window] == size)
            self._hash[own] = run_hashes(self.words, self.begin[self._window[own]] + self._offset[own], int(size))
        self.shingles = Shingles(np.unique(self._hash), [int(s) for s in np.unique(shingle)])

    def file_by_rarity(self, counts: np.ndarray) -> None:
        """Keep one shingle a window: the rarest by ``counts`` (of ``shingles``), the first of equally rare ones."""
        index = np.searchsorted(self.shingles.hashes, self._hash)
        order = np.lexsort((self._offset, counts[index], self._window))
        own = order[np.flatnonzero(np.diff(self._window[order], prepend=-1))]
        own = own[np.argsort(self._hash[own], kind="stable")]
        self.window, self.offset, filed = self._window[own], self._offset[own], self._hash[own]
        hashes, self.first, self.many = np.unique(filed, return_index=True, return_counts=True)
        self.prefixes = Shingles(hashes, self.shingles.sizes)
        self._hash = self._window = self._offset = None

    def inside(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, first word and window of every window that occurs."""
        at, filed = self.prefixes.among(words)
        many = self.many[filed]
        turn = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        entry = np.repeat(self.first[filed], many) + turn
        at = np.repeat(at, many)
        window = self.window[entry]
        begin, size = at - self.offset[entry], self.size[window]
        text = np.searchsorted(words.bounds, at, side="right") - 1
        fits = np.flatnonzero((begin >= words.bounds[text]) & (begin + size <= words.bounds[text + 1]))
        text, begin, window, size = text[fits], begin[fits], window[fits], size[fits]
        same = np.ones(len(fits), bool)
        for j in range(WINDOW_WORDS):
            left = np.flatnonzero(same & (size > j))
            same[left] = words.hashes[begin[left] + j] == self.words[self.begin[window[left]] + j]
        return text[same], begin[same], window[same]


def item_blocks(benchmark: DataFrame, item: str, text: str, block_words: int) -> Iterator[Windows]:
    ids, texts, held = [], [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.coalesce(text, F.lit(""))).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        held += len(row[1]) // 2 + 1
        if held >= block_words:
            yield Windows(ids, texts)
            ids, texts, held = [], [], 0
    if texts:
        yield Windows(ids, texts)


def shingle_counts(docs: DataFrame, text: str, shingles: Shingles) -> np.ndarray:
    """How often each shingle occurs in the whole corpus."""
    shared = docs.sparkSession.sparkContext.broadcast(shingles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.hashes), np.int64)
        for batch in batches:
            texts = plain_texts(batch.column(0))
            for start, stop in text_slices(texts):
                _, found = shared.value.among(Words(texts.slice(start, stop - start), ALPHANUMERIC))
                total += np.bincount(found, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], names=["shingle", "times"])

    counted = docs.select(text).mapInArrow(run, "shingle int, times bigint").groupBy("shingle").agg(F.sum("times"))
    totals = np.zeros(len(shingles.hashes), np.int64)
    for shingle, times in counted.toLocalIterator():
        totals[shingle] = times
    return totals


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", keep: list[str] | None = None, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add what each document holds of the benchmark.

    * ``n_words``: its words (letters, digits and all characters beyond ASCII; A-Z lower-cased);
    * ``n_hit``: words inside an occurrence of a window;
    * ``passages``: the runs of such words, as first word and the one after the last, from 0;
    * ``items``: ids of the items with occurring windows, as sorted strings, each once.

    Null and empty texts have no words, and items without words no windows.
    Repeated items and repeated documents each get their full result; an item
    without an id counts for ``n_hit`` and is not listed.
    """
    columns = docs.columns if keep is None else keep
    found = docs.select(*dict.fromkeys([*columns, text])).withColumns({
        "n_words": F.lit(None).cast("bigint"), "_runs": F.expr("cast(array() as array<struct<start:int,stop:int>>)"),
        "_items": F.expr("cast(array() as array<string>)")})
    scanned = False
    for windows in item_blocks(benchmark, item, item_text, block_words):
        if not len(windows.item):
            continue
        if scanned:
            found = found.checkpoint()
        windows.file_by_rarity(shingle_counts(docs, text, windows.shingles))
        found = _scan(found, text, windows)
        scanned = True
    if not scanned:
        found = _scan(found, text, None)
    # Runs of several blocks may overlap: join them in order.
    runs = F.expr("""aggregate(array_sort(_runs), cast(array() as array<struct<start:int,stop:int>>), (done, r) ->
        case when size(done) > 0 and r.start <= element_at(done, -1).stop
             then concat(slice(done, 1, size(done) - 1),
                         array(named_struct('start', element_at(done, -1).start,
                                            'stop', greatest(r.stop, element_at(done, -1).stop))))
             else concat(done, array(r)) end)""") if scanned else F.col("_runs")
    found = found.withColumn("passages", runs)
    hit = F.aggregate("passages", F.lit(0).cast("bigint"), lambda n, r: n + r["stop"] - r["start"])
    return found.select(*[c for c in columns if c not in ("n_words", "n_hit", "passages", "items")], "n_words",
                        hit.alias("n_hit"), "passages", F.array_sort("_items").alias("items"))


def _scan(found: DataFrame, text: str, windows: Windows | None) -> DataFrame:
    """One pass over the documents for one block of windows; adds to the runs and items found so far."""
    shared = found.sparkSession.sparkContext.broadcast(windows)

    def setup():
        windows = shared.value

        def passages(texts: pa.Array) -> list[pa.Array]:
            words = Words(texts, ALPHANUMERIC)
            if windows is None:
                doc = begin = window = np.zeros(0, np.int64)
                stop = begin
                items, item_docs = [], doc
            else:
                doc, begin, window = windows.inside(words)
                stop = begin + windows.size[window]
                pairs = np.unique(np.stack([doc, windows.item[window]], 1), axis=0)
                pairs = pairs[[windows.items[i] is not None for i in pairs[:, 1]]] if len(pairs) else pairs
                items, item_docs = [windows.items[i] for i in pairs[:, 1]], pairs[:, 0]
            # Covered words: a run ends at a text's end even if the next text begins with one.
            depth = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(depth, begin, 1)
            np.add.at(depth, stop, -1)
            covered = np.cumsum(depth[:-1]) > 0
            opens = np.flatnonzero(covered & ~np.concatenate([[False], covered[:-1]]) | _at(words.bounds[:-1], covered))
            closes = np.flatnonzero(covered & ~np.concatenate([covered[1:], [False]]) | _at(words.bounds[1:] - 1, covered))
            of = np.searchsorted(words.bounds, opens, side="right") - 1
            first = words.bounds[of]
            runs = pa.StructArray.from_arrays([pa.array(opens - first, pa.int32()),
                                               pa.array(closes + 1 - first, pa.int32())], names=["start", "stop"])
            by_doc = np.arange(words.texts + 1)
            return [pa.array(words.counts(), pa.int64()), list_array(runs, np.searchsorted(of, by_doc)),
                    list_array(pa.array(items, pa.string()), np.searchsorted(item_docs, by_doc))]

        return passages

    out = map_texts(found, text, "_n bigint, _r array<struct<start:int,stop:int>>, _i array<string>", setup)
    return out.withColumns({"n_words": F.col("_n"), "_runs": F.concat("_runs", "_r"),
                            "_items": F.array_union("_items", "_i")}).drop("_n", "_r", "_i")


def _at(positions: np.ndarray, covered: np.ndarray) -> np.ndarray:
    """Covered words at these positions."""
    mark = np.zeros(len(covered), bool)
    mark[positions[(positions >= 0) & (positions < len(covered))]] = True
    return mark & covered


def contaminated(n_words: str = "n_words", n_hit: str = "n_hit") -> Column:
    """Whether benchmark passages make up at least a twentieth of a document."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def run_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words, benchmark words and benchmark items of every document, and whether it is contaminated."""
    found = find_passages(spark.read.parquet(f"{root}/documents.parquet"),
                          spark.read.parquet(f"{root}/benchmark.parquet"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))
