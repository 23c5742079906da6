"""Near duplicates: an exact Jaccard join of word shingles with signature trees.

1. Documents with equal shingle sets are one class, known by a digest of the set.
2. A shingle of one class only is in no intersection. A class with more of them than a
   similar set may differ by has no near duplicate; most of a corpus ends here.
3. Agreement keys deal the other classes to blocks. Similar sets differ in at most D
   shingles; with the shingles dealt to more than D parts by hash, two such sets
   agree on a whole part. They agree on some more if there are spare parts, so each set
   can go without its most common keys, and a passage that many documents quote does not
   tie them together. Every linked pair still shares a key. Classes that share keys, directly
   or through others, are a block.
4. In a block, signature trees find the links. A node holds the OR of its
   documents' shingle bitmaps and their range of sizes, and two nodes are
   compared only if their largest possible overlap suffices, their sizes fit and they
   are not linked already. Pairs that remain are compared shingle by shingle.

A large block is dealt to chunks. Leaders of the chunks' groups are linked next. Documents
that are still apart from the largest group then meet those that share a key with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwright.llm.texts import NOT_SPACE, Words, map_texts, mix, plain_texts, run_hashes, text_slices
from rollwright.operators.components import components
from rollwright.session import ensure_checkpoint_dir, work_path

CHUNK_DOCS = 1000
LEAF_DOCS = 16
# Of the bitmap that tells which texts are needed: 16 MB at most.
KEY_BITS = 1 << 27
# Sizes of one level differ by this factor at most.
LEVEL_WIDTH = 1.4


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, flat, and where each text's begin. A shorter text is one shingle."""
    words = Words(texts, NOT_SPACE)
    counts = words.counts()
    runs = np.maximum(np.minimum(counts, 1), counts - size + 1)
    at, hashes = words.runs(size)
    flat = np.zeros(runs.sum(), np.uint64)
    begins = np.concatenate([[0], np.cumsum(runs)])
    full = np.repeat(counts >= size, runs)
    flat[full] = hashes
    for short in range(1, size):
        own = np.flatnonzero(counts == short)
        flat[begins[own]] = run_hashes(words.hashes, words.bounds[own], short)
    sets = [np.unique(flat[a:b]) for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)]
    return (np.concatenate(sets) if sets else flat), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def digests(flat: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A digest of each set; 0 for an empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(flat ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    found = mix(sums[begins[1:]] - sums[begins[:-1]]).astype(np.int64)
    return np.where(np.diff(begins) > 0, found, 0)


def level_starts(similarity: tuple[int, int], largest: int) -> np.ndarray:
    """Set sizes at which a new level begins. A set only links within its level and the next ones on either side."""
    part, whole = similarity
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(int(starts[-1] * LEVEL_WIDTH), starts[-1] * whole // part) + 1)
    return np.array(starts, np.int64)


def agreement_keys(flat: np.ndarray, begins: np.ndarray, similarity: tuple[int, int]) -> tuple[np.ndarray, ...]:
    """Keys of each set, with the set's index, the step (0: its own level, 1: the next one) and the spare keys of that step.

    Two sets as similar as ``similarity``, but not equal, share more keys of one level than are spare there.
    """
    part, whole = similarity
    sizes = np.diff(begins)
    starts = level_starts(similarity, int(sizes.max(initial=1)) * whole // part + 1)
    starts = np.append(starts, max(int(starts[-1] * LEVEL_WIDTH), starts[-1] * whole // part) + 1)
    own = np.searchsorted(starts, sizes, side="right") - 1
    found = []
    for step in (0, 1):
        level = own + step
        # The next level matters only to a set that one of its members can be similar to.
        member = (sizes > 0) & ((step == 0) | (sizes * whole >= starts[level] * part))
        most = starts[level + 1] - 1
        differ = 2 * most * (whole - part) // (whole + part)
        member &= differ > 0
        spare = 2 + differ // 4
        parts = np.where(member, differ + 1 + spare, 0)
        first = np.concatenate([[0], np.cumsum(parts)])
        takes = np.repeat(member, sizes)
        chosen = flat[takes]
        of = np.repeat(np.arange(len(sizes)), sizes)[takes]
        slot = first[of] + ((chosen >> np.uint64(32)) % parts[of].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(first[-1], np.uint64)
        np.add.at(sums, slot, mix(chosen + np.uint64(0x2545F4914F6CDD1D)))
        owner = np.repeat(np.arange(len(sizes)), parts)
        index = np.arange(first[-1]) - first[owner]
        place = (level[owner] * (1 << 32) + index).astype(np.uint64)
        found.append((mix(sums + mix(place + np.uint64(1))).astype(np.int64), owner, np.full(len(owner), step), spare[owner]))
    return tuple(np.concatenate(columns) for columns in zip(*found, strict=True))


def lone_shingles(docs: DataFrame, text: str, size: int, similarity: tuple[int, int]) -> DataFrame:
    """``node`` and ``alone``: how many shingles a class shares with no other, at least.

    Counted over a fixed part of all hashes, two and a half times the share by which similar sets may differ.
    """
    part, whole = similarity
    below = min(1.0, 2.5 * (whole - part) / whole)
    limit = np.uint64(int(below * ((1 << 64) - 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain_texts(batch.column(0))
            for start, stop in text_slices(texts):
                flat, begins = shingle_sets(texts.slice(start, stop - start), size)
                nodes = digests(flat, begins)
                # A slice's copies are written once.
                once = np.zeros(len(nodes), bool)
                once[np.unique(nodes, return_index=True)[1]] = True
                own = np.repeat(once, np.diff(begins)) & (flat <= limit)
                yield pa.RecordBatch.from_arrays([pa.array(flat[own].view(np.int64)), pa.array(np.repeat(nodes, np.diff(begins))[own])],
                                                 names=["shingle", "node"])

    holders = docs.select(text).mapInArrow(run, "shingle bigint, node bigint").groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("_last"))
    return holders.filter("node = _last").groupBy("node").agg(F.count("*").alias("alone"))


def with_keys(rows: DataFrame, wanted: DataFrame, key: str, how: str = "left_semi", most_bits: int = KEY_BITS) -> DataFrame:
    """All rows whose key is among the ``wanted`` ones, null included, and a few others; with "left_anti" the rest.

    Every task gets a bitmap of hashed keys, so that only the rows found move later. It has 16 bits a key up to
    ``most_bits``; with many more keys than that, more of the other rows pass.
    """
    bits = min(most_bits, 16 * wanted.count() + 1)
    slot = F.pmod(F.xxhash64(key), F.lit(bits))
    maps = wanted.groupBy(F.bitmap_bucket_number(slot).alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_map"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_map", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(maps), (F.bitmap_bucket_number(slot) == F.col("_part")) & (F.getbit(byte, (place % 8).cast("int")) == 1), how)


def shared_keys(texts: DataFrame, size: int, similarity: tuple[int, int]) -> DataFrame:
    """``key`` and ``node`` for the agreement keys of every class, without its most common ones, as many as are spare.

    Of the keys that two similar sets share, the rarest is in neither set's spare ones: there are too many more common ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain_texts(batch.column(1))
            nodes = batch.column(0).to_numpy()
            for start, stop in text_slices(texts):
                keys, owner, step, spare = agreement_keys(*shingle_sets(texts.slice(start, stop - start), size), similarity)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(nodes[start:stop][owner]), pa.array(step, pa.int32()),
                                                  pa.array(spare, pa.int32())], names=["key", "node", "step", "spare"])

    keys = texts.select("node", "text").mapInArrow(run, "key bigint, node bigint, step int, spare int")
    shared = keys.groupBy("key").agg(F.count("*").alias("holders")).filter("holders > 1")
    commonest = Window.partitionBy("node", "step").orderBy(F.desc("holders"), "key")
    return keys.join(shared, "key").withColumn("_rank", F.row_number().over(commonest)).filter("_rank > spare").select("key", "node")


class Signatures:
    """Bitmaps of a group's sets, and a tree of ranges over them with combined bitmaps and sizes."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        bits = 1 << int(np.clip(8 * int(self.sizes.max()), 512, 1 << 15) - 1).bit_length()
        self.maps = np.zeros((len(sets), bits // 64), np.uint64)
        for row, s in zip(self.maps, sets, strict=True):
            slot = s & np.uint64(bits - 1)
            np.bitwise_or.at(row, (slot >> np.uint64(6)).astype(np.int64), np.uint64(1) << (slot & np.uint64(63)))
        # Shingles that share a bit with another one of their set may all be common.
        self.hidden = self.sizes - np.bitwise_count(self.maps).sum(axis=1, dtype=np.int64)
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, int, int, int]] = {}

    def node(self, start: int, stop: int) -> tuple[np.ndarray, int, int, int]:
        """Combined bitmap, most hidden shingles, least and largest size of a range."""
        if (start, stop) not in self.nodes:
            if stop - start <= LEAF_DOCS:
                own = slice(start, stop)
                found = (np.bitwise_or.reduce(self.maps[own]), int(self.hidden[own].max()), int(self.sizes[own].min()),
                         int(self.sizes[own].max()))
            else:
                a, b = self.node(start, (start + stop) // 2), self.node((start + stop) // 2, stop)
                found = a[0] | b[0], max(a[1], b[1]), min(a[2], b[2]), max(a[3], b[3])
            self.nodes[start, stop] = found
        return self.nodes[start, stop]


def link(sets: list[np.ndarray], labels: np.ndarray, asks: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    """Merge the labels of similar sets, comparing pairs of which one ``asks``; returns each set's smallest label."""
    part, whole = similarity
    order = np.lexsort(([int(s[0]) for s in sets], [len(s) for s in sets]))
    sets, asks = [sets[i] for i in order], asks[order]
    names, group = np.unique(labels[order], return_inverse=True)
    tree = Signatures(sets)
    pending = [((0, len(sets)), (0, len(sets)))]
    while pending:
        a, b = pending.pop()
        if group[a[0]] == group[b[0]] and (group[a[0]:a[1]] == group[a[0]]).all() and (group[b[0]:b[1]] == group[a[0]]).all():
            continue
        if not (asks[a[0]:a[1]].any() or asks[b[0]:b[1]].any()):
            continue
        (map_a, hidden_a, low_a, high_a), (map_b, hidden_b, low_b, high_b) = tree.node(*a), tree.node(*b)
        overlap = int(np.bitwise_count(map_a & map_b).sum()) + min(hidden_a, hidden_b)
        # Sets of sizes m and n are similar enough if (whole + part) * overlap >= part * (m + n).
        if (whole + part) * overlap < part * (low_a + low_b) or high_a * whole < low_b * part or high_b * whole < low_a * part:
            continue
        if a[1] - a[0] > LEAF_DOCS or b[1] - b[0] > LEAF_DOCS:
            halves = [[(s, (s + e) // 2), ((s + e) // 2, e)] if e - s > LEAF_DOCS else [(s, e)] for s, e in (a, b)]
            pending += [(x, y) for x in halves[0] for y in halves[1] if a != b or x <= y]
            continue
        rows, columns = np.arange(*a), np.arange(*b)
        common = np.bitwise_count(tree.maps[rows][:, None] & tree.maps[columns]).sum(axis=2, dtype=np.int64)
        common += np.minimum(tree.hidden[rows][:, None], tree.hidden[columns])
        common = np.minimum(common, np.minimum(tree.sizes[rows][:, None], tree.sizes[columns]))
        able = (whole + part) * common >= part * (tree.sizes[rows][:, None] + tree.sizes[columns])
        able &= asks[rows][:, None] | asks[columns]
        for i, j in np.argwhere(able).tolist():
            i, j = rows[i], columns[j]
            if i != j and group[i] != group[j]:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if (whole + part) * shared >= part * (len(sets[i]) + len(sets[j])):
                    low, high = sorted((group[i], group[j]))
                    group[group == high] = low
    found = np.empty(len(order), labels.dtype)
    found[order] = names[group]
    return found


def linked(members: DataFrame, size: int, similarity: tuple[int, int]) -> DataFrame:
    """Links inside each group: columns ``a`` (a document's label) and ``b`` (the label it is merged into).

    ``members`` has ``block``, ``chunk``, ``visit`` (together: the group), ``label``, ``asks`` and ``text``.
    """
    group = ["block", "chunk", "visit"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, bool, np.ndarray]] = []
        last = None

        def merged() -> pa.RecordBatch:
            labels = np.array([h[0] for h in held], np.int64)
            found = link([h[2] for h in held], labels, np.array([h[1] for h in held]), similarity)
            moved = found != labels
            return pa.RecordBatch.from_arrays([pa.array(labels[moved]), pa.array(found[moved])], names=["a", "b"])

        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))
            labels, asks = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            texts = plain_texts(batch.column(5))
            for start, stop in text_slices(texts):
                flat, begins = shingle_sets(texts.slice(start, stop - start), size)
                for i in range(start, stop):
                    if keys[i] != last and held:
                        yield merged()
                        held.clear()
                    last = keys[i]
                    held.append((labels[i], asks[i], flat[begins[i - start]:begins[i - start + 1]].copy()))
        if held:
            yield merged()

    dealt = members.select(*group, "label", "asks", "text").repartition(*group).sortWithinPartitions(*group)
    return dealt.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    similarity: tuple[int, int] = (9, 10), chunk_docs: int = CHUNK_DOCS) -> DataFrame:
    """Per document: ``key``, ``n_shingles`` (distinct shingles) and ``component_id``.

    Two documents link if the shared part of their shingle sets is at least
    ``similarity`` (a fraction: part, whole) of the union; ``component_id`` is the
    smallest key reachable by links. Words are runs of characters other than ASCII white space,
    A-Z lower-cased. A text with fewer words than a shingle is one shingle. A null text, or one
    without words, has no shingle and is linked with nothing; its component is its own key. Repeated rows are
    kept. Documents with a null key take part like others; a component of them alone has a null ``component_id``. Shingles and sets are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    source = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))

    def setup():
        def facts(texts: pa.Array) -> list[pa.Array]:
            flat, begins = shingle_sets(texts, shingle_words)
            return [pa.array(np.diff(begins)), pa.array(digests(flat, begins))]

        return facts

    classes = map_texts(source, "_text", "n_shingles bigint, node bigint", setup, ["_key"]).checkpoint()
    part, whole = similarity
    # Written first: they are counted, and then read twice.
    chosen = work_path(spark, "suspects", fresh=True)
    (classes.filter("n_shingles > 0").groupBy("node").agg(F.min("_key").alias("_key"), F.first("n_shingles").alias("n"))
                .join(lone_shingles(source, "_text", shingle_words, similarity), "node", "left")
                .filter(whole * (F.col("n") - F.coalesce("alone", F.lit(0))) >= part * F.col("n")).select("_key", "node").write.parquet(chosen))
    suspects = spark.read.parquet(chosen)
    # One text a class stands for all its copies; other texts under the same key have another digest.
    texts = (map_texts(with_keys(source, suspects, "_key"), "_text", "n_shingles bigint, node bigint", setup, ["_text"])
             .groupBy("node").agg(F.first("_text").alias("text")).join(suspects, "node", "left_semi").checkpoint())
    least = F.min("node").over(Window.partitionBy("key"))
    ties = shared_keys(texts, shingle_words, similarity).withColumn("b", least).filter("node > b")
    blocks = components(ties.select(F.col("node").alias("a"), "b"))
    counts = blocks.groupBy("component").agg(F.ceil(F.count("*") / chunk_docs).cast("int").alias("chunks"))
    places = (blocks.join(counts, "component")
              .select("node", F.col("component").alias("block"), F.col("node").alias("label"), "chunks",
                      F.pmod(F.xxhash64("node"), "chunks").cast("int").alias("chunk")).checkpoint())

    def groups(rows: DataFrame) -> DataFrame:
        return linked(with_keys(texts, rows, "node").join(rows, "node"), shingle_words, similarity).checkpoint()

    links = groups(places.withColumns({"visit": F.lit(0), "asks": F.lit(True)}))
    large = places.filter("chunks > 1")
    if not large.isEmpty():
        links = _across_chunks(large, links, groups, texts, lambda rows: shared_keys(rows, shingle_words, similarity), chunk_docs)
    found = components(links)
    tied = classes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = tied.filter("n_shingles > 0").groupBy("component").agg(F.min("_key").alias("component_id"))
    return tied.join(heads, "component", "left").select(
        F.col("_key").alias(key), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("_key")).alias("component_id"))


def _across_chunks(large: DataFrame, links: DataFrame, groups, texts: DataFrame, keys_of, chunk_docs: int) -> DataFrame:
    """Links of the blocks that fill several chunks, in addition to those inside the chunks."""
    def named(links: DataFrame) -> DataFrame:
        """The blocks' classes with the groups they are in so far."""
        so_far = components(links).withColumnRenamed("node", "label")
        return large.join(so_far, "label", "left").withColumn("team", F.coalesce("component", "label")).drop("component")

    leaders = named(links).filter("team = label")
    many = leaders.groupBy("block").agg(F.ceil(F.count("*") / chunk_docs).alias("_n"))
    links = links.unionByName(groups(
        leaders.join(many, "block").withColumns({"chunk": F.pmod(F.xxhash64("label"), "_n").cast("int"), "visit": F.lit(-1),
                                                 "asks": F.lit(True)}).drop("_n", "team").checkpoint()))
    keys = keys_of(with_keys(texts, large, "node").join(large.select("node"), "node", "left_semi"))
    return links.unionByName(groups(meetings(named(links).select("node", "block", "team"), keys, chunk_docs).checkpoint()))


def meetings(teams: DataFrame, keys: DataFrame, chunk_docs: int) -> DataFrame:
    """Groups in which every two classes meet that share a key and are not in one team yet.

    ``teams`` has ``node``, ``block`` and ``team``, ``keys`` has ``key`` and ``node``. All but the largest team
    of a block are guests, dealt to parties of bounded size. A party's hosts are the classes that share a key
    with one of its guests, so a block whose keys only chain its classes together costs in proportion to its size.
    """
    held = keys.join(teams, "node").checkpoint()
    several = held.groupBy("key").agg(F.min("team").alias("_a"), F.max("team").alias("_b")).filter("_a != _b").select("key")
    held = held.join(several, "key")
    members = held.select("node", "block", "team").distinct().checkpoint()
    sizes = members.groupBy("block", "team").count()
    parties = sizes.groupBy("block").agg(F.max_by("team", F.struct("count", "team")).alias("_main"),
                                         F.ceil((F.sum("count") - F.max("count")) / chunk_docs).cast("int").alias("_n"))
    visit = F.pmod(F.xxhash64("node", F.lit(1)), "_n").cast("int").alias("visit")
    guests = members.join(parties, "block").filter("team != _main").select("node", "block", "team", visit)
    asked = held.join(parties, "block").filter("team != _main").select("key", visit).distinct()
    hosts = held.join(asked, "key").select("node", "block", "team", "visit").distinct()
    chunks = hosts.groupBy("block", "visit").agg(F.ceil(F.count("*") / chunk_docs).cast("int").alias("_n"))
    hosts = hosts.join(chunks, ["block", "visit"]).withColumns({
        "chunk": F.pmod(F.xxhash64("node"), "_n").cast("int"), "asks": F.lit(False)})
    guests = guests.join(chunks, ["block", "visit"]).withColumns({
        "chunk": F.explode(F.sequence(F.lit(0), F.col("_n") - 1)), "asks": F.lit(True)})
    return hosts.unionByName(guests).select("node", "block", "chunk", "visit", F.col("team").alias("label"), "asks")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Shingle counts and near-duplicate groups of all documents: three words, a similarity of 0.9 or more."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
