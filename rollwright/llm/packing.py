"""Documents packed into training sequences of a fixed number of tokens, with as few sequences as possible.

A sequence is a configuration: so many pieces of one length, so many of another.
How often each configuration is used is a linear program over the histogram of
piece lengths. Multiplicative weights solve it: every group of lengths has a
price that rises while the group lags behind, and a knapsack finds the dearest
configuration at these prices. Its shares are rounded down to whole sequences,
filled with real lengths and closed to the last token where the stock allows;
what is left is packed largest first.

The histogram has at most as many entries as a sequence has tokens, so the plan
takes the same time and room for any number of documents. The documents
themselves are tokenised where they lie and never move.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwright.llm.texts import plain_texts, text_slices
from rollwright.llm.token_counts import batches_by_bytes
from rollwright.session import work_path

CAPACITY = 4096
END_OF_TEXT = 1
MEMO_PIECES = 900_000
SLICE_BYTES = 1 << 22

# The linear program: groups of lengths of equal volume, units that a sequence is measured in, and configurations priced.
GROUPS, UNITS, ROUNDS, STEP = 32, 128, 400, 0.2


class TokenIds:
    """Token ids of whole texts as a tokenizers file gives them.

    If the tokenizer drops white space, texts are cut there and each distinct
    piece is encoded once. Pieces made of Latin letters and a few closing marks
    are put together from their word, whatever its case, and their marks.
    """

    _plain = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!#$%&*+,\-./:;?@^_~]*)").fullmatch

    def __init__(self, data: bytes, memo_pieces: int = MEMO_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(data.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo_pieces = memo_pieces
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {"": b""}
        ab, comma, word, stop = self._encode(["ab", ",", "cdé", "."])
        self.separable = self._encode([" ", "Ab, \n CdÉ."]) == [b"", ab + comma + word + stop]
        if self.separable:
            # The model sees a letter beyond ASCII as the characters that stand for its bytes.
            self.letters = {ord(c): "".join(t for t, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(c))
                            for c in map(chr, range(0xDF, 0x100)) if c.isalpha()}
            self.separable = self._encode_word("ab") == ab and self._encode_word("cdé") == word

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where those of each text begin and end."""
        if self.separable:
            parts = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
            distinct = parts.flatten().dictionary_encode()
            found, index = self._known(distinct.dictionary.to_numpy(zero_copy_only=False).tolist()), distinct.indices.to_numpy()
            ends = np.asarray(parts.offsets) - parts.offsets[0].as_py()
        else:
            found, index, ends = self._encode(texts.to_pylist()), np.arange(len(texts)), np.arange(len(texts) + 1)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        first = np.cumsum(sizes) - sizes
        bounds = np.concatenate([[0], np.cumsum(sizes[index])])
        at = np.repeat(first[index] - bounds[:-1], sizes[index]) + np.arange(bounds[-1])
        return np.frombuffer(b"".join(found), np.uint32)[at], bounds[ends]

    def _encode(self, texts: Iterable[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for batch in batches_by_bytes(texts)
                for e in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word of lower-case Latin letters, which the tokenizer never cuts before it merges."""
        tokens = self.tokenizer.model.tokenize(word if word.isascii() else word.translate(self.letters))
        return array("I", [t.id for t in tokens]).tobytes()

    def _known(self, pieces: list[str]) -> list[bytes]:
        if len(self.pieces) > self.memo_pieces:
            self.pieces = {}
        if len(self.words) > self.memo_pieces:
            self.words = {"": b""}
        known, words, others = self.pieces, self.words, []
        for piece in pieces:
            if piece in known:
                continue
            if not (match := self._plain(piece)):
                others.append(piece)
                continue
            word, marks = match.groups()
            word = word.lower()
            if word not in words:
                words[word] = self._encode_word(word)
            if marks not in words:
                words[marks] = self._encode([marks])[0]
            known[piece] = words[word] + words[marks]
        known.update(zip(others, self._encode(others), strict=True))
        return [known[p] for p in pieces]


# --- which lengths share a sequence ----------------------------------------------------------------------------

@dataclass
class Filling:
    """``times`` sequences that each hold ``copies[length]`` pieces of every length in it."""

    times: int
    copies: dict[int, int]


def dearest_configuration(prices: np.ndarray, units: np.ndarray, room: int) -> list[int]:
    """Items of the greatest total price that fit into ``room`` units, any number of each: knapsack by dynamic programming.

    ``units`` is ascending; an item may be chosen repeatedly.
    """
    best, pick = np.zeros(room + 1), np.full(room + 1, -1)
    for size in range(1, room + 1):
        best[size] = best[size - 1]
        fitting = int(np.searchsorted(units, size, side="right"))
        if fitting:
            totals = prices[:fitting] + best[size - units[:fitting]]
            item = int(totals.argmax())
            if totals[item] > best[size]:
                best[size], pick[size] = totals[item], item
    chosen = []
    while room > 0:
        if pick[room] < 0:
            room -= 1
        else:
            chosen.append(int(pick[room]))
            room -= int(units[pick[room]])
    return chosen


def configuration_shares(counts: np.ndarray, capacity: int) -> tuple[list[np.ndarray], dict[tuple[int, ...], float]]:
    """Solve the linear program by multiplicative weights.

    ``counts[n]`` pieces have length n. Returns the lengths of each group, and
    how many sequences of each configuration (groups, largest first) cover the
    histogram; their sum is the volume of all pieces.
    """
    lengths = np.flatnonzero(counts)
    volume = counts[lengths].astype(float) * lengths
    middle = np.cumsum(volume) - volume / 2
    group = np.unique((middle * GROUPS // volume.sum()).astype(int), return_inverse=True)[1]
    pieces = np.bincount(group, weights=counts[lengths])
    sequences = volume.sum() / capacity
    units = np.maximum(1, np.rint(np.bincount(group, weights=volume) / pieces * UNITS / capacity)).astype(int)
    wanted = pieces / sequences
    placed = np.zeros(len(pieces))
    used: Counter[tuple[int, ...]] = Counter()
    for step in range(1, ROUNDS + 1):
        # How far each group lags behind, in sequences: the exponent of its weight.
        lag = (wanted * step - placed) * units / UNITS
        chosen = dearest_configuration(units * np.exp(STEP * (lag - lag.max())), units, UNITS)
        placed += np.bincount(chosen, minlength=len(pieces))
        used[tuple(sorted(chosen, reverse=True))] += 1
    groups = [lengths[group == g] for g in range(len(pieces))]
    return groups, {configuration: times * sequences / ROUNDS for configuration, times in used.most_common()}


class Stock:
    """Pieces of each length that have no place yet."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        self.left[:len(counts)] = counts
        self.held = self.left > 0
        self.capacity = capacity
        self.below = list(range(capacity + 1))

    def largest(self, limit: int) -> int:
        """The greatest length up to ``limit`` that is held, or 0."""
        passed = []
        while limit > 0 and not self.held[limit]:
            passed.append(limit)
            limit = self.below[limit] if self.below[limit] < limit else limit - 1
        for length in passed:
            self.below[length] = limit
        return limit

    def fill(self, start: Iterable[int], times: int) -> Filling | None:
        """Up to ``times`` equal sequences that begin with the lengths ``start``, full to the last token if possible."""
        copies: Counter[int] = Counter()
        room = self.capacity

        def place(length: int) -> bool:
            nonlocal room
            if length > room or self.left[length] <= copies[length]:
                return False
            copies[length] += 1
            room -= length
            return True

        for length in start:
            place(length)
        while room and not place(room):
            if copies and self._close(room, copies, place):
                break
            length = self.largest(room)
            while length > 0 and not place(length):
                length = self.largest(length - 1)
            if length <= 0:
                break
        copies = Counter({length: n for length, n in copies.items() if n})
        if not copies:
            return None
        times = min(times, *(int(self.left[length]) // n for length, n in copies.items()))
        for length, n in copies.items():
            self.left[length] -= n * times
            self.held[length] = self.left[length] > 0
        return Filling(times, dict(copies))

    def _close(self, room: int, copies: Counter[int], place: Callable[[int], bool]) -> bool:
        """Fill ``room`` exactly with two pieces of different lengths, as like as possible, so that short ones last."""
        small = np.flatnonzero((self.held[1:room] & self.held[room - 1:0:-1])[:(room - 1) // 2]) + 1
        for at in (len(small) - 1, len(small) // 2, 0) if len(small) else ():
            one, other = int(small[at]), room - int(small[at])
            if self.left[one] > copies[one] and self.left[other] > copies[other]:
                return place(one) and place(other)
        return False


def fillings(counts: np.ndarray, capacity: int) -> Iterator[Filling]:
    """Sequences that hold every piece once: ``counts[n]`` pieces of each length n up to ``capacity``.

    The shares of the linear program are rounded down and filled with real
    lengths; the rest goes largest first. Equal sequences come as one filling, so their number does not grow with the counts.
    """
    if not counts.any():
        return
    stock = Stock(counts, capacity)
    groups, shares = configuration_shares(counts, capacity)
    for configuration, share in shares.items():
        times = int(share)
        # The two smallest places are left open, so that a sequence can be closed exactly.
        fixed = Counter(configuration[:max(1, len(configuration) - 2)])
        while times > 0:
            start = []
            for group, wanted in fixed.items():
                for length in groups[group][::-1]:
                    some = min(wanted, int(stock.left[length]))
                    start += [int(length)] * some
                    wanted -= some
                    if not wanted:
                        break
            if len(start) < fixed.total() or (filling := stock.fill(start, times)) is None:
                break
            yield filling
            times -= filling.times
    while (filling := stock.fill((), int(stock.left.max()))) is not None:
        yield filling


class Places:
    """The place of the i-th piece of each length."""

    def __init__(self, plan: Iterable[Filling]):
        runs, taken, sequence = [], Counter(), 0
        for filling in plan:
            offset = 0
            for length, copies in filling.copies.items():
                runs.append((length, taken[length], copies, sequence, offset))
                taken[length] += copies * filling.times
                offset += copies * length
            sequence += filling.times
        runs = np.array(sorted(runs), np.int64).reshape(-1, 5)
        self.length, self.first, self.copies, self.sequence, self.offset = runs.T.copy()
        self.key = self._key(self.length, self.first)

    @staticmethod
    def _key(length: np.ndarray, number: np.ndarray) -> np.ndarray:
        return (length << 42) + number

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces by their length and their number among those of that length."""
        run = np.searchsorted(self.key, self._key(length, number), side="right") - 1
        turn = number - self.first[run]
        return self.sequence[run] + turn // self.copies[run], self.offset[run] + turn % self.copies[run] * length


# --- documents -------------------------------------------------------------------------------------------------

def cut_documents(docs: DataFrame, tokenizer: str, key: str, text: str, capacity: int, end_id: int, ids: bool) -> DataFrame:
    """Pieces of at most ``capacity`` tokens, numbered by task and length (``_task``, ``_number``)."""
    with open(tokenizer, "rb") as file:
        data = docs.sparkSession.sparkContext.broadcast(file.read())
    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    schema = (f"key {source.schema[0].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint, "
              "_task int, _number bigint" + (", ids array<bigint>" if ids else ""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = TokenIds(data.value), array("I", [end_id]).tobytes()
        task, numbers = TaskContext.get().partitionId(), [0] * (capacity + 1)
        width = 4 * capacity
        for batch in batches:
            texts = plain_texts(batch.column(1))
            for start, stop in text_slices(texts, SLICE_BYTES):
                rows, pieces, held = [], [], []
                tokens, bounds = encode.of(texts.slice(start, stop - start))
                for row in range(start, stop):
                    found = tokens[bounds[row - start]:bounds[row - start + 1]].tobytes() + end
                    for at in range(0, len(found), width):
                        piece = found[at:at + width]
                        length = len(piece) // 4
                        rows.append(row)
                        pieces.append((at // width, at // 4, length, zlib.crc32(piece), numbers[length]))
                        numbers[length] += 1
                        if ids:
                            held.append(piece)
                number, first, length, crc, turn = (pa.array(c) for c in zip(*pieces, strict=True))
                columns = [batch.column(0).take(pa.array(rows)), number.cast(pa.int32()), first, length, crc,
                           pa.array([task] * len(rows), pa.int32()), turn]
                if ids:
                    ends = np.concatenate([[0], np.cumsum(length.to_numpy())])
                    values = pa.array(np.frombuffer(b"".join(held), "<u4").astype(np.int64))
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values))
                yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in schema.split(", ")])

    return source.mapInArrow(run, schema)


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
         end_id: int = END_OF_TEXT, ids: bool = True) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the plan finds.

    ``tokenizer`` is the path of a ``.json`` file for the tokenizers library. A
    document is its tokens, without added special ones, and ``end_id``; a null
    or empty text is ``end_id`` alone. Only a document longer than ``capacity``
    is cut, into full pieces and a last one that may be shorter. Every row is a
    document of its own, also one that repeats another. Further columns of ``docs`` are not read.

    Returns one row per piece: the document's key, ``piece`` (from 0), ``start``
    (tokens of its document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers), ``ids`` if asked for, ``sequence_id``
    and ``offset`` (its place there, without gaps from 0). The pieces are written
    once to the work folder, so that a lost executor never changes their numbers.
    """
    spark = docs.sparkSession
    folder = work_path(spark, "pieces", fresh=True)
    cut_documents(docs, tokenizer, key, text, capacity, end_id, ids).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    counted = pieces.groupBy("_task", "length").agg(F.count("*").alias("_pieces"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counted.groupBy("length").agg(F.sum("_pieces")).collect():
        histogram[length] = n
    places = spark.sparkContext.broadcast(Places(fillings(histogram, capacity)))
    # Pieces of one length are numbered over all tasks: a task's own number after the counts of those before it.
    before = F.sum("_pieces").over(Window.partitionBy("length").orderBy("_task")) - F.col("_pieces")
    numbered = (pieces.join(counted.select("_task", "length", before.alias("_before")), ["_task", "length"])
                .withColumn("_number", F.col("_before") + F.col("_number")))
    kept = ["key", "piece", "start", "length", "ids_crc32", *(["ids"] if ids else [])]
    source = numbered.select("_number", *kept)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[1:]) + ", sequence_id bigint, offset bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.value.find(batch.column("length").to_numpy(), batch.column("_number").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sequence), pa.array(offset)],
                                             names=[*kept, "sequence_id", "offset"])

    return source.mapInArrow(run, schema).withColumnRenamed("key", key)


def sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The packed sequences themselves: ``ids`` in order, and the ``documents`` in them with the length of each piece."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", F.col(key).alias("key"), "ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids"),
                    F.transform("parts", lambda p: F.struct(p["key"].alias(key), p["length"].alias("length"))).alias("documents")))


def run_packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(spark.read.parquet(f"{root}/documents.parquet"), tokenizer, ids=False)
