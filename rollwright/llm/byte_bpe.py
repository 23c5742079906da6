"""Byte-level BPE by a rank file, run by sentencepiece, and its exact inverse.

The rank file (one base64 token and its rank a line) becomes a sentencepiece
BPE model in memory: each byte is written as one printable character, a token's
score is its negative rank, so the best-scored merge is the lowest-ranked one,
and the normaliser changes nothing. Texts are first split by the vocabulary's
pattern; each pre-token is encoded on its own, equal ones once per task.
Decoding looks up the bytes of every id.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollwright.llm.texts import map_texts, release_memory
from rollwright.llm.token_counts import batches_by_bytes

# How texts for this kind of vocabulary are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_PIECES = 300_000
# Byte b is written as the character with code 256 + b.
_SHIFT = {b: 256 + b for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file in the order of their ranks, which must run from 0 without gaps."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return [ranks[i] for i in range(len(ranks))]


def written(token: bytes) -> str:
    return token.decode("latin-1").translate(_SHIFT)


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks; the id after the last is its unknown piece."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=written(token), score=-float(rank), type=proto.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0.0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


@cache
def newer_characters() -> str:
    """Letters and digits of this process's Unicode tables that the rank files' own library does not know as such.

    That library splits texts by an older Unicode version, to which they are symbols.
    """
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([b]): b for b in range(256)}
    known = tiktoken.Encoding("letters and digits", pat_str=r"[\p{L}\p{N}]+", mergeable_ranks=single, special_tokens={})
    found = set(regex.findall(r"[\p{L}\p{N}]", every))
    return "".join(sorted(found.difference(bytes(known.encode_ordinary(every)).decode())))


def splitter(pattern: str, newer: str) -> Callable[[str], list[str]]:
    """Function that splits a text by ``pattern``, with the ``newer`` characters taken for symbols."""
    compiled = regex.compile(pattern)
    if not newer:
        return compiled.findall
    is_newer = np.zeros(0x110000, bool)
    is_newer[[ord(c) for c in newer]] = True
    # A private-use character is neither letter, digit nor white space; it only stands in while splitting.
    as_symbols = dict.fromkeys(map(ord, newer), "\ue000")

    def split(text: str) -> list[str]:
        if text.isascii() or not is_newer[np.frombuffer(text.encode("utf-32-le"), np.uint32)].any():
            return compiled.findall(text)
        return [text[m.start():m.end()] for m in compiled.finditer(text.translate(as_symbols))]

    return split


def encode(docs: DataFrame, ranks: str, text: str = "text", keep: list[str] | None = None, pattern: str = PATTERN,
           memo_pieces: int = MEMO_PIECES) -> DataFrame:
    """Add ``ids``: the token ids of every whole text, without special tokens. Null and empty texts have none."""
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))
    newer = newer_characters()

    def setup():
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=piece_model(tokens.value))
        split = splitter(pattern, newer)
        # A pre-token that is a token itself is never merged from its parts.
        whole = {token: np.int32(i).tobytes() for i, token in enumerate(tokens.value)}
        memo: dict[str, bytes] = {}

        def ids(texts: pa.Array) -> list[pa.Array]:
            parts = [split(t) for t in texts.to_pylist()]
            fresh = set().union(*parts) - memo.keys()
            if len(memo) + len(fresh) > memo_pieces:
                memo.clear()
                fresh = set().union(*parts)
            merged = []
            for piece in fresh:
                known = whole.get(piece.encode())
                if known is None:
                    merged.append(piece)
                else:
                    memo[piece] = known
            for batch in batches_by_bytes(merged):
                found = model.encode([written(p.encode()) for p in batch], num_threads=1)
                memo.update((p, np.array(f, np.int32).tobytes()) for p, f in zip(batch, found, strict=True))
            joined = [b"".join(map(memo.__getitem__, p)) for p in parts]
            bounds = np.cumsum([0, *map(len, joined)]) // 4
            values = pa.Array.from_buffers(pa.int32(), int(bounds[-1]), [None, pa.py_buffer(b"".join(joined))])
            return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)]

        return ids

    return map_texts(docs, text, "ids array<int>", setup, keep)


def decode(encoded: DataFrame, ranks: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``: the bytes that each list of ids stands for. A null list gives empty bytes."""
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks))
    others = [c for c in encoded.columns if c != decoded]
    at = others.index(ids)
    source = encoded.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(others)])
    schema = StructType([*source.schema, *StructType.fromDDL("r binary")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(tokens.value, pa.large_binary())
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                lists = batch.column(at)
                found = pieces.take(lists.flatten())
                sizes = pa.compute.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
                ends = np.frombuffer(found.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(sizes)])]
                joined = pa.Array.from_buffers(pa.large_binary(), len(lists),
                                               [None, pa.py_buffer(ends.astype(np.int64)), found.buffers()[2]])
                yield pa.RecordBatch.from_arrays([*batch.columns, joined.cast(pa.binary())], names=schema.names)
        pieces = whole = batch = lists = found = joined = None
        release_memory()

    return source.mapInArrow(run, schema).toDF(*others, decoded)


def run_byte_bpe(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    both = decode(encode(spark.read.parquet(f"{root}/documents.parquet"), ranks, keep=["doc_id"]), ranks)
    return both.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
