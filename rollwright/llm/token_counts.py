"""Token counts of whole texts, as a tokenizer library gives them.

Only lengths leave the Python workers. A text is cut where no token can cross,
equal pieces are encoded once per task, and new pieces go to the library in
batches of about equal bytes, so one very long text is many short pieces rather
than one long call. The memo of piece lengths is emptied when it is full.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.llm.texts import map_texts

MEMO_PIECES = 300_000
BATCH_BYTES = 1 << 18

# Where a text may be cut: at spaces and line ends if the tokenizer drops white space, before a lone space and a
# letter if a token may begin with a space, else at a lone space between two other characters.
_BEFORE_WORD = re.compile(r"(?<=\S)(?= [^\W\d_])")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
CUTS: dict[str, Callable[[str], list[str]]] = {
    "space dropped": lambda text: text.replace("\n", " ").split(" "),
    "space leads": _BEFORE_WORD.split,
    "space implied": _LONE_SPACE.split,
}


def batches_by_bytes(pieces: Iterable[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Lists of pieces of about ``limit`` bytes each; a longer piece is alone."""
    batch, held = [], 0
    for piece in pieces:
        size = 4 * len(piece) if not piece.isascii() else len(piece)
        if batch and held + size > limit:
            yield batch
            batch, held = [], 0
        batch.append(piece)
        held += size
    if batch:
        yield batch


def _library(name: str, data: bytes) -> tuple[Callable[[list[str]], list[int]], str]:
    """The function that counts tokens of pieces, and where texts may be cut for it."""
    if name.endswith(".json"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(data.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        keeps_space = bool(tokenizer.encode(" ", add_special_tokens=False).ids)
        return (lambda pieces: [len(e.ids) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)],
                "space leads" if keeps_space else "space dropped")
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=data)
    return lambda pieces: [len(ids) for ids in model.encode(pieces, num_threads=1)], "space implied"


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None,
                 memo_pieces: int = MEMO_PIECES) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``tokenizer`` is the path of a ``.json`` file for the tokenizers library or a
    ``.model`` file for sentencepiece; it is read once and sent to the tasks. No
    begin, end or other special token is added, nothing is truncated or padded,
    and special strings inside a text count as the library counts them. Null and
    empty texts have 0 bytes and 0 tokens.
    """
    with open(tokenizer, "rb") as file:
        data = docs.sparkSession.sparkContext.broadcast(file.read())

    def setup():
        count, cut = _library(tokenizer, data.value)
        split, memo = CUTS[cut], {"": 0}

        def lengths(texts: pa.Array) -> list[pa.Array]:
            parts = [split(t) for t in texts.to_pylist()]
            fresh = set().union(*parts) - memo.keys()
            if len(memo) + len(fresh) > memo_pieces:
                memo.clear()
                memo[""] = 0
                fresh = set().union(*parts) - memo.keys()
            for batch in batches_by_bytes(fresh):
                memo.update(zip(batch, count(batch), strict=True))
            return [pa.compute.binary_length(texts), pa.array([sum(map(memo.__getitem__, p)) for p in parts], pa.int64())]

        return lengths

    return map_texts(docs, text, "n_bytes bigint, n_tokens bigint", setup, keep)


def run_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a context window of ``limit``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(spark.read.parquet(f"{root}/documents.parquet"), tokenizer, keep=["doc_id"])
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
