"""Clean a text corpus for training: five stages over a folder's ``documents`` table.

Each stage takes the documents that the one before kept, written as Parquet and
read again, so a lost executor never costs more than one stage's work. All but the last return
documents with the columns they had.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.llm import byte_bpe, decontaminate, near_duplicates, personal_data, toxicity
from rollwright.session import work_path

RANKS = "byte_bpe_multi_50k.tiktoken"


def packed(docs: DataFrame) -> DataFrame:
    """Texts beside a struct of all other columns, so that none of them meets one of an operator and no text is carried twice."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"), "text")


def unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return found.select(*["text" if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold; the classifier learns from the labelled ones among them."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~toxicity.held_out())
    scored = toxicity.score(packed(docs), toxicity.train(docs, labels), keep=["document", "text"])
    return unpacked(scored.filter(F.col("score") < toxicity.TOXIC_FROM), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles: the one with the smallest id.

    Repeated rows with one id and text stay once. Documents without an id cannot be told apart and all stay.
    """
    # A document is known by its id and text: one id may have several texts, each with copies of its own.
    named = docs.filter("doc_id is not null").withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text")))
    groups = near_duplicates.near_duplicates(named, key="_row", shingle_words=5, similarity=(4, 5))
    # Most documents are in one row and in no group: they stay where they are, and only the others meet their copies.
    marked = (groups.groupBy("_row").agg(F.count("*").alias("rows"), F.max(F.col("_row") != F.col("component_id")).alias("gone"))
              .filter("gone or rows > 1").checkpoint())
    once = near_duplicates.with_keys(named, marked, "_row").join(marked.filter("gone"), "_row", "left_anti").dropDuplicates(["_row"])
    return (near_duplicates.with_keys(named, marked, "_row", "left_anti").unionByName(once)
            .unionByName(docs.filter("doc_id is null"), allowMissingColumns=True).select(*docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    found = decontaminate.find_passages(packed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), keep=["document", "text"])
    return unpacked(found.filter(~decontaminate.contaminated()), docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; texts that hold none are unchanged, also null ones."""
    found = personal_data.find_personal_data(packed(docs), keep=["document", "text"], redacted=True)
    text = F.when(F.size("all_spans") > 0, F.col("redacted")).otherwise(F.col("text"))
    own = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    old = lambda c: F.col("text" if c == "text" else f"document.`{c}`")
    return found.select(*[F.when(F.size("all_spans") > 0, own[c]).otherwise(old(c)).alias(c) if c in own else old(c) for c in docs.columns])


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    both = byte_bpe.decode(byte_bpe.encode(docs, ranks, keep=["doc_id"]), ranks)
    return both.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("personal data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's table."""
    folder = work_path(spark, "corpus", fresh=True)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
