"""Pipeline from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), works on everything its predecessor kept, and is written as
Parquet before the next one reads it.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import jobs
from linkrank.llm.exact_copies import drop_exact_copies
from linkrank.llm.packing import pack_by_length
from linkrank.llm.repeated_spans import remove_repeated_spans
from linkrank.llm.similar_texts import drop_similar
from linkrank.llm.toxicity import drop_toxic, fit
from linkrank.session import scratch_dir
from linkrank.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models do not reject; they learn from the dataset's labels."""
    labels = read_table(spark, sf_dir, "labels").filter(~jobs.held_out(F.col("doc_id")))
    return drop_toxic(docs, fit(docs, labels))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return drop_similar(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 bytes and more that earlier ones hold.

    Characters that a cut went through are left out.  A document of which nothing is left stays, empty.
    """
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    cut = remove_repeated_spans(docs, carry=others, as_text=True).withColumnRenamed("kept", "text")
    if "n_chars" in others:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two length."""
    return pack_by_length(docs, jobs.tokenizer_file(), jobs.PACKING_END_ID)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is kept as a folder of ``out_dir``."""
    out = out_dir or scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
