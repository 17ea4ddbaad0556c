"""Jobs over a dataset folder: each applies one operator to its whole table.

The tables are ``documents`` (doc_id, text), ``pages`` (page_id, url, html), ``labels``
(doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.exact_copies import mark_exact_copies
from linkrank.llm.html_text import extract_text, fit_block_tree
from linkrank.llm.packing import pack_by_length
from linkrank.llm.pieces import decode_pieces, encode_pieces
from linkrank.llm.quality import judge_quality, log_ratios
from linkrank.llm.repeated_spans import remove_repeated_spans
from linkrank.llm.similar_texts import group_similar
from linkrank.llm.token_files import read_token_files, write_token_files
from linkrank.llm.toxicity import ToxicityModel, fit, score_toxicity
from linkrank.llm.urls import fit_url_model, judge_urls, labelled_urls
from linkrank.llm.warc import read_archives, write_archives
from linkrank.llm.whitening import fit_whitener, identity_error, store_vectors, whiten
from linkrank.session import scratch_dir
from linkrank.sources.tables import read_table

URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
VOCABULARY = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
PACKING_END_ID, FILE_END_ID = 1, 2
# Trusted documents that the quality model learns from, at most.
MOST_TRUSTED = 100_000
# Embeddings are whitened as fixed-point numbers: this many steps to 1, counted from an offset.
FIXED_POINT_STEPS, FIXED_POINT_OFFSET = 64, 1_000_000
WHITENED_COMPONENTS = 32


def tokenizer_file(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def piece_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every document's number of SentencePiece ids, their checksum, and that of the text decoded from them."""
    model = tokenizer_file(name=PIECES)
    coded = encode_pieces(read_table(spark, base, "documents"), model)
    return decode_pieces(coded, model).select(
        "doc_id", "n_tokens", F.crc32("tokens").alias("ids_crc32"), F.sha2("text", 256).alias("text_sha256")
    )


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    model = fit_url_model(labelled_urls(spark))
    return judge_urls(read_table(spark, base, "pages"), model, URL_RULES)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document in sequences of power-of-two length, with a checksum of each sequence's ids."""
    packed = pack_by_length(read_table(spark, base, "documents"), tokenizer_file(), PACKING_END_ID)
    return packed.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def token_file_contents(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write all documents as Huffman-coded token files, and describe each document as read back."""
    out = out_dir or scratch_dir(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), out, tokenizer_file(), FILE_END_ID)
    return read_token_files(spark, out).withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def exact_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """The document that stays for every document, by equality of white-space-normalised text."""
    return mark_exact_copies(read_table(spark, base, "documents"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts and quality decision of every document, against documents labelled as good."""
    docs = read_table(spark, base, "documents")
    good = read_table(spark, base, "labels").filter("quality = 1").select("doc_id")
    trusted = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TRUSTED)
    return judge_quality(docs, log_ratios(docs, trusted))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, base, "pages"), fit_block_tree(spark))


def toxicity_model(spark: SparkSession, base: str) -> ToxicityModel:
    """A model trained on the dataset's labels, without the held-out fifth."""
    labels = read_table(spark, base, "labels").filter(~held_out(F.col("doc_id")))
    return fit(read_table(spark, base, "documents"), labels)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document."""
    scored = score_toxicity(read_table(spark, base, "documents"), toxicity_model(spark, base))
    return scored.withColumn("held_out", held_out(F.col("doc_id")))


def similar_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are at least 80 per cent alike."""
    return group_similar(read_table(spark, base, "documents"))


def text_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    cut = remove_repeated_spans(read_table(spark, base, "documents"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def page_archive_records(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write all pages to web archives, and describe every record as read back."""
    out = out_dir or scratch_dir(spark, "archives")
    write_archives(read_table(spark, base, "pages"), out)
    return read_archives(spark, out).drop("payload")


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's coordinates along the principal components, one row for each component."""
    entry = f"cast(floor({FIXED_POINT_STEPS} * cast(c as double)) as long) + {FIXED_POINT_OFFSET}"
    finite = "not exists(embedding, c -> c is null or isnan(c) or abs(c) = double('infinity'))"
    rows = read_table(spark, base, "embeddings").filter(f"embedding is not null and {finite}")
    stored = scratch_dir(spark, "vectors")
    store_vectors(rows.select("vec_id", F.expr(f"transform(embedding, c -> {entry})").alias("vector")), stored)
    model = fit_whitener(spark, stored, WHITENED_COMPONENTS)
    shares = [float(e) / model.total_variance for e in model.variances]
    return whiten(spark, stored, model).select(
        "vec_id", F.posexplode("whitened").alias("place", "whitened"), F.col("deviation").cast("long").alias("deviation")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(identity_error(spark, stored, model)).alias("identity_error"),
    )
