"""Exact duplicates found with a two-pass Bloom filter, in DataFrame operations only.

The first pass sets two bits for the hash of every text and keeps the bits that more than one
row has set; what it shuffles are bit positions with partial counts, never rows.  In the second
pass a row whose bits are not both among them has no copy and passes straight through.  Only the
others are shuffled and grouped by their hash.

The filter has a fixed number of bits, so the broadcast is bounded whatever the size of the
corpus.  When it fills up, more rows take the grouped path and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.session import checkpoint_dir

# 64-bit words of the Bloom filter; 2**21 words are 16 MB of bits.
FILTER_WORDS = 1 << 21


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def repeated_bits(hashes: DataFrame, words: int) -> DataFrame:
    """The filter (word, mask): bits that at least two rows of ``hashes`` (columns _word, _b1, _b2) set.

    The two bits of a row may be the same one; it is then counted once for that row.
    """
    bits = hashes.select("_word", F.explode(F.array_distinct(F.array("_b1", "_b2"))).alias("bit"))
    twice = bits.groupBy("_word", "bit").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return twice.groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("_mask"))


def mark_exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Sequence[str] = (),
    filter_words: int = FILTER_WORDS,
) -> DataFrame:
    """Group documents whose texts are equal up to the kind and amount of white space.

    Returns one row per input row: the id column, the ``carry`` columns, ``keep_id`` (smallest id
    among the equal texts), ``group_size``, ``kept`` (the row has that id) and ``text_sha256``
    (lower-case hex of the normalised text).

    Null and empty texts are equal to each other.  A repeated row shares the decision of its id.
    A null id never wins over another id; in a group of null ids only, ``keep_id`` is null and all
    rows are kept.  Columns that are not carried are ignored, whatever their names.
    """
    checkpoint_dir(docs.sparkSession)
    hashed = docs.select(
        F.struct(F.col(id_column).alias("id"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)]).alias("row"),
        F.unhex(F.sha2(normalised(F.col(text_column)), 256)).alias("sha"),
    )
    narrow = hashed.select(F.struct("row.id").alias("row"), "sha").checkpoint()

    def placed(rows: DataFrame) -> DataFrame:
        h = rows.withColumn("_h", F.xxhash64("sha"))
        return h.select(
            "row",
            "sha",
            F.pmod("_h", F.lit(filter_words)).alias("_word"),
            F.expr("cast(shiftrightunsigned(_h, 52) & 63 as int)").alias("_b1"),
            F.expr("cast(shiftrightunsigned(_h, 58) as int)").alias("_b2"),
        )

    seen_twice = F.broadcast(repeated_bits(placed(narrow), filter_words).checkpoint())
    own = F.expr("shiftleft(1L, _b1) | shiftleft(1L, _b2)")

    def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Rows without a copy, and rows that may have one."""
        tested = placed(rows).join(seen_twice, "_word", "left").withColumn(
            "_maybe", F.coalesce(F.col("_mask").bitwiseAND(own) == own, F.lit(False))
        )
        return tested.filter("not _maybe").select("row", "sha"), tested.filter("_maybe").select("row", "sha")

    groups = (
        split(narrow)[1]
        .groupBy("sha")
        .agg(F.min("row.id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .checkpoint()  # a table of its own: a hot text's rows can then be split in the join below
    )
    alone, repeated = split(hashed if carry else narrow)
    joined = repeated.join(groups, "sha").select("row", "sha", "keep_id", "group_size")
    passed = alone.select("row", "sha", F.col("row.id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return passed.unionByName(joined).select(
        F.col("row.id").alias(id_column),
        *[F.col(f"row.c{i}").alias(c) for i, c in enumerate(carry)],
        "keep_id",
        "group_size",
        F.col("row.id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without later copies of the same text, with the columns they came with.

    Rows that repeat an id together with its text are one document, and one row of them stays.
    """
    names = [f"_{i}" for i in range(len(docs.columns))]
    marked = mark_exact_copies(docs.toDF(*names), names[docs.columns.index(id_column)], names[docs.columns.index(text_column)], [n for n in names if n != names[docs.columns.index(id_column)]])
    kept = marked.filter("kept")
    once = kept.filter("group_size = 1").select(names)
    again = kept.filter("group_size > 1").dropDuplicates([names[docs.columns.index(id_column)], "text_sha256"])
    return once.unionByName(again.select(names)).toDF(*docs.columns)
