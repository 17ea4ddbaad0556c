"""Link records from the crawler table and from other tables of a dataset.

A crawler record may be delivered more than once; copies share their
``edge_id`` and all other values, so one row per ``edge_id`` is the record.
Distinct ids with the same (src, dst) are real parallel links and stay.
Ids are kept exactly as stored: case, white space and Unicode form count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINK_COLUMNS = ["edge_id", "src", "dst", "seen_at", "ingested_at"]


def has_text(col: Column) -> Column:
    return col.isNotNull() & (col != "")


def valid_link(df: DataFrame) -> Column:
    return has_text(df["src"]) & has_text(df["dst"])


def link_reject_reason(src: Column, dst: Column) -> Column:
    """Why a record cannot be a link: 'null_dst', 'empty_dst', 'empty_src' (NULL if it can)."""
    return (
        F.when(dst.isNull(), "null_dst")
        .when(dst == "", "empty_dst")
        .when(src.isNull() | (src == ""), "empty_src")
    )


def distinct_deliveries(records: DataFrame) -> DataFrame:
    """One row per delivery id; re-delivered copies collapse map-side before the shuffle."""
    return records.dropDuplicates(["edge_id"])


def clean_links(records: DataFrame) -> DataFrame:
    """Valid, de-duplicated link records: (edge_id, src, dst, seen_at, ingested_at)."""
    return records.where(valid_link(records)).select(*LINK_COLUMNS).distinct()


def link_deliveries(records: DataFrame) -> DataFrame:
    """Valid link records as they were delivered: (delivery, src, dst); copies of a record agree in all three."""
    delivery = F.xxhash64("edge_id", "seen_at", "ingested_at").alias("delivery")
    return records.where(valid_link(records)).select(delivery, "src", "dst")


def rejected_links(records: DataFrame) -> DataFrame:
    """Distinct records with a NULL or empty endpoint, with the reason."""
    rows = distinct_deliveries(records.where(~valid_link(records) | valid_link(records).isNull()))
    return rows.select(*LINK_COLUMNS, link_reject_reason(F.col("src"), F.col("dst")).alias("reason"))


def link_edges(records: DataFrame) -> DataFrame:
    """Edge rows (src, dst) of the crawler table, one per distinct valid edge_id."""
    return clean_links(records).select("src", "dst")


def purchase_edges(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Customers link to the parts they bought: one edge row per line item.

    ``src`` is the customer key as decimal text, ``dst`` the part key plus 20,
    so the two key ranges overlap and form cycles.  Repeated line items count.
    """
    o = orders.select("o_orderkey", "o_custkey")
    li = lineitem.select("l_orderkey", "l_partkey")
    joined = li.join(o, li["l_orderkey"] == o["o_orderkey"])
    return joined.select(
        F.col("o_custkey").cast("string").alias("src"),
        (F.col("l_partkey") + F.lit(20)).cast("string").alias("dst"),
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def journey_edges(events: DataFrame) -> DataFrame:
    """Each event links its type to the type of the same user's next event.

    Events are ordered per user by (ts, event_id, event_type), NULLs last.
    NULL users form no pairs; pairs with a NULL side are dropped.  The next
    event is found by numbering the globally sorted events and joining each
    position to the following one, so a user with a large share of all events
    is spread over many tasks instead of one window partition.
    """
    from linkrank.operators.ordering import add_positions

    ev = events.where(F.col("user_id").isNotNull()).select("user_id", "ts", "event_id", "event_type")
    numbered = add_positions(
        ev,
        [
            F.col("user_id").asc(),
            F.col("ts").asc_nulls_last(),
            F.col("event_id").asc_nulls_last(),
            F.col("event_type").asc_nulls_last(),
        ],
        "seq",
    )
    cur = numbered.select(F.col("seq"), F.col("user_id").alias("u1"), F.col("event_type").alias("src"))
    nxt = numbered.select(
        (F.col("seq") - 1).alias("seq"), F.col("user_id").alias("u2"), F.col("event_type").alias("dst")
    )
    pairs = cur.join(nxt, "seq").where(F.col("u1") == F.col("u2"))
    return pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")


# One edge per double-quoted href attribute, matched left to right.
HREF_PATTERN = r'href="([^"]*)"'


def page_links(pages: DataFrame) -> DataFrame:
    """Links found in raw HTML: (page_id, src = url, dst = href target), empty targets dropped."""
    rows = pages.where(F.col("url").isNotNull() & F.col("html").isNotNull())
    found = rows.select(
        "page_id",
        F.col("url").alias("src"),
        F.explode(F.regexp_extract_all(F.col("html"), F.lit(HREF_PATTERN), 1)).alias("dst"),
    )
    return found.where(F.col("dst") != "")
