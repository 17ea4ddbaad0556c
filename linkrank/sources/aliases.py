"""Page ids that spell one address in different ways.

The page of an id has no white space at its ends, is in Unicode form NFC, and has its scheme and host in
lower case.  Paths and queries keep their case.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linkrank.functions.text import strip_line


@F.pandas_udf(StringType())
def composed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Unicode form NFC."""
    for part in texts:
        yield part.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def lower_host(page: Column) -> Column:
    """Lower-case an address up to the end of its host; text without '://' keeps its case."""
    head = F.regexp_extract(page, r"(?s)^(.*?://[^/?]*)", 1)
    return F.concat(F.lower(head), F.substring(page, F.length(head) + 1, F.length(page)))


def with_pages(links: DataFrame) -> DataFrame:
    """``links`` with the page of ``src`` and of ``dst`` as src_page and dst_page.

    Plain ASCII text is in form NFC already, so only rows with other characters leave the JVM.
    """
    stripped = links.withColumns({f"{c}_page": strip_line(F.col(c)) for c in ("src", "dst")})
    other = F.concat("src_page", "dst_page").rlike(r"[^\x00-\x7F]")

    def pages(rows: DataFrame, form) -> DataFrame:
        # Lower-casing can take a text out of form NFC, hence the second time.
        return rows.withColumns({c: form(lower_host(form(F.col(c)))) for c in ("src_page", "dst_page")})

    return pages(stripped.where(~other), lambda c: c).unionByName(pages(stripped.where(other), composed))


def merge_aliases(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merged link rows (src, dst) and the map (id, page) from stored ids to pages.

    Rows in which either page is empty are left out of both.
    """
    counted = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_rows"))
    paged = with_pages(counted).where("src_page <> '' and dst_page <> ''").checkpoint()
    both = [paged.select(F.col(c).alias("id"), F.col(f"{c}_page").alias("page")) for c in ("src", "dst")]
    merged = paged.select(F.col("src_page").alias("src"), F.col("dst_page").alias("dst"), F.col("_rows").alias("w"))
    return merged.groupBy("src", "dst").agg(F.sum("w").alias("w")), both[0].unionByName(both[1]).distinct()
