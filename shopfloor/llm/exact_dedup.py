"""Exact duplicates: documents whose texts are equal apart from white space.

Copies are combined in three stages, and every stage groups by the whole normalised
text next to its digest, never by the digest alone.  A row then finds its group by its
SHA-256 digest, which no two different texts are known to share.  Each task
first combines the copies it reads; then the rest of a text's copies meet in one of
several salted groups; last, one row from each salted group meets the others.  A text
with any number of copies therefore reaches the final group as at most ``SALTS`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups that share out the copies of one text before the last stage.
SALTS = 16


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its group of equal texts and whether it stays.

    Returns doc_id, keep_id (smallest doc_id of the group), group_size, kept and
    text_sha256 of the normalised text.  Rows without a doc_id stay only where no row of
    the group has one; of rows that repeat both doc_id and text one stays.
    """
    text = normalised(F.col("text"))
    digest = F.sha2(text, 256).alias("text_sha256")
    salted = (
        docs.select("doc_id", digest, text.alias("_text"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("_salt"))
        .groupBy("text_sha256", "_text", "_salt")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    groups = (
        salted.groupBy("text_sha256", "_text")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .drop("_text")
    )
    repeat = F.row_number().over(Window.partitionBy("doc_id", "text_sha256").orderBy("doc_id"))
    return (
        docs.select("doc_id", digest)
        .withColumn("_repeat", repeat)
        .join(groups, "text_sha256")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_repeat") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts: that with the smallest doc_id, as in ``find_copies``.

    Whole rows pass through the same salted groups.  A text that is normalised already
    travels once, as part of the key.
    """
    text = normalised(F.col("text"))
    same = F.col("text").eqNullSafe(text)
    kept = [F.when(same, None).otherwise(F.col("text")) if c == "text" else F.col(c) for c in docs.columns]
    row = F.struct(same.alias("same"), *(c.alias(f"c{i}") for i, c in enumerate(kept)))
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    keys = ["_digest", "_text", "_salt"]
    rows = docs.select(
        F.sha2(text, 256).alias("_digest"), text.alias("_text"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("_salt"), row.alias("_row"), first.alias("_first")
    )
    for by in (keys, keys[:2]):
        rows = rows.groupBy(*by).agg(F.min_by("_row", "_first").alias("_row"), F.min("_first").alias("_first"))
    restored = lambda i, c: F.when(F.col("_row.same"), F.col("_text")).otherwise(F.col(f"_row.c{i}")) if c == "text" else F.col(f"_row.c{i}")
    return rows.select(*(restored(i, c).alias(c) for i, c in enumerate(docs.columns)))
