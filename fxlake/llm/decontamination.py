"""Benchmark passages inside documents of any length.

An item leaks into a document that contains at least a given share of the
item's 5-word windows. A sketch of the item's smallest window hashes (MinHash,
bottom k) finds the documents to look at. How long a sketch is depends on the
item's size: of n windows, n - share * n may be missing, so one more than that
cannot all be missing. No leak escapes, and a document's length plays no part.
Candidates are then checked by all windows.

Everything is a Spark expression; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.session import checkpoint_root

SIZE = 5
#: Sketches of at most this many rows (16 bytes each) are sent to all executors.
BROADCAST_ROWS = 1_000_000


# Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces: each character counts as a word.
_UNSPACED = (r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF"
             r"\x{20000}-\x{3FFFF}])")


def _words(text: Column) -> Column:
    """Hashes of a text's words, without case and punctuation."""
    spaced = F.when(text.rlike(_UNSPACED), F.regexp_replace(text, _UNSPACED, " $1 ")).otherwise(text)
    return F.transform(F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{M}\p{N}]+"), ""), lambda w: F.xxhash64(w))


def _exploded(texts: DataFrame, *keys: str, size: int = SIZE) -> DataFrame:
    """(keys, window): one row per window of ``size`` words of each text.

    The words are hashed once, in a projection of their own, then shifted
    copies of the list are read side by side.
    """
    count = F.greatest(F.size("words") - (size - 1), F.lit(0))
    shifted = F.arrays_zip(*[F.slice("words", k + 1, count).alias(f"w{k}") for k in range(size)])
    return (texts.select(*keys, _words(F.col("text")).alias("words")).select(*keys, F.inline(shifted))
            .select(*keys, F.xxhash64(*[f"w{k}" for k in range(size)]).alias("window")))


def _near(table: DataFrame) -> DataFrame:
    """Broadcast a table whose rows were counted and are few enough; else leave the join to Spark."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def find_leaks(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """Leaks of ``items`` (item_id, text) into ``docs``: doc_id, row_key, item_id, containment.

    ``containment`` is the part of the item's distinct windows in the document.
    An item of fewer than five words has one window, all its words; one without a word never
    leaks. Every item counts by itself, also those that share an item_id or have none;
    equal rows count once. Of repeated documents, the leaks appear once per (doc_id,
    text), whose hash is ``row_key``.
    """
    checkpoint_root(docs.sparkSession)
    keyed_items = items.select(F.xxhash64("item_id", "text").alias("item_key"), "item_id", "text",
                               F.size(_words(F.col("text"))).alias("length")).dropDuplicates(["item_key"])
    short = [row.length for row in keyed_items.where(F.col("length").between(1, SIZE - 1))
             .select("length").distinct().collect()]

    def all_windows(texts: DataFrame, *keys: str) -> DataFrame:
        """Windows of five words, and of the lengths that shorter items have."""
        return reduce(DataFrame.union, [_exploded(texts, *keys), *[_exploded(texts, *keys, size=n) for n in short]])

    windows = reduce(DataFrame.union, [
        _exploded(keyed_items, "item_key"),
        *[_exploded(keyed_items.where(F.col("length") == n), "item_key", size=n) for n in short]]).distinct()
    numbered = windows.select(
        "item_key", "window", F.count("*").over(Window.partitionBy("item_key")).alias("n"),
        F.row_number().over(Window.partitionBy("item_key").orderBy("window")).alias("place")).checkpoint()
    sketch = numbered.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * share) + 1).select("window", "item_key")
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    found = all_windows(keyed, "row_key").join(_near(sketch), "window").select("row_key", "item_key").distinct().checkpoint()
    suspects = keyed.join(_near(found.select("row_key").distinct()), "row_key", "left_semi")
    shared = (all_windows(suspects.dropDuplicates(["row_key"]), "doc_id", "row_key")
              .join(_near(numbered.select("window", "item_key", "n")), "window")
              .groupBy("doc_id", "row_key", "item_key", "n").agg(F.countDistinct("window").alias("common")))
    return (shared.join(found, ["row_key", "item_key"], "left_semi")
            .where(F.col("common") >= F.ceil(F.col("n") * share))
            .join(keyed_items.select("item_key", "item_id"), "item_key")
            .select("doc_id", "row_key", "item_id", (F.col("common") / F.col("n")).alias("containment")))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, containment."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id", "item_id", "containment")


def drop_leaking_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: the documents that contain no benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    keyed = docs.select(F.struct(*[F.col(f"`{n}`") for n in docs.columns]).alias("doc"),
                        F.xxhash64("doc_id", "text").alias("row_key"))
    return keyed.join(_near(leaks.select("row_key").distinct()), "row_key", "left_anti").select("doc.*")
