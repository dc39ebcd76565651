"""Mix documents from several sources to target shares of the words.

Each document gets a random key from a hash. Within its source, documents are
taken in key order until the source's budget is spent; a budget above the
source's size takes whole passes first. The key at which a budget ends comes from
distributed prefix sums: sizes are added up per range of keys, the ranges' totals
are summed in order, and only the keys of the range with the end are sorted. A
document then needs its source's end alone, so texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.llm.texts import free_name
from fxlake.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
# Above this number of sources, Spark chooses how to join their budgets with the documents.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Word budget of each source: source, source_size, target.

    ``sizes`` has one row per source (source, source_size). Sources in
    code-point order, NULL last, get ``weights`` in turn. Together they get
    ``share`` times all words; none gets more than ``most`` times its own, and
    what one cannot take goes to the others by weight.

    A source is full if the common level (words per weight) reaches its limit.
    Ordered by limit per weight, the full ones are the first of the list, so
    one running sum finds the level.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = sizes.select("source", "source_size", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), ((rank - 1) % len(weights) + 1).cast("int")).alias("weight"))
    limit = most * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    from_here = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(from_here))
    return (weighted.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)).alias("target")))


def _source_ends(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Per source: s, source_size, target, passes, end and left.

    ``sized`` has one row per document (source, size, key). After the whole
    ``passes``, documents with a key below ``end`` are taken once more, and
    ``left`` words of those with this key. A source without words has no end.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    # Key ranges in proportion to the source's share of the rows, a few per task of a shuffle.
    ranges = 8 * int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = F.sum("n").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    budget = F.floor("target")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    plan = (source_targets(totals.select("source", "source_size"), weights, share, most)
            .join(totals.select(F.col("source").alias("s"), F.ceil(ranges * F.col("n") / whole).alias("ranges")),
                  F.col("source").eqNullSafe(F.col("s"))).drop("source")
            .withColumn("passes", passes)
            .withColumn("rest", budget - F.col("passes") * F.col("source_size"))).checkpoint()
    keyed = (sized.join(plan.select("s", "ranges", "rest"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
             .withColumn("range", F.floor((F.col("key") / 2.0**64 + 0.5) * F.col("ranges"))))

    def holding_end(groups: DataFrame, order: str) -> DataFrame:
        """The group of each source in which ``rest`` runs out; ``rest`` becomes what is left for it."""
        before = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return (groups.withColumn("rest", F.col("rest") - F.coalesce(F.sum("words").over(before), F.lit(0)))
                .where("rest >= 0 and rest < words"))

    last = holding_end(keyed.groupBy("source", "range", "rest").agg(F.sum("size").alias("words")), "range")
    inside = keyed.drop("rest").join(
        last.select(F.col("source").alias("s"), F.col("range").alias("r"), "rest"),
        F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
    ends = holding_end(inside.groupBy("source", "key", "rest").agg(F.sum("size").alias("words")), "key")
    return (plan.drop("ranges", "rest")
            .join(ends.select("source", F.col("key").alias("end"), F.col("rest").alias("left")),
                  F.col("s").eqNullSafe(F.col("source")), "left").drop("source"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, seed: int = 0) -> DataFrame:
    """Every document with size, source_size, target and taken (words, repeats counted).

    Sizes are words (a NULL text has none). Every source gives its target,
    rounded down: the document at the cut gives only its first words. The
    order depends on ``seed``, doc_id and text alone, so reruns agree; equal
    rows are interchangeable. A NULL source is a source of its own. Columns of
    ``docs`` with the names of new ones are replaced. ``docs`` is read several
    times and must give the same rows each time.
    """
    checkpoint_root(docs.sparkSession)
    key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")
    ends = _source_ends(docs.select("source", _words("text").alias("size"), key).checkpoint(),
                        weights, share, most).checkpoint()
    if ends.count() <= BROADCAST_SOURCES:
        ends = F.broadcast(ends)
    made = ("size", "source_size", "target", "taken")
    whole = F.struct(*[F.col(f"`{n}`") for n in docs.columns]).alias("doc")
    placed = docs.select(whole, "source", key).join(ends, F.col("source").eqNullSafe(F.col("s")))

    def taken(rows: DataFrame, more: Column) -> DataFrame:
        return (rows.withColumn("taken", (F.col("passes") * F.col("size") + more).cast("long"))
                .select(*[F.col("doc")[n].alias(n) for n in docs.columns if n not in made], *made))

    at_end = F.col("key").eqNullSafe(F.col("end"))
    others = placed.where(~at_end).withColumn("size", _words(F.col("doc")["text"]))
    # One document per source, or copies of it with the same doc_id.
    last = placed.where(at_end).withColumn("size", _words(F.col("doc")["text"]))
    before = (Window.partitionBy("source").orderBy(F.col("doc")["doc_id"], "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("left") - F.coalesce(F.sum("size").over(before), F.lit(0))
    return (taken(others, F.when(F.col("key") < F.col("end"), F.col("size")).otherwise(0))
            .unionByName(taken(last, F.greatest(F.lit(0), F.least("size", left)))))


def _words(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken of every document: doc_id, size, source_size, target, taken."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: the texts of the mixture, each with its number of ``repeats``.

    A document at the cut has a row with its first words alone, besides the
    row of its whole passes. n_chars and size follow the row's text; taken is
    size times repeats.
    """
    mixed = mix_sources(docs).where("taken > 0")
    # Possessive, so that a long text needs no deep recursion.
    start = F.concat(F.lit(r"\A(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), F.expr("taken % size"), F.lit("}+"))
    whole = F.when(F.expr("taken >= size"), F.struct(
        F.col("text"), F.col("size"), F.expr("taken div size").alias("repeats")))
    cut = F.when(F.expr("taken % size > 0"), F.struct(
        F.call_function("regexp_extract", F.col("text"), start, F.lit(0)).alias("text"), F.expr("taken % size").alias("size"),
        F.lit(1).cast("long").alias("repeats")))
    part = free_name(mixed, "part")
    rows = mixed.withColumn(part, F.explode(F.array_compact(F.array(whole, cut))))
    made = {"text": F.col(f"{part}.text"), "size": F.col(f"{part}.size"),
            "n_chars": F.length(f"{part}.text").cast("long"), "taken": F.col(f"{part}.size") * F.col(f"{part}.repeats")}
    return rows.select(*[made.get(n, F.col(f"`{n}`")).alias(n) for n in mixed.columns if n != "repeats"],
                       F.col(f"{part}.repeats").alias("repeats"))
