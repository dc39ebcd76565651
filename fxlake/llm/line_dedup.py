"""Lines that many documents share, found batch by batch and dropped everywhere.

An index in a folder counts how many documents hold each line. It consists of
runs: tables of line hashes with counts, sorted by hash. A new batch of documents
is anti-joined with the lines that the runs already know as common, and what is
left becomes a run of its own. When a level has ``fanout`` runs, they are merged into
one run of the next level, so a batch meets few runs however many came before.

Documents are never read again for later batches. A list of the valid runs is
written last, so a batch that was stopped can be added again without harm.

Lines are compared without blanks at their ends and without ASCII case, by 128
bits of hashes.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.session import checkpoint_root, new_work_dir
from fxlake.sources.tables import read_text_file, write_text_file

_BLANKS = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HASHES = ["a", "b"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column) -> Column:
    """Hashes (a, b) of every line, in order; NULL for lines without a visible character."""
    trimmed = F.transform(_lines(F.translate(text, _UPPER, _UPPER.lower())), lambda line: F.btrim(line, F.lit(_BLANKS)))
    return F.transform(trimmed, lambda line: F.when(
        line != "", F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))))


def count_lines(docs: DataFrame, *groups: Column) -> DataFrame:
    """How many rows of ``docs`` hold each line: (groups, a, b, docs)."""
    keys = docs.select(*groups, F.explode(F.array_distinct(line_keys(F.col("text")))).alias("key")).where("key is not null")
    names = keys.columns[:-1]
    return keys.select(*names, "key.*").groupBy(*names, *_HASHES).agg(F.count("*").alias("docs"))


class LineIndex:
    """The runs in ``folder``. One writer at a time; a line is common from ``min_docs`` documents on."""

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = 10, fanout: int = 4):
        self.spark, self.folder, self.min_docs, self.fanout = spark, folder.rstrip("/"), min_docs, fanout
        state = json.loads(read_text_file(spark, f"{self.folder}/runs.json") or '{"batches": [], "levels": []}')
        self.batches: list[str] = state["batches"]
        self.levels: list[list[str]] = state["levels"]

    def _read(self, names: list[str]) -> DataFrame:
        empty = self.spark.createDataFrame([], "a long, b long, docs long")
        return reduce(DataFrame.union, (self.spark.read.parquet(f"{self.folder}/{n}") for n in names), empty)

    def _write(self, rows: DataFrame) -> str:
        name = f"run-{uuid.uuid4().hex}"
        rows.select(*_HASHES, "docs").orderBy(*_HASHES).write.parquet(f"{self.folder}/{name}")
        return name

    def add(self, batch: str, counts: DataFrame) -> None:
        """Add a batch's line counts (see ``count_lines``), unless a batch of this name is in the index.

        Lines that one run alone shows to be common need no further counting.
        """
        if batch in self.batches:
            return
        settled = self._read([n for level in self.levels for n in level]).where(F.col("docs") >= self.min_docs)
        levels = [list(level) for level in self.levels] or [[]]
        levels[0].append(self._write(counts.join(settled, _HASHES, "left_anti")))
        for k, level in enumerate(levels):
            if len(level) >= self.fanout:
                if k + 1 == len(levels):
                    levels.append([])
                levels[k + 1].append(self._write(self._merged(level)))
                levels[k] = []
        batches = [*self.batches, batch]
        write_text_file(self.spark, f"{self.folder}/runs.json", json.dumps({"batches": batches, "levels": levels}))
        self.batches, self.levels = batches, levels

    def _merged(self, names: list[str]) -> DataFrame:
        return self._read(names).groupBy(*_HASHES).agg(F.sum("docs").alias("docs"))

    def common(self) -> DataFrame:
        """Hashes (a, b) of the lines that at least ``min_docs`` documents hold."""
        merged = self._merged([n for level in self.levels for n in level])
        return merged.where(F.col("docs") >= self.min_docs).select(*_HASHES)


def drop_lines(docs: DataFrame, common: DataFrame) -> DataFrame:
    """``docs`` without the lines in ``common`` (a, b), plus n_lines and n_dropped.

    ``n_lines`` counts the lines before. A NULL or empty text is one empty line; empty
    lines always stay. Needs doc_id and text; other columns pass through, except
    those named like the new ones.

    Only the places of common lines travel to their documents; a document's own
    text is cut between these places, in time proportional to its length.
    """
    row = [F.xxhash64("doc_id", "text").alias("r"), F.xxhash64(F.lit(1), "doc_id", "text").alias("s")]
    placed = (docs.select(*row, F.posexplode(line_keys(F.col("text"))).alias("place", "key")).where("key is not null")
              .select("r", "s", "place", "key.*"))
    places = (placed.join(common, _HASHES).groupBy("r", "s")
              .agg(F.sort_array(F.collect_set("place")).alias("places")))
    whole = F.struct(*[F.col(f"`{n}`") for n in docs.columns]).alias("doc")
    joined = docs.select(whole, *row).join(places, ["r", "s"], "left").select(
        "doc", _lines(F.col("doc")["text"]).alias("lines"), F.coalesce("places", F.array().cast("array<int>")).alias("places"))
    starts = F.concat(F.array(F.lit(0)), F.transform("places", lambda p: p + 1))
    ends = F.concat("places", F.array(F.size("lines")))
    kept = F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice("lines", start + 1, end - start)))
    text = F.when(F.size("places") > 0, F.array_join(kept, "\n")).otherwise(F.col("doc")["text"])
    made = {"n_lines": F.size("lines").cast("long"), "n_dropped": F.size("places").cast("long")}
    return joined.select(*[(text if n == "text" else F.col("doc")[n]).alias(n) for n in docs.columns if n not in made],
                         *[value.alias(name) for name, value in made.items()])


def drop_common_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` of its rows hold (see ``drop_lines``).

    The documents enter a new index in ``batches`` parts, after one pass over the texts.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = new_work_dir(spark, "line-index")
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)).cast("int").alias("batch")
    count_lines(docs, part).write.partitionBy("batch").parquet(f"{folder}/batches")
    counted = spark.read.schema("a long, b long, docs long, batch int").parquet(f"{folder}/batches")
    index = LineIndex(spark, folder, min_docs)
    for number in range(batches):
        index.add(str(number), counted.where(F.col("batch") == number).drop("batch"))
    # Written first, so that Spark knows how many there are and can split a line that most documents hold.
    return drop_lines(docs, index.common().checkpoint())


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without lines that ten or more share: doc_id, n_lines, n_dropped, kept_sha256."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
