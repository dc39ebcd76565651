"""Near-duplicate documents: a Jaccard join of word 5-grams with Bayesian pruning.

Texts with equal sets of 5-word windows form one node. Nodes that share a band
of MinHash values are compared value by value; a pair is dropped as soon as the
posterior probability that it reaches the threshold is below a tolerance. The
groups that remain are compared exactly.

Pairs never leave the task that finds them: a task returns each node's number
of links and one edge to the smallest node it is connected to, so a group of
any size costs rows in proportion to its members. Large groups are split into
blocks, and each pair of blocks is a task's work of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.texts import free_name, map_rows, mix, shingles
from fxlake.session import checkpoint_root

BANDS, ROWS = 25, 5
HASHES = BANDS * ROWS
_draw = np.random.default_rng(11)
_XOR = _draw.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_FACTOR = _draw.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)


def minhash(windows: np.ndarray) -> np.ndarray:
    """MinHash values of a set of window hashes."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (windows >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        values = (short[None, at: at + 2048] ^ _XOR[:, None]) * _FACTOR[:, None]
        np.minimum(low, (values ^ (values >> np.uint32(15))).min(1), out=low)
    return low


def _print(text: str | None) -> tuple[int, int, bytes, list[int]]:
    """Node id, number of windows, low bytes of the MinHash values, band keys."""
    windows = shingles(text or "")
    if not len(windows):
        return 0, 0, b"", []
    low = minhash(windows)
    bands = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        bands = mix(bands * np.uint64(31) + low[k::ROWS])
    return (int(mix(windows).sum().astype(np.int64)), len(windows), low.astype(np.uint8).tobytes(),
            bands.astype(np.int64).tolist())


def least_matches(threshold: float, tolerance: float, step: int = 25) -> list[int]:
    """Fewest equal values after each ``step`` of them that keep a pair in play.

    With a uniform prior on the similarity, the posterior probability of at
    least ``threshold`` is below ``tolerance`` for fewer. Two different values
    agree in their low byte once in 256 times.
    """
    similarity = (np.arange(2000) + 0.5) / 2000
    agree = similarity + (1 - similarity) / 256
    found = []
    for seen in range(step, HASHES + 1, step):
        for equal in range(seen + 1):
            likelihood = np.exp(equal * np.log(agree) + (seen - equal) * np.log(1 - agree + 1e-12)
                                - equal * np.log(max(equal, 1) / seen)
                                - (seen - equal) * np.log(max(seen - equal, 1) / seen))
            if likelihood[similarity >= threshold].sum() >= tolerance * likelihood.sum():
                found.append(equal)
                break
    return found


def likely_pairs(prints: np.ndarray, ends: np.ndarray, least: list[int], step: int = 25,
                 ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one run that survive the pruning; ``ends`` is each row's run end."""
    first, gap = np.arange(len(prints)), 1
    while len(first := first[first + gap < ends[first]]):
        a, b = first, first + gap
        equal = np.zeros(len(a), np.int64)
        for k, fewest in enumerate(least):
            part = slice(k * step, (k + 1) * step)
            equal += np.count_nonzero(prints[a, part] == prints[b, part], axis=1)
            keep = equal >= fewest
            a, b, equal = a[keep], b[keep], equal[keep]
        if len(a):
            yield a, b
        gap += 1


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row connected to each row by the links (a, b)."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def _whole_runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole runs of rows with equal first ``keys`` columns, and each row's run end."""
    held: list[pa.RecordBatch] = []

    def cut(last: bool) -> tuple[pa.Table, np.ndarray, pa.Table]:
        table = pa.Table.from_batches(held).combine_chunks()
        key = np.stack([table.column(k).to_numpy() for k in range(keys)], 1)
        starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(1)))
        stop = len(key) if last else int(starts[-1])
        bounds = np.append(starts[starts < stop], stop)
        return table.slice(0, stop), np.repeat(bounds[1:], np.diff(bounds)), table.slice(stop)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            table, ends, rest = cut(False)
            if len(ends):
                yield table, ends
            held = rest.to_batches()
    if held:
        table, ends, _ = cut(True)
        yield table, ends


def _in_blocks(rows: DataFrame, key: str, blocks: str, run: Callable, schema: str) -> DataFrame:
    """Hand every pair of blocks of every group to one call of ``run``.

    ``blocks`` is the group's number of blocks. Rows reach ``run`` by group, pair of blocks, node.
    """
    own = F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    paired = (rows.withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col(blocks) - 1).cast("int"))))
              .withColumn("lo", F.least("own", "other")).withColumn("hi", F.greatest("own", "other")))
    rest = [c for c in rows.columns if c not in (key, blocks, "node")]
    return (paired.select(key, "lo", "hi", "node", "own", *rest).repartition(key, "lo", "hi")
            .sortWithinPartitions(key, "lo", "hi", "node").mapInArrow(run, schema))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for all nodes of the edges (a, b) but the roots, the smallest of their component.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, to its smallest neighbour. Both are
    aggregations and joins; each round is checkpointed.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = (large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                 .union(low.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def link_documents(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-3,
                   block: int = 1000) -> DataFrame:
    """Per document: doc_id, row_key, copy_id, class_id and n_links.

    ``copy_id`` is equal for texts with equal sets of 5-word windows,
    ``class_id`` for all documents connected by links, and ``n_links`` counts
    the other sets with a similarity of at least ``threshold``. Words are
    compared without case and punctuation; a shorter text is one window. A
    text without a word (or NULL) is alone, with no link; repeated rows share a
    class. ``row_key`` identifies a (doc_id, text).

    Sets are told apart by 64-bit sums. ``tolerance`` is the Bayesian pruning's.
    """
    checkpoint_root(docs.sparkSession)
    least = least_matches(threshold, tolerance)
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    prints = map_rows(keyed, _print, "doc_id long, row_key long, node long, windows int, print binary, "
                      "bands array<long>", keep=2).checkpoint()
    nodes = prints.where("windows > 0").select("node", "windows", "print", "bands", "row_key").dropDuplicates(["node"])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in _whole_runs(batches, 3):
            node = table["node"].to_numpy()
            rows = np.frombuffer(b"".join(table["print"].to_pylist()), np.uint8).reshape(-1, HASHES)
            pairs = list(likely_pairs(rows, ends, least))
            if pairs:
                root = _roots(len(node), *(np.concatenate(x) for x in zip(*pairs)))
                moved = np.flatnonzero(root != np.arange(len(node)))
                yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[root[moved]])], ["a", "b"])

    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / block))
    meeting = banded.join(shared.drop("count"), "band").join(nodes.select("node", "print"), "node")
    groups = connected_components(_in_blocks(meeting, "band", "blocks", candidates, "a long, b long"))

    # Each node of a group once more with its text, to compare whole sets.
    groups = groups.union(groups.select(F.col("root").alias("node"), "root").distinct())
    members = groups.join(nodes.select("node", "windows", "row_key"), "node")
    sizes = members.groupBy("root").agg(F.greatest(F.ceil(F.count("*") / block), F.ceil(F.sum("windows") / 2_000_000)).alias("blocks"))
    texts = (keyed.join(members.select("row_key", "node", "root"), "row_key")
             .select("node", "root", "text"))

    def windows_of(text: str) -> tuple[bytes, bytes]:
        found = shingles(text)
        return found.tobytes(), minhash(found).astype(np.uint8).tobytes()

    sets = map_rows(texts, windows_of, "node long, root long, windows binary, print binary", keep=2).dropDuplicates(["node"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in _whole_runs(batches, 3):
            node, own, lo, hi = (table[c].to_numpy() for c in ("node", "own", "lo", "hi"))
            rows = np.frombuffer(b"".join(table["print"].to_pylist()), np.uint8).reshape(-1, HASHES)
            data = table["windows"].to_pylist()
            bounds = np.append(0, np.cumsum([len(d) // 8 for d in data]))
            _, ids = np.unique(np.frombuffer(b"".join(data), np.uint64), return_inverse=True)
            links, found = np.zeros(len(node), np.int64), []
            marked = np.zeros(int(ids.max()) + 1, bool)
            pairs = list(likely_pairs(rows, ends, least))
            a, b = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, int), np.zeros(0, int))
            # A pair inside one block counts where that block meets itself.
            keep = (lo[a] == hi[a]) | (own[a] != own[b])
            order = np.argsort(a[keep], kind="stable")
            a, b = a[keep][order], b[keep][order]
            for part in np.split(np.arange(len(a)), np.flatnonzero(np.diff(a)) + 1) if len(a) else []:
                one, others = a[part[0]], b[part]
                mine = ids[bounds[one]: bounds[one + 1]]
                marked[mine] = True
                for other in np.array_split(others, 1 + len(others) // 200):
                    common = np.array([np.count_nonzero(marked[ids[bounds[o]: bounds[o + 1]]]) for o in other])
                    size = len(mine) + bounds[other + 1] - bounds[other] - common
                    linked = other[common / size >= threshold]
                    links[one] += len(linked)
                    links[linked] += 1
                    found += [(np.full(len(linked), one), linked)] if len(linked) else []
                marked[mine] = False
            root = _roots(len(node), *(np.concatenate(x) for x in zip(*found))) if found else np.arange(len(node))
            kept = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[kept]), pa.array(node[root[kept]]), pa.array(links[kept])], ["a", "b", "n"])

    linked = _in_blocks(sets.join(sizes, "root"), "root", "blocks", verify, "a long, b long, n long").checkpoint()
    classes = connected_components(linked.select("a", "b"))
    counts = (linked.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n_links"))
              .join(classes, "node", "left"))
    own = F.when(F.col("windows") > 0, F.col("node")).otherwise(F.col("row_key"))
    return prints.withColumn("node", own).join(counts, "node", "left").select(
        "doc_id", "row_key", F.col("node").alias("copy_id"), F.coalesce("root", "node").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every document: doc_id, class_id, copy_id, n_links."""
    return link_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "class_id", "copy_id", "n_links")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: one document of each class stays, the one with the smallest doc_id.

    Among several with that doc_id, one stays, the same at every run.
    """
    key = free_name(docs, "kept_key")
    first = (link_documents(docs).groupBy("class_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
             .select(F.col("first.row_key").alias(key)))
    names = [F.col(f"`{n}`") for n in docs.columns]
    return docs.withColumn(key, F.xxhash64("doc_id", "text")).join(first, key).dropDuplicates([key]).select(*names)
