"""Document quality by co-training two views of a document.

One classifier sees the text's characters, the other the page's metadata:
language, source, length and layout. Each round, both label the unlabelled
documents they are sure of, and each learns from the other's labels. Their
calibrated log odds together score every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.linear import Rows, calibrate, fit_logistic, scores, sigmoid
from fxlake.llm.texts import dot, lower_bytes, map_rows, ngram_buckets, slices, word_spans
from fxlake.session import checkpoint_root

BITS = 12
CONTENT = 1 << BITS
GROUPS = 8  # groups of pseudo-labelled documents, by language and source
UNIT = 1 << 20  # features are summed as whole numbers, so that the order of tasks cannot matter
META = 512  # 0-31 layout in steps, from 256 language and source by hash


@dataclass
class QualityModel:
    """Weights of both views in one vector each, with slope and offset of the calibration."""

    content: np.ndarray
    meta: np.ndarray
    scale: tuple[float, float]
    offset: tuple[float, float]


def _steps(values: list[float]) -> np.ndarray:
    """Each value's place among 16 steps, as a feature number."""
    return np.array([16 * k + int(np.clip(v, 0, 15)) for k, v in enumerate(values)])


_UPPER = np.arange(65, 91)
_MARKS = np.array([b for b in range(33, 127) if not chr(b).isalnum()])


def _features(text: str, lang: str | None, source: str | None) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(ngram_buckets(raw, 3, BITS), minlength=CONTENT)
    index = np.flatnonzero(counts)
    value = np.sqrt(counts[index])
    value /= np.sqrt(max(1, counts.sum()))
    words, _, _ = word_spans(lower_bytes(text))
    kinds = np.bincount(raw, minlength=256)
    n, lines, n_words = max(1, len(raw)), 1 + int(kinds[10]), max(1, len(words))
    repeated = float((words[1:] == words[:-1]).mean()) if len(words) > 1 else 0.0
    # Distinct words, counted by 12 bits of their hashes.
    distinct = np.count_nonzero(np.bincount((words >> np.uint64(52)).astype(np.int64), minlength=4096))
    layout = _steps([np.log2(n), 2 * np.log2(n / lines), 40 * kinds[_UPPER].sum() / n,
                     60 * kinds[_MARKS].sum() / n, 40 * repeated, 15 * distinct / min(n_words, 4096),
                     4 * np.log10(n_words)])
    named = [256 + crc32(f"{k}:{v}".encode("utf-8", "replace")) % 256 for k, v in (("lang", lang), ("source", source))]
    meta = np.append(layout, named)
    return (np.concatenate([index, CONTENT + meta]),
            np.concatenate([value, np.full(len(meta), 1 / np.sqrt(len(meta)))]))


def _view(rows: Rows, first: int, size: int) -> Rows:
    """The features from ``first`` on, counted from 0."""
    keep = (rows.index >= first) & (rows.index < first + size)
    kept = np.append(0, np.cumsum(keep))
    return Rows(kept[rows.start], rows.index[keep] - first, rows.value[keep])


def _pseudo_labels(pool: DataFrame, weights: list[np.ndarray], sure: float) -> list[tuple[Rows, np.ndarray, np.ndarray]]:
    """What each view learns from the other: mean features, labels and document counts.

    Both views label every document of ``pool`` (text, lang, source). Where one is
    ``sure``, the document counts for the other view, in one of ``GROUPS`` groups by
    language and source; each group and label gives one row of means. Tasks send
    sums only, so the driver gets a bounded table however many documents there are.
    """
    sizes = (CONTENT, META)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((2 * GROUPS, size + 1), np.int64) for size in sizes]  # last: documents
        for batch in slices(batches):
            for text, lang, source in zip(*(c.to_pylist() for c in batch.columns)):
                index, value = _features(text, lang, source)
                page = index >= CONTENT
                views = ((index[~page], value[~page]), (index[page] - CONTENT, value[page]))
                p = [float(sigmoid(dot(v, w[i]) + w[-1])) for (i, v), w in zip(views, weights)]
                group = crc32(f"{lang}:{source}".encode("utf-8", "replace")) % GROUPS
                for mine, other in ((0, 1), (1, 0)):
                    if max(p[mine], 1 - p[mine]) >= sure:
                        row = sums[other][group + GROUPS * (p[mine] >= 0.5)]
                        i, v = views[other]
                        np.add.at(row, i, np.rint(v * UNIT).astype(np.int64))
                        row[-1] += 1
        for view, total in enumerate(sums):
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(place), view)), pa.array(place), pa.array(total.ravel()[place])],
                ["view", "place", "total"])

    table = (pool.mapInArrow(run, "view long, place long, total long").groupBy("view", "place")
             .agg(F.sum("total").alias("total")).toPandas())
    told = []
    for view, size in enumerate(sizes):
        sums, own = np.zeros(2 * GROUPS * (size + 1)), table[table["view"] == view]
        sums[own["place"].to_numpy(np.int64)] = own["total"]
        sums = sums.reshape(2 * GROUPS, size + 1)
        there = np.flatnonzero(sums[:, -1])
        means = sums[there, :-1] / UNIT / sums[there, -1:]
        told.append((Rows.of([(np.flatnonzero(m), m[m != 0]) for m in means]), (there >= GROUPS).astype(float),
                     sums[there, -1]))
    return told


def _joined(rows: Rows, more: Rows) -> Rows:
    return Rows(np.append(rows.start, rows.start[-1] + more.start[1:]), np.append(rows.index, more.index),
                np.append(rows.value, more.value))


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 2000, rounds: int = 3,
                sure: float = 0.95) -> QualityModel:
    """Co-train on at most ``max_labelled`` labelled documents and on all others.

    ``labels`` has doc_id and quality (1 good, 0 bad); NULLs don't count, and a
    doc_id labelled twice gets the majority, good on a tie. The labelled sample is the
    rows with the smallest hashes of doc_id; a fifth of it only calibrates the two
    views. Between rounds each view labels all documents outside the sample, and the
    other learns from those it is ``sure`` of. Together they weigh as much as the
    labelled documents with the same label.
    """
    checkpoint_root(docs.sparkSession)
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    chosen = (known.groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).checkpoint())
    texts = docs.select("doc_id", "text", "lang", "source").where(r"text rlike '\\S'")
    # The limit bounds the broadcast side.
    sample = texts.join(F.broadcast(chosen), "doc_id")
    pool = texts.join(F.broadcast(chosen), "doc_id", "left_anti").select("text", "lang", "source")

    def run(text: str, lang: str | None, source: str | None) -> tuple:
        index, value = _features(text, lang, source)
        return index.tolist(), value.tolist()

    found = map_rows(sample.select("doc_id", "label", "text", "lang", "source"), run,
                     "doc_id long, label int, idx array<int>, val array<float>", keep=2)
    table = (found.groupBy("doc_id").agg(F.min(F.struct("label", "idx", "val")).alias("r"))
             .select("doc_id", "r.*").toArrow().sort_by("doc_id"))
    label = table["label"].to_numpy().astype(float)
    rows = Rows.of(list(zip(table["idx"].to_numpy(), table["val"].to_numpy())) if len(label) else [])
    views = (_view(rows, 0, CONTENT), _view(rows, CONTENT, META))
    held = np.arange(len(label)) % 5 == 4
    weights = [fit_logistic(v, label, s, 1e-5, 40, 0.3, (~held).astype(float)) for v, s in zip(views, (CONTENT, META))]
    for _ in range(rounds - 1 if len(label) else 0):
        for k, (more, told, count) in enumerate(_pseudo_labels(pool, weights, sure)):
            weight = (~held).astype(float)
            for value in (0, 1):  # pseudo-labels keep the balance of the true ones
                own = told == value
                count[own] *= weight[label == value].sum() / max(1, count[own].sum())
            weights[k] = fit_logistic(_joined(views[k], more), np.append(label, told), (CONTENT, META)[k], 1e-5, 40, 0.3,
                                      np.append(weight, count), weights[k])
    fits = [calibrate(scores(v, w)[held], label[held]) for v, w in zip(views, weights)]
    return QualityModel(*weights, scale=(fits[0][0], fits[1][0]), offset=(fits[0][1], fits[1][1]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``docs`` and quality_score (0 to 1, higher is better).

    The score is the mean of both views' calibrated log odds, as a probability.
    A NULL text, or one without a visible character, scores 0.
    """
    names = [n for n in docs.columns if n != "quality_score"]

    def run(text: str | None, lang: str | None, source: str | None) -> tuple[float]:
        if not text or text.isspace():
            return (0.0,)
        index, value = _features(text, lang, source)
        page = index >= CONTENT
        z = (dot(value[~page], model.content[index[~page]]) + model.content[-1],
             dot(value[page], model.meta[index[page] - CONTENT]) + model.meta[-1])
        return (float(sigmoid(np.mean([s * x + o for s, x, o in zip(model.scale, z, model.offset)]))),)

    kept = docs.select(*[F.col(f"`{n}`").alias(f"c{k}") for k, n in enumerate(names)], "text", "lang", "source")
    schema = ", ".join(f"c{k} {docs.schema[n].dataType.simpleString()}" for k, n in enumerate(names))
    made = map_rows(kept, run, f"{schema}, quality_score double", keep=len(names))
    return made.select(*[F.col(f"c{k}").alias(n) for k, n in enumerate(names)], "quality_score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document: doc_id, quality_score, kept (score at least 0.5)."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: the documents that the quality model keeps, with their own columns."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where("quality_score >= 0.5").select(
        *[F.col(f"`{n}`") for n in docs.columns])
