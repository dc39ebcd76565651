"""Phrases of two and three words that occur together far more often than their parts.

Counts live in weighted acyclic automata: reading a phrase word by word leads to its
count. A task builds the automaton of a shard of text from its sorted phrases and
cuts it by prefix range, that is by a hash of the first two words, so the phrases
that begin with a frequent word are spread as well. The automata of a range are
united and their weights added. To score a phrase of three words, it travels to the
range of its last two, where that range's automaton gives their count.

Words are 64-bit hashes until the end. Two words of a language would have to share one
to disturb a count; among a billion words that has a chance of three percent.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.llm.texts import mix, slices, word_spans
from fxlake.session import checkpoint_root

_BREAKS = b".,;:!?\n\x0b\x0c\r"  # end a piece of text; no phrase crosses them
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Bytes as they count in a word's hash: 0 between words, so NUL takes a value that UTF-8 never has.
_WORD_BYTES = bytes(0 if b in b" \t" + _BREAKS else _LOWER[b] or 255 for b in range(256))
_BREAK_BYTES = np.isin(np.arange(256), list(_BREAKS))


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, their summed weights, and each key's place among them."""
    found, place = np.unique(keys, return_inverse=True)
    order = np.argsort(place, kind="stable")
    starts = np.searchsorted(place[order], np.arange(len(found)))
    return found, np.add.reduceat(weights[order], starts) if len(found) else weights[:0], place


class Phrases(NamedTuple):
    """Sorted phrases with counts: pairs of words, and third words that follow them."""

    words: np.ndarray   # distinct word hashes in order; the other columns refer to them
    first: np.ndarray
    second: np.ndarray
    count: np.ndarray   # of each pair
    pair: np.ndarray    # which pair a third word follows
    third: np.ndarray
    count3: np.ndarray  # of the pair with this third word

    @staticmethod
    def union(parts: list[Phrases]) -> Phrases:
        """All phrases of the parts, counts added."""
        words = np.unique(np.concatenate([p.words for p in parts]))
        size = max(1, len(words))
        maps = [np.searchsorted(words, p.words) for p in parts]
        pairs = np.concatenate([m[p.first] * size + m[p.second] for m, p in zip(maps, parts)])
        keys, count, place = _summed(pairs, np.concatenate([p.count for p in parts]))
        offsets = np.cumsum([0, *(len(p.first) for p in parts)])
        longer = np.concatenate([place[p.pair + at] * size + m[p.third] for m, p, at in zip(maps, parts, offsets)])
        keys3, count3, _ = _summed(longer, np.concatenate([p.count3 for p in parts]))
        return Phrases(words, keys // size, keys % size, count, keys3 // size, keys3 % size, count3)

    def only(self, pairs: np.ndarray, longer: np.ndarray) -> Phrases:
        """The given pairs and longer phrases (places in order; a longer phrase needs its pair)."""
        used, place = np.unique(np.concatenate((self.first[pairs], self.second[pairs], self.third[longer])),
                                return_inverse=True)
        first, second, third = np.split(place, [len(pairs), 2 * len(pairs)])
        return Phrases(self.words[used], first, second, self.count[pairs],
                       np.searchsorted(pairs, self.pair[longer]), third, self.count3[longer])

    def ranges(self, number: int) -> Iterator[tuple[int, Phrases]]:
        """The phrases of each prefix range."""
        part = prefix_range(self.words[self.first], self.words[self.second], number)
        order, order3 = np.argsort(part, kind="stable"), np.argsort(part[self.pair], kind="stable")
        edges = np.searchsorted(part[order], np.arange(number + 1))
        edges3 = np.searchsorted(part[self.pair][order3], np.arange(number + 1))
        for k in np.unique(part):
            yield int(k), self.only(order[edges[k]:edges[k + 1]], order3[edges3[k]:edges3[k + 1]])

    def automaton(self) -> bytes:
        """The phrases as an automaton in which pairs with the same continuations share a state."""
        starts = np.searchsorted(self.pair, np.arange(len(self.first) + 1))
        state, sizes = np.arange(len(self.first)), np.diff(starts)
        marks = mix(mix(self.third.astype(np.uint64)) + self.count3.astype(np.uint64))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(marks, dtype=np.uint64)))
        _, chosen, place = np.unique(sums[starts[1:]] - sums[starts[:-1]], return_index=True, return_inverse=True)
        model = chosen[place] if len(place) else state
        # States count as equal only if all their arcs are.
        same = sizes == sizes[model]
        inside = np.arange(len(self.third)) - starts[self.pair]
        twin = np.where(same[self.pair], starts[model][self.pair] + inside, 0)
        differs = (self.third != self.third[twin]) | (self.count3 != self.count3[twin])
        same[self.pair[differs]] = False
        model = np.where(same, model, state)
        kept, state = np.unique(model, return_inverse=True)
        arcs = np.isin(self.pair, kept)
        columns = (self.words, np.diff(self.first, prepend=0), self.second, self.count, state, sizes[kept],
                   self.third[arcs], self.count3[arcs])
        return pickle.dumps([c if c.dtype == np.uint64 else c.astype(np.min_scalar_type(int(c.max(initial=0))))
                             for c in columns])

    @staticmethod
    def read(automaton: bytes) -> Phrases:
        """All phrases that an automaton accepts."""
        words, *rest = pickle.loads(automaton)
        first, second, count, state, sizes, third, count3 = (c.astype(np.int64) for c in rest)
        first = np.cumsum(first)  # stored as differences, which are small
        begin, many = (np.cumsum(sizes) - sizes)[state], sizes[state]
        pair = np.repeat(np.arange(len(first)), many)
        arc = np.arange(len(pair)) + np.repeat(begin - (np.cumsum(many) - many), many)
        return Phrases(words, first, second, count, pair, third[arc], count3[arc])


def prefix_range(first: np.ndarray, second: np.ndarray, number: int) -> np.ndarray:
    """Range (0 to ``number`` - 1) of phrases that begin with two words, given by their hashes."""
    return (mix(mix(first) + second) % np.uint64(number)).astype(np.int64)


def _shard(text: bytes) -> tuple[Phrases, np.ndarray, list[bytes]]:
    """Phrases of a text, and the count and spelling of each of its words."""
    hashes, starts, ends = word_spans(text, _WORD_BYTES)
    words, seen, ids, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    lowered = text.translate(_LOWER)
    spelled = [lowered[s:e] for s, e in zip(starts[seen].tolist(), ends[seen].tolist())]
    piece = np.cumsum(_BREAK_BYTES[np.frombuffer(text, np.uint8)], dtype=np.int32)[starts]
    size = max(1, len(words))
    at = np.flatnonzero(piece[:-1] == piece[1:])
    pairs, place, count = np.unique(ids[at] * size + ids[at + 1], return_inverse=True, return_counts=True)
    inner = np.flatnonzero(at[:-1] + 1 == at[1:])  # two pairs in a row make a phrase of three
    longer, count3 = np.unique(place[inner] * size + ids[at[inner] + 2], return_counts=True)
    return (Phrases(words, pairs // size, pairs % size, count, longer // size, longer % size, count3), counts, spelled)


_ROWS = "lang string, part int, kind int, data binary"


def _batch(schema: str, lang: str, columns: list) -> pa.RecordBatch:
    """Rows of one language; ``columns`` are all but the first of ``schema``."""
    names, types = zip(*(field.split() for field in schema.split(", ")))
    arrow = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(columns[0]), pa.string()), *(pa.array(c, arrow[t]) for c, t in zip(columns, types[1:]))], names)


def _shards(texts: DataFrame, ranges: int, shard_bytes: int) -> DataFrame:
    """By language and range: automata of text shards (kind 0) and their words with counts (kind 1)."""
    def rows(lang: str, held: list[bytes]) -> pa.RecordBatch:
        phrases, counts, spelled = _shard(b"\n".join(held))
        made = [(part, 0, sub.automaton()) for part, sub in phrases.ranges(ranges)]
        part = prefix_range(phrases.words, phrases.words, ranges)
        for k in np.unique(part):
            some = np.flatnonzero(part == k)
            made.append((int(k), 1, pickle.dumps((b" ".join([spelled[i] for i in some]), counts[some].tolist()))))
        return _batch(_ROWS, lang, list(zip(*made)) or [[], [], []])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sizes = defaultdict(list), defaultdict(int)
        for batch in slices(batches):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                held[lang].append(text)
                sizes[lang] += len(text)
                if sizes[lang] >= shard_bytes:
                    yield rows(lang, held.pop(lang))
                    del sizes[lang]
        for lang, some in held.items():
            yield rows(lang, some)

    return texts.mapInArrow(run, _ROWS)


def _by_range(rows: DataFrame, ranges: int) -> DataFrame:
    return rows.repartition(ranges, "lang", "part").sortWithinPartitions("lang", "part", "kind")


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[tuple[int, bytes]]]]:
    """Rows (lang, part, kind, data) of a sorted partition by (lang, part), read one after another."""
    rows = (row for batch in slices(batches, 100) for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, group in groupby(rows, lambda row: row[:2]):
        yield key, (row[2:] for row in group)


def _united(automata: Iterable[bytes]) -> Phrases:
    """Union of automata, the smaller ones first, so that each phrase is merged a few times only."""
    whole: list[Phrases] = []
    for data in automata:
        whole.append(Phrases.read(data))
        while len(whole) > 1 and len(whole[-2].third) <= 2 * len(whole[-1].third):
            whole[-2:] = [Phrases.union(whole[-2:])]
    return Phrases.union(whole)


def _counted(words: Iterable[bytes]) -> dict[bytes, int]:
    """Words with their counts in all shards."""
    total: dict[bytes, int] = defaultdict(int)
    for data in words:
        spelled, counts = pickle.loads(data)
        for word, n in zip(spelled.split(b" "), counts):
            total[word] += n
    return total


def _frequent(shards: DataFrame, ranges: int, least: int) -> DataFrame:
    """Unite each range. Frequent phrases stay there (kind 0) and go where their last two words are (kind 1).

    Frequent words come as rows (kind 2: code, word, n), and so does the number of all words (kind 3: n).
    """
    schema = f"{_ROWS}, code long, word string, n long"

    def phrase_rows(part: int, phrases: Phrases) -> Iterator[tuple]:
        common = phrases.only(np.flatnonzero(phrases.count >= least), np.flatnonzero(phrases.count3 >= least))
        yield part, 0, common.automaton(), None, None, None
        a, b, c = (common.words[k] for k in (common.first[common.pair], common.second[common.pair], common.third))
        goal = prefix_range(b, c, ranges)
        columns = np.stack([a.view(np.int64), b.view(np.int64), c.view(np.int64), common.count3,
                            common.count[common.pair]])
        for k in np.unique(goal):
            yield int(k), 1, pickle.dumps(columns[:, goal == k]), None, None, None

    def word_rows(part: int, total: dict[bytes, int]) -> Iterator[tuple]:
        common = [word for word, n in total.items() if n >= least]
        codes, _, _ = word_spans(b" ".join(common), _WORD_BYTES)
        for word, code in zip(common, codes.view(np.int64).tolist()):
            yield part, 2, None, code, word.decode("utf-8", "replace"), total[word]
        yield part, 3, None, None, None, sum(total.values())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lang, part), group in _groups(batches):
            for kind, rows in groupby(group, lambda row: row[0]):
                data = (d for _, d in rows)
                made = word_rows(part, _counted(data)) if kind else phrase_rows(part, _united(data))
                yield _batch(schema, lang, list(zip(*made)))

    return _by_range(shards, ranges).mapInArrow(run, schema)


def _candidates(frequent: DataFrame, ranges: int, share: float) -> DataFrame:
    """Phrases (lang, w1, w2, w3, a) with the counts ``front`` and ``back`` of w1 w2 and w2 w3.

    Pairs have no w3, front or back. Those that mostly occur inside one frequent longer phrase are left out.
    """
    schema = "lang string, w1 long, w2 long, w3 long, a long, front long, back long"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lang, _), group in _groups(batches):
            pairs = Phrases.read(next(group)[1])  # a phrase's last two words are frequent, so the range has them
            size = max(1, len(pairs.words))
            keys = pairs.first * size + pairs.second
            within = np.zeros(len(keys), np.int64)
            np.maximum.at(within, pairs.pair, pairs.count3)
            for _, data in group:
                columns = pickle.loads(data)
                b, c = (np.searchsorted(pairs.words, w.view(np.uint64)) for w in columns[1:3])
                place = np.searchsorted(keys, b * size + c)
                np.maximum.at(within, place, columns[3])
                yield _batch(schema, lang, [*columns, pairs.count[place]])
            alone = within < share * pairs.count
            missing = [None] * int(alone.sum())
            yield _batch(schema, lang, [pairs.words[pairs.first[alone]].view(np.int64), pairs.words[pairs.second[alone]].view(np.int64),
                                missing, pairs.count[alone], missing, missing])

    return _by_range(frequent, ranges).mapInArrow(run, schema)


def mine_collocations(docs: DataFrame, least: int = 10, top: int = 2000, share: float = 0.5,
                      shard_bytes: int = 4_000_000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` needs lang and text. A-Z are lower-cased; words end at blanks and tabs,
    phrases also at punctuation and line ends. Of the phrases that occur ``least`` times
    or more (``a``), the score is a million times a * a / (l * r), rounded down, where l and r
    count the parts of the phrase at its weakest cut (the first of equal ones). A phrase inside a
    frequent longer one with at least ``share`` of its count is left out. ``n`` counts the language's
    words. Documents without a language count as ``und``; NULL texts have no words.

    There are two prefix ranges for each split of the input, or ``spark.sql.shuffle.partitions``
    if that is more. A task holds the distinct phrases of one range and language at a time.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.where("text <> ''").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * texts.rdd.getNumPartitions())
    frequent = _frequent(_shards(texts, ranges, shard_bytes), ranges, least).checkpoint()
    found = _candidates(frequent.where("kind < 2").select("lang", "part", "kind", "data"), ranges, share).checkpoint()
    known = frequent.where("kind = 2")
    sizes = frequent.where("kind = 3").groupBy("lang").agg(F.sum("n").alias("n"))
    for k in (1, 2, 3):
        found = found.join(known.select("lang", F.col("code").alias(f"w{k}"), F.col("word").alias(f"word{k}"),
                                        F.col("n").alias(f"n{k}")), ["lang", f"w{k}"], "inner" if k < 3 else "left")

    exact = "decimal(20, 0)"
    scored = lambda l, r: F.struct(
        F.expr(f"1000000 * cast(a as {exact}) * cast(a as {exact}) div (cast({l} as {exact}) * cast({r} as {exact}))").alias("score"),
        F.col(l).alias("l"), F.col(r).alias("r"))
    early = F.when(F.col("w3").isNull(), scored("n1", "n2")).otherwise(scored("n1", "back"))
    late = F.when(F.col("w3").isNotNull(), scored("front", "n3"))
    cuts = found.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
                        early.alias("early"), late.alias("late"))
    weakest = F.when(F.col("late.score") < F.col("early.score"), F.col("late")).otherwise(F.col("early"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (cuts.select("lang", "phrase", "a", weakest.alias("cut")).select("lang", "phrase", "a", "cut.*")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in ``documents``."""
    return mine_collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
