"""Toxicity of texts whose insults may be disguised.

A noisy channel turns plain words into written ones: letters become look-alike
digits or signs, get repeated, or are spaced out. Viterbi decoding restores the
likeliest plain word under a character trigram model of the whole corpus. A
logistic regression on words and 5-character windows then scores the restored
text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.linear import Rows, collect_features, fit_logistic, labelled_sample, sigmoid
from fxlake.llm.texts import id_remainder, letter_codes, lower_bytes, map_rows, ngram_buckets, slices, word_spans

BITS = 16
# Letters that a digit or sign may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
# Signs that end a word are taken as punctuation, not as letters.
_PUNCTUATION = "!|+"
# A word of at least three letters or look-alikes spelled with gaps.
_SPACED = re.compile(r"(?<![^\W_])(?:[^\W_26]|[@$])[ .*_-](?:(?:[^\W_26]|[@$!|+])[ .*_-])+(?:[^\W_26]|[@$])(?![^\W_])")
_GAPS = " .*_-/"
_BEFORE, _AFTER = ".,;:?!\"'()[]*&#%<>", ".,;:?!\"'()[]*&#%<>|+"


class CharacterModel:
    """Character trigram probabilities from hashed counts over a whole corpus."""

    def __init__(self, trigrams: np.ndarray, bigrams: np.ndarray) -> None:
        self.trigrams, self.bigrams = trigrams, bigrams
        self.known: dict[str, float] = {}

    def log_probability(self, before: str, char: str) -> float:
        """Of ``char`` after the two characters ``before``; add-one smoothed over 64 letters."""
        window = before + char
        if window not in self.known:
            codes = np.array([ord(c) for c in window], np.uint32)
            seen = self.trigrams[ngram_buckets(codes, 3, BITS)[0]] + 1.0
            self.known[window] = float(np.log(seen / (self.bigrams[ngram_buckets(codes[:2], 2, BITS)[0]] + 64.0)))
        return self.known[window]


def count_characters(texts: DataFrame) -> CharacterModel:
    """Count the character windows of all texts of a one-column table.

    Each task adds up its own texts, so one row per window and task is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 << BITS, np.int64)
        parts, held = [], 0
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                parts.append(letter_codes(text or ""))
                held += len(parts[-1])
                if held > 1_000_000:
                    _add_windows(total, np.concatenate(parts))
                    parts, held = [], 0
        if parts:
            _add_windows(total, np.concatenate(parts))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int64()), pa.array(total[found], pa.int64())], ["bucket", "n"])

    counts = texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(2 << BITS, np.int64)
    total[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return CharacterModel(total[: 1 << BITS], total[1 << BITS:])


def _add_windows(total: np.ndarray, codes: np.ndarray) -> None:
    half = 1 << BITS
    total[:half] += np.bincount(ngram_buckets(codes, 3, BITS), minlength=half)
    total[half:] += np.bincount(ngram_buckets(codes, 2, BITS), minlength=half)


def restore_word(written: str, model: CharacterModel, change: float = 0.5) -> str:
    """Likeliest plain word behind a written one.

    The lattice has, for every run of one character, its look-alike letters
    (or the letter itself), once or twice if the run is longer. A gap such as a
    hyphen stands for nothing or for a space between words. ``change`` is
    the cost of each look-alike. States are the last two characters; on a tie
    the alphabetically first word wins.
    """
    paths, done = {"  ": (0.0, "")}, []
    for char, run in groupby(written.lower()):
        count = sum(1 for _ in run)
        letters = LOOK_ALIKES.get(char, char)
        cost = change if char in LOOK_ALIKES else 0.0
        texts = ["", " "] if char in _GAPS else [
            letter * times for letter in letters for times in range(1, min(count, 2) + 1)]
        following: dict[str, tuple[float, str]] = {}
        for state, (total, word) in paths.items():
            for text in texts:
                last, score = state, total - cost
                for letter in text:
                    score += model.log_probability(last, letter)
                    last = last[1] + letter
                if last not in following or (-score, word + text) < (-following[last][0], following[last][1]):
                    following[last] = (score, word + text)
        paths = following
        if len(next(iter(paths.values()))[1]) > 64:  # what all paths share is settled
            shared = commonprefix([word for _, word in paths.values()])
            done.append(shared)
            paths = {state: (total, word[len(shared):]) for state, (total, word) in paths.items()}
    last = min((-(total + model.log_probability(state, " ")), word) for state, (total, word) in paths.items())[1]
    return "".join([*done, last])


_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_SIGN = np.array([chr(b) in LOOK_ALIKES for b in range(256)])
_END_SIGN = np.array([chr(b) in LOOK_ALIKES and chr(b) not in _PUNCTUATION for b in range(256)])
_GAP = np.array([chr(b) in " .*_-" for b in range(256)])
_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])


class Restorer:
    """Lower-cases a text and restores its disguised words; other words stay.

    Disguised are words of any length with a look-alike next to a letter or one
    letter three times in a row, and words spelled with gaps.
    """

    def __init__(self, model: CharacterModel) -> None:
        self.model, self.known = model, {}

    def __call__(self, text: str) -> str:
        data = lower_bytes(text)
        raw = np.frombuffer(data, np.uint8)
        if len(raw) < 3:
            return text.lower()
        letter, gap = _LETTER[raw], _GAP[raw]
        spelled = (letter | _SIGN[raw])[:-1] & gap[1:]
        if (spelled[2:] & spelled[:-2]).any():
            data = _SPACED.sub(self._spaced, data.decode()).encode()
            raw = np.frombuffer(data, np.uint8)
            letter = _LETTER[raw]
        sign = (_SIGN[raw[:-1]] & letter[1:]) | (letter[:-1] & _END_SIGN[raw[1:]])
        sign[:-1] |= (raw[2:] == raw[1:-1]) & (raw[1:-1] == raw[:-2]) & letter[2:]
        found = np.flatnonzero(sign)
        if not len(found):
            return data.decode()
        spaces = np.concatenate(([-1], np.flatnonzero(_SPACE[raw]), [len(raw)]))
        parts, at = [], 0
        for place in np.unique(np.searchsorted(spaces, found)).tolist():
            begin, end = int(spaces[place - 1]) + 1, int(spaces[place])
            parts += [data[at:begin].decode(), self._word(data[begin:end].decode())]
            at = end
        return "".join([*parts, data[at:].decode()])

    def _word(self, written: str) -> str:
        core = written.lstrip(_BEFORE).rstrip(_AFTER)
        return written.replace(core, self._restored(core)) if len(core) >= 3 else written

    def _spaced(self, found: re.Match) -> str:
        letters = re.sub(r"[ .*_-]", "", found[0])
        return self._restored(letters) if any(c.isalpha() for c in letters) else found[0]

    def _restored(self, written: str) -> str:
        if len(written) > 64:  # rarely seen twice
            return restore_word(written, self.model)
        if written not in self.known:
            if len(self.known) >= 100_000:  # a cache alone; words decoded again give the same
                self.known.clear()
            self.known[written] = restore_word(written, self.model)
        return self.known[written]


@dataclass
class ToxicityModel:
    """The character model, each feature's place among the weights (-1: unused), weights and bias."""

    characters: CharacterModel
    place: np.ndarray
    weights: np.ndarray


def _features(text: str) -> np.ndarray:
    """Buckets of the words and 5-character windows, with repeats."""
    words = (word_spans(lower_bytes(text))[0] >> np.uint64(64 - BITS)).astype(np.int64)
    return np.concatenate([words, (1 << BITS) + ngram_buckets(letter_codes(text), 5, BITS)])


def fit_toxicity(docs: DataFrame, labels: DataFrame, characters: CharacterModel,
                 max_rows: int = 4000, features: int = 1000) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled documents (labels: doc_id, toxic).

    The ``features`` that toxic documents hold most significantly more often
    than others get a weight each.
    """
    restore = Restorer(characters)

    def run(text: str) -> tuple[np.ndarray, np.ndarray]:
        index = np.unique(_features(restore(text)))
        return index, np.ones(len(index))

    label, rows = collect_features(labelled_sample(docs, labels, "toxic", max_rows), run)
    size, owner = 2 << BITS, rows.owner()
    toxic, clean = max(1, label.sum()), max(1, (1 - label).sum())
    ones = np.bincount(rows.index[label[owner] == 1], minlength=size) if len(label) else np.zeros(size)
    zeros = np.bincount(rows.index[label[owner] == 0], minlength=size) if len(label) else np.zeros(size)
    share = (ones + zeros) / (toxic + clean)
    excess = (ones / toxic - zeros / clean) / np.sqrt(share * (1 - share) * (1 / toxic + 1 / clean) + 1e-9)
    chosen = np.sort(np.argsort(-excess, kind="stable")[:features])
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))
    kept = place[rows.index] >= 0
    ends = np.append(0, np.cumsum(kept))
    small = Rows(ends[rows.start], place[rows.index[kept]], np.ones(int(kept.sum())))
    return ToxicityModel(characters, place, fit_logistic(small, label, len(chosen), 1e-3, 150, 0.1))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: doc_id and toxicity, a probability from the whole text.

    A NULL or empty text has no feature and gets the score of the bias alone,
    as a text without a toxic trait does.
    """
    restore = Restorer(model.characters)
    place, weights = model.place, model.weights

    def run(text: str | None) -> tuple[float]:
        index = place[_features(restore(text or ""))]
        return (float(sigmoid(weights[np.unique(index[index >= 0])].sum() + weights[-1])),)

    return map_rows(docs.select("doc_id", "text"), run, "doc_id long, toxicity double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth are held out from learning.

    Columns: doc_id, held_out, score, predicted (1 from a score of 0.5).
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    model = fit_toxicity(docs, labels, count_characters(docs.select("text")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
