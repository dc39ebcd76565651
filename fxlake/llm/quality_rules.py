"""Readable quality rules learned from labelled documents.

Every document gets a few counts. Sequential covering grows conjunctions of
thresholds on ratios of these counts until each matches bad documents only,
prunes them on held-back rows, and removes what they cover. The ordered rules
become one Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.linear import labelled_sample
from fxlake.llm.texts import map_rows, word_spans

# Words are runs of bytes other than space and the control characters 9 to 13; case counts.
_EXACT_BYTES = bytes(0 if b == 32 or 9 <= b <= 13 else b or 255 for b in range(256))
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_SPACES = np.array([9, 10, 11, 12, 13, 32])

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")
#: Ratios that rules may test, as SQL over the statistics.
RATIOS = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "capitals_share": "n_upper / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "duplicate_lines": "double(n_dup_lines)",
    "words": "double(n_words)",
}


@dataclass(frozen=True)
class Rule:
    """Drop a document if every (ratio, ``<=`` or ``>=``, threshold) holds."""

    tests: tuple[tuple[str, str, float], ...]

    def matches(self, table: dict[str, np.ndarray]) -> np.ndarray:
        found = np.ones(len(next(iter(table.values()))), bool)
        for name, sign, limit in self.tests:
            found &= table[name] >= limit if sign == ">=" else table[name] <= limit
        return found


def text_statistics(text: str | None) -> tuple[int, ...]:
    """``STATISTICS`` of a whole text; all 0 for NULL.

    Words, their characters, symbols, lines with a word that equal an earlier
    line, words in 5-word windows that occur twice or more (the first one
    included), ASCII capitals, and marks (``!`` and ``?``).
    """
    data = (text or "").encode("utf-8", "replace")
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, _, _ = word_spans(data, _EXACT_BYTES)
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    repeated = 0
    if len(words) > 5:
        windows = np.zeros(len(words) - 4, np.uint64)
        for k in range(5):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + words[k: k + len(windows)]
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        if same.any():
            twice, covered = np.zeros(len(windows), bool), np.zeros(len(words), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            for k in range(5):
                covered[k: k + len(twice)] |= twice
            repeated = int(covered.sum())
    return (len(words), len(text or "") - int(kinds[_SPACES].sum()), int(kinds[_SYMBOLS].sum()),
            len(lines) - len(set(lines)), repeated, int(kinds[65:91].sum()), int(kinds[33] + kinds[63]))


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``STATISTICS`` of every document."""
    return map_rows(docs.select("doc_id", "text"), text_statistics,
                    "doc_id long, " + ", ".join(f"{n} long" for n in STATISTICS))


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, most: int = 12,
                precision: float = 0.9) -> list[Rule]:
    """Ordered rules that match bad rows, by sequential covering.

    Every third row is held back for pruning. A rule grows by the test with the
    best information gain among 16 quantiles of each ratio, and loses its last
    tests while that keeps its precision on the held-back rows. Learning stops
    at ``most`` rules or at the first one below ``precision``.
    """
    if not len(bad):
        return []
    held, left, rules = np.arange(len(bad)) % 3 == 2, np.ones(len(bad), bool), []
    limits = {n: np.unique(np.quantile(v[bad] if bad.any() else v, np.linspace(0, 1, 17))) for n, v in table.items()}

    def value(tests: tuple, rows: np.ndarray) -> tuple[int, int]:
        found = Rule(tests).matches(table) & rows
        return int((found & bad).sum()), int((found & ~bad).sum())

    while len(rules) < most and (left & bad & ~held).sum() >= 3:
        tests: tuple[tuple[str, str, float], ...] = ()
        hit, wrong = value(tests, left & ~held)
        while wrong:
            best = (0.0, ())
            for name, values in limits.items():
                for sign in (">=", "<="):
                    for limit in values:
                        more = (*tests, (name, sign, float(limit)))
                        h, w = value(more, left & ~held)
                        gain = h * (np.log2(h / (h + w)) - np.log2(hit / (hit + wrong))) if h else 0.0
                        best = max(best, (float(gain), more))
            if best[0] <= 1e-9 or len(tests) >= 4:
                break
            tests = best[1]
            hit, wrong = value(tests, left & ~held)

        def worth(tests: tuple) -> float:
            h, w = value(tests, left & held)
            return (h + 1) / (h + w + 2)

        while len(tests) > 1 and worth(tests[:-1]) >= worth(tests):
            tests = tests[:-1]
        hit, wrong = value(tests, left)
        if not tests or hit < precision * (hit + wrong):
            break
        rules.append(Rule(tests))
        left &= ~rules[-1].matches(table)
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 5000) -> list[Rule]:
    """Learn from the statistics of at most ``max_rows`` documents labelled with quality (0: bad)."""
    sample = labelled_sample(docs, labels, "quality", max_rows)
    counted = map_rows(sample, text_statistics, "doc_id long, label int, "
                       + ", ".join(f"{n} long" for n in STATISTICS), keep=2)
    # Several texts of one doc_id count once, so the driver gets no more than max_rows rows.
    rows = (counted.groupBy("doc_id").agg(F.min(F.struct("label", *STATISTICS)).alias("s"))
            .select("doc_id", "s.*").select("doc_id", "label", *[F.expr(e).alias(n) for n, e in RATIOS.items()])
            .toArrow().sort_by("doc_id"))
    return learn_rules({n: rows[n].to_numpy().astype(float) for n in RATIOS}, rows["label"].to_numpy() == 0)


def rule_expression(rules: list[Rule]) -> Column:
    """Number of the first rule that matches, from 1; 0 if none does."""
    number = F.lit(0)
    for k, rule in reversed(list(enumerate(rules, 1))):
        condition = " and ".join(f"{RATIOS[n]} {sign} {limit!r}D" for n, sign, limit in rule.tests)
        number = F.when(F.expr(condition), k).otherwise(number)
    return number


def document_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of every document.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 10 words, or over a fifth of them repeated), kept, and
    rule, the number of the learned rule that dropped it (0: none).
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rules = fit_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return document_statistics(docs).select(
        "doc_id", *STATISTICS[:5], failed.alias("base_failed"),
        (~failed & (rule_expression(rules) == 0)).alias("kept"), rule_expression(rules).alias("rule"))
