"""Mined phrases against a plain count in Python, on made-up rows and on the given tables."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fxlake.llm.collocations import Phrases, mine_collocations


def expected(rows, least, top):
    """Brute force over (lang, text) rows: lang, rank, phrase, a, l, r, n, score."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                for k in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[k:k + size])] += 1
    out = []
    for lang, found in counts.items():
        n = sum(c for phrase, c in found.items() if len(phrase) == 1)
        within = Counter()
        for phrase, c in found.items():
            if len(phrase) == 3 and c >= least:
                for pair in (phrase[:2], phrase[1:]):
                    within[pair] = max(within[pair], c)
        scored = []
        for phrase, a in found.items():
            if len(phrase) > 1 and a >= least and 100 * within[phrase] < 50 * a:
                score, _, left, right = min((1000000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k,
                                             found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, k, p.decode(), -a, left, right, n, -score)
                for k, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def check(docs, rows, least, top, **options):
    found = sorted(map(tuple, mine_collocations(docs, least, top, **options).collect()))
    assert found == expected(rows, least, top)
    return found


def test_small_and_odd_texts(spark):
    draw = np.random.default_rng(5)
    words = ["New", "york", "the", "THE", "é", "Éa", "x\x00", "a-b", "city,", "of.", "end!\n", "\t", "日本"]
    rows = [(str(draw.choice(["en", "fr"])), " ".join(draw.choice(words, 40))) for _ in range(60)]
    rows += [(None, "one two three " * 50), ("und", "one two"), ("de", None), ("de", ""), ("de", " \t. "), ("it", "solo")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, part int")
    for shard_bytes in (1, 8_000_000):  # one automaton for each text, or for all of a task
        assert check(docs, rows, 3, 25, shard_bytes=shard_bytes)
    assert mine_collocations(docs.limit(0)).count() == 0


def test_automaton_keeps_all_phrases_and_shares_states():
    pairs, longer = 500, 900
    draw = np.random.default_rng(2)
    keys = np.unique(draw.integers(0, 900, pairs))
    follow = np.unique(draw.integers(0, len(keys) * 30, longer) // 29 * 29)
    phrases = Phrases(np.sort(draw.integers(0, 2**63, 30).astype(np.uint64)), keys // 30, keys % 30,
                      draw.integers(1, 10**12, len(keys)), follow // 30, follow % 30, np.ones(len(follow), np.int64))
    data = phrases.automaton()
    assert all(np.array_equal(a, b) for a, b in zip(phrases, Phrases.read(data)))
    united = Phrases.union([phrases, phrases])
    assert np.array_equal(united.count, 2 * phrases.count) and np.array_equal(united.third, phrases.third)
    every = np.arange(len(keys))
    same = phrases._replace(pair=every, third=np.zeros_like(every), count3=np.ones_like(every))
    distinct = same._replace(third=every % 30, count3=every + 1)
    assert len(same.automaton()) < len(distinct.automaton())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_documents(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    rows = [tuple(r) for r in docs.select("lang", "text").collect()]
    assert len(check(docs, rows, 10, 2000)) > 100
