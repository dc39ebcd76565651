"""Common lines against a plain count in Python, on made-up rows and on the given tables."""

import hashlib
from collections import Counter

import pytest

from fxlake.llm.line_dedup import LineIndex, count_lines, document_lines, drop_common_lines

BLANKS = " \t\n\x0b\x0c\r"


def expected(texts, min_docs):
    """Text without common lines, lines before and lines dropped, per text."""
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line).strip(BLANKS)

    counts = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if counts[key(line)] < min_docs]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_lines_of_odd_texts(spark):
    texts = [None, "", "\n\n", "Menu\nÉtat\n  mENU\t\nx", "menu\nétat", " MENU \x0b", "a\r\nmenu\n", " menu", "menu",
             "x\n" * 3000 + "menu", "menu"]
    rows = [(k // 2, t, "kept", 7) for k, t in enumerate(texts)] + [(None, "menu\nlast", None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, places string, n_lines int")
    for min_docs in (2, 5, 100):
        found = drop_common_lines(docs, min_docs, batches=6)
        assert found.columns == ["doc_id", "text", "places", "n_lines", "n_dropped"]
        want = [(r[0], text if dropped else r[1], r[2], n, dropped)
                for r, (text, n, dropped) in zip(rows, expected([r[1] for r in rows], min_docs))]
        assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))
    assert drop_common_lines(docs.limit(0)).count() == 0


def test_index_survives_repeated_batches_and_merges_runs(spark, tmp_path):
    docs = spark.createDataFrame([(k, f"line {k % 7}\nonly {k}") for k in range(35)], "doc_id long, text string")
    for number in [*range(7), 3, 6]:
        index = LineIndex(spark, str(tmp_path), min_docs=5, fanout=2)
        index.add(f"day {number}", count_lines(docs.where(f"doc_id div 5 = {number}")))
    assert index.common().count() == 7
    assert len(index.batches) == 7 and sum(map(len, index.levels)) == 3  # 7 = 4 + 2 + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_documents(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    want = [(r.doc_id, n, dropped, hashlib.sha256(text.encode()).hexdigest())
            for r, (text, n, dropped) in zip(rows, expected([r.text for r in rows], 10))]
    found = document_lines(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
    assert any(r[2] for r in want)
