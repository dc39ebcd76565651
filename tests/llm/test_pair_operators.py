"""Near duplicates and benchmark leaks against brute force, on small invented rows."""

import numpy as np

from fxlake.llm.decontamination import drop_leaking_documents, find_leaks
from fxlake.llm.near_duplicates import connected_components, keep_one_of_each, link_documents

WORDS = [a + b for a in "bcdfghjklm" for b in ("a", "e", "i", "o", "u", "an", "en", "in")]


def windows(text):
    words = text.lower().replace(".", " ").split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def made_texts():
    """Texts in groups of near copies, with a few words changed in each."""
    draw, texts = np.random.default_rng(4), []
    for group in range(25):
        base = list(draw.choice(WORDS, 60))
        for copy in range(group % 6 + 1):
            words = list(base)
            for place in draw.integers(0, 60, copy // 2):
                words[place] = str(draw.choice(WORDS))
            texts.append(" ".join(words))
    return texts + [texts[10].upper() + ".", texts[10], "", None, "", "ba be"]


def test_links_and_classes_equal_brute_force(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)] + [(0, texts[0], 1), (None, texts[3], 2)],
                                 "doc_id long, text string, class_id int")
    sets = {frozenset(windows(t or "")) for t in texts} - {frozenset()}
    links = {a: [b for b in sets if a != b and len(a & b) >= 0.8 * len(a | b)] for a in sets}
    for block in (1000, 2):  # small blocks split every group
        rows = link_documents(docs, block=block).collect()
        assert len(rows) == docs.count()
        found = {r.doc_id: r for r in rows}
        for k, text in enumerate(texts):
            own = frozenset(windows(text or ""))
            assert found[k].n_links == len(links.get(own, ())), (block, k)
        classes: dict = {}
        for k, text in enumerate(texts):
            if text:
                classes.setdefault(found[k].class_id, set()).add(frozenset(windows(text)))
        for members in classes.values():
            start, todo = next(iter(members)), [next(iter(members))]
            reached = {start}
            while todo:
                todo = [b for a in todo for b in links[a] if b not in reached and not reached.add(b)]
            assert reached == members
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and kept.where("text <> ''").count() == len(classes)


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 100L, 90L"))
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, 100: 90}
    assert connected_components(edges.limit(0)).count() == 0


def test_leaks_equal_brute_force(spark, tmp_path):
    draw = np.random.default_rng(9)
    items = [" ".join(draw.choice(WORDS, n)) for n in (5, 9, 14, 30, 30)] + ["of words no text has", None]
    texts = []
    for k in range(60):
        words = list(draw.choice(WORDS, 4000 if k == 3 else 50))
        if k % 3 == 0:
            passage = items[k // 3 % 5].split()
            if k % 2:
                passage[len(passage) // 2] = "changed"
            words[20:20] = passage
        texts.append(" ".join(words).title())
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts + [None, ""])] + [(0, texts[0], "x")],
                                 "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items[:5]):
            own = windows(item)
            if len(own & windows(text)) >= 0.8 * len(own):
                want.add((d, i))
    assert want and {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()} == want
    bench.write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = drop_leaking_documents(spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == set(range(62)) - {d for d, _ in want}
    assert kept.columns == docs.columns
    assert find_leaks(docs.limit(0), bench).count() == find_leaks(docs, bench.limit(0)).count() == 0


def test_every_item_row_counts_and_short_ones_too(spark):
    items = [(1, "ba be bi bo bu ban"), (1, "ma me mi mo mu man"), (None, "ha he hi ho hu han"), (2, "Ka ke!"),
             (3, "\u6771\u4eac\u306f\u65e5\u672c\u306e\u9996\u90fd\u3067\u3059"), (4, "..."), (2, "Ka ke!")]
    texts = ["x ma me mi mo mu man y", "a ha, he hi ho hu han", "la ka ke", "ka la ke", None,
             "\u660e\u65e5\u3001\u6771\u4eac\u306f\u65e5\u672c\u306e\u9996\u90fd\u3067\u3059\u3002", "..."]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, row_key string")
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, None), (2, 2), (5, 3)]
