"""Operators that judge one text at a time, on small invented rows."""

import re
import time

import numpy as np
import pytest

from fxlake.llm import (language_id, licence_scan, mixing, near_duplicates, quality_cotraining, quality_rules,
                        secret_scan, toxicity, url_filter)
from fxlake.llm.texts import map_rows, shingles, word_spans, lower_bytes

ENGLISH = "the quick brown fox jumps over the lazy dog while the sun is shining on the green hills".split()
GERMAN = "der schnelle braune fuchs springt über den faulen hund und die sonne scheint auf grüne hügel".split()


def invented(words, count, seed, length=40):
    draw = np.random.default_rng(seed)
    return [" ".join(draw.choice(words, length)) for _ in range(count)]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(k, text, lang, f"s{k % 3}") for k, (text, lang) in enumerate(
        [(t, "en") for t in invented(ENGLISH, 60, 1)] + [(t, "de") for t in invented(GERMAN, 60, 2)])]
    odd = [(None, None, None, None), (900, None, "en", None), (901, "", None, "s1"), (901, "", None, "s1"),
           (902, "  \n ", "de", "s1"), (903, "x" * 300_000, "en", "s2"), (904, "12 34 !!", "en", "s2")]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string")


def test_words_hash_alike_wherever_they_stand():
    first, _, _ = word_spans(lower_bytes("one Two. three"))
    second, _, _ = word_spans(lower_bytes("... three, ONE two"))
    assert first.tolist() == second[[1, 2, 0]].tolist()
    assert len(shingles("a b c")) == 1 and len(shingles("")) == 0 and len(shingles("a b c d e f")) == 2


def test_languages_of_held_out_texts(corpus):
    learned = corpus.where("doc_id % 2 = 0")
    model = language_id.fit_languages(learned)
    found = {r.doc_id: r for r in language_id.identify_languages(corpus, model).collect()}
    truth = {r.doc_id: r.lang for r in corpus.where("doc_id < 120").collect()}
    assert all(found[k].language == lang for k, lang in truth.items())
    assert {found[k].language for k in (900, 901, 902, 904)} == {"und"}
    nothing = language_id.fit_languages(corpus.limit(0))
    assert {r.language for r in language_id.identify_languages(corpus, nothing).collect()} == {"und"}


def test_url_rules_and_classifier(spark):
    urls = ["https://m.Example.com/en/1?x=/es/", "http://www.example.com/en/", "http://a.com", "b.net/es/",
            None, "x://news.example.org/fr/2#a", "http://best-casino.example.org/en/5", "http://a.net/es/1",
            "http://examplecom/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    weights = url_filter.fit_addresses(url_filter.labelled_addresses())
    rows = {r.page_id: r for r in url_filter.filter_urls(pages, weights, url_filter.RULES).collect()}
    assert [rows[k].rule for k in range(9)] == [
        "example.com/en/", "www.example.com/en/", None, None, None, None, None, "net/es/", None]
    assert (rows[0].host, rows[0].path) == ("m.example.com", "/en/1")
    assert (rows[3].host, rows[3].path, rows[4].host) == ("", "", "")
    assert [rows[k].verdict for k in (0, 1, 3, 4, 5, 6)] == ["block", "allow", "allow", "allow", "allow", "block"]


# The credentials below are made up for the test.
def test_secrets_keep_exact_matches_and_add_formats(spark):
    formats = secret_scan.infer_formats(secret_scan.labelled_credentials())
    token = "ghp_" + "aB3dE6gH9jK2mN5pQ8sT1vW4yZ7bC0dF3hJ6"
    text = f"password: abc\nAPI_KEY = 'x1y2z3' AKIA{'A1' * 8} {'0a' * 12} é {token} token=secret=ab"
    found = secret_scan.find_secrets(text, formats)
    assert [(text[b:e], k) for b, e, k in found] == [
        ("API_KEY = 'x1y2z3", "assign"), ("AKIA" + "A1" * 8, "access"), ("0a" * 12, "hex"), (token, "github"),
        ("token=secret=ab", "assign")]
    docs = spark.createDataFrame([(1, text, "keep"), (2, None, None)], "doc_id long, text string, secrets string")
    masked = {r.doc_id: r for r in secret_scan.mask_secrets(spark, docs, "").collect()}
    assert token not in masked[1].text and masked[1].secrets == "keep" and masked[2].text is None


# The credentials below are made up for the test.
def test_credentials_behind_names_and_paths():
    formats = secret_scan.infer_formats(secret_scan.labelled_credentials())
    github, google = "ghp_" + "aB3dE6gH9jK2mN5pQ8sT1vW4yZ7bC0dF3hJ6", "AIza" + "Sy-aB3dE6gH9jK2mN5pQ8sT1vW4yZ7bC0dF"
    stripe, gitlab = "sk_live_" + "aB3dE6gH9jK2mN5pQ8sT1vW4", "glpat-" + "aBcDeFgHiJkLmNoPqRsT"
    text = f"https://a.example/x?key={google}&b GH_PAT={github} STRIPE={stripe}. /srv/{github}/x {gitlab}"
    assert [(text[b:e], k) for b, e, k in secret_scan.find_secrets(text, formats)] == [
        (google, "google"), (github, "github"), (stripe, "stripe"), (github, "github"), (gitlab, "gitlab")]
    assert not secret_scan.find_secrets("lib/npm_configuration and node/npm_package12345 in a/b=keyJournal", formats)


# The credentials below are made up for the test.
def test_formats_know_their_lengths_and_need_no_start_text():
    formats = secret_scan.infer_formats(secret_scan.labelled_credentials())
    assert len(formats["github"].states) > 36
    body = "aB3dE6gH9jK2mN5pQ8sT1vW4yZ7bC0dF3hJ6"
    for text in (f"ghp_{body}7", f"ghp_{body[1:]}", f"{body}x9Q", f"{body}x9Q1+"):
        assert not secret_scan.find_secrets(text, formats)
    aws, fine, user = f"{body[:20]}/{body[20:]}+x9", f"github_pat_{body[:22]}_{body}{body[:23]}", "xoxp-" + f"1234567890{body}"[:24] * 3
    jwt = "eyJ" + f"{body}." * 30 + body
    found = secret_scan.find_secrets(f"key: {aws} {fine}\n{user} {jwt}", formats)
    assert [k for _, _, k in found] == ["aws", "github-fine", "slack-user", "jwt"]
    assert found[-1][1] - found[-1][0] == len(jwt)


def test_time_grows_with_the_length_of_a_run():
    formats = secret_scan.infer_formats(secret_scan.labelled_credentials())
    for part in ("AIza-_-_", "eyJ", "eyJ.", "a/", "x", "ghp_"):
        start = time.perf_counter()
        secret_scan.find_secrets(part * (200_000 // len(part)), formats)
        assert time.perf_counter() - start < 10, part


def test_ordinary_long_words_are_no_secrets():
    formats = secret_scan.infer_formats(secret_scan.labelled_credentials())
    for text in ("see report-2021-final_version2.pdf and 555-0100-2000-3000-4000", "/usr/share/doc/packages/ReadMe/index2html",
                 "internationalisationsbeauftragtenstellen", "https://example.org/Archive/2021/Reports/Summary"):
        assert not secret_scan.find_secrets(text, formats)


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


@pytest.mark.parametrize("text", [
    "", "a b c d e", "a b c d e a b c d e", "A b\nA b\n \n \nA b ", "x # y|z\u00a0w <é> " * 4, "a " * 9, "\x00 \x01 \x00"])
def test_statistics_equal_a_plain_count(text):
    assert quality_rules.text_statistics(text)[:5] == plain_statistics(text)


def test_rules_separate_labelled_rows():
    draw = np.random.default_rng(3)
    bad = draw.random(600) < 0.3
    table = {n: draw.random(600) for n in quality_rules.RATIOS}
    table["symbols_per_word"] = np.where(bad, 0.6, 0.1) + draw.random(600) / 10
    rules = quality_rules.learn_rules(table, bad)
    found = np.any([r.matches(table) for r in rules], axis=0)
    assert (found == bad).mean() > 0.97
    assert quality_rules.learn_rules({n: np.zeros(0) for n in quality_rules.RATIOS}, np.zeros(0, bool)) == []


# Disguised insults, made up for the test.
def test_disguised_insults_are_restored_and_scored(spark):
    texts = invented(ENGLISH, 200, 5)
    insults = ["idiot", "stupid", "moron"]
    rows = [(k, f"{t} {insults[k % 3]} {t}" if k % 4 == 0 else t, int(k % 4 == 0)) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    characters = toxicity.count_characters(docs.select("text"))
    restore = toxicity.Restorer(characters)
    assert restore("An 1d10t, s t u p i d and m0r0n!") == "an idiot, stupid and moron!"
    assert restore("Plain words, 2 lines.\nEnd") == "plain words, 2 lines.\nend"
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"), characters)
    trial = spark.createDataFrame([(1, texts[1] + " 1d10t"), (2, texts[2]), (3, None), (4, "")], "doc_id long, text string")
    score = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(trial, model).collect()}
    assert score[1] > 0.5 > max(score[2], score[3], score[4])


# Disguised insults, made up for the test.
def test_long_spaced_and_ending_disguises_are_restored(spark):
    insults = "idiot stupid moron worthless".split()
    docs = spark.createDataFrame([(t,) for t in invented(ENGLISH + insults, 200, 11)], "text string")
    restore = toxicity.Restorer(toxicity.count_characters(docs))
    assert restore("st" + "u" * 30 + "pid") == "stupid"
    assert restore("1d10t-m0r0n-stup1d-w0rthless/1d10t") == "idiot moron stupid worthless idiot"
    assert restore("an i d 1 0 t, worthle$$!") == "an idiot, worthless!"
    assert restore("at 1 0 5 - 3 4") == "at 1 0 5 - 3 4"
    assert len(restore("10" * 50_000 + "x")) >= 100_000


def test_cotraining_tells_junk_from_text(spark):
    good, junk = invented(ENGLISH, 150, 6), [" ".join(f"{w}$$$" for w in t.split()) for t in invented(ENGLISH, 150, 7)]
    rows = [(k, t, "en", "s", int(k < 150), 5) for k, t in enumerate(good + junk)] + [(999, None, None, None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int, c0 int")
    model = quality_cotraining.fit_quality(docs, docs.where("doc_id % 3 > 0").select("doc_id", "quality"))
    out = quality_cotraining.score_quality(docs, model)
    assert out.columns == [*docs.columns, "quality_score"]
    found = {r.doc_id: r.quality_score >= 0.5 for r in out.collect()}
    assert np.mean([found[k] == (k < 150) for k in range(300)]) > 0.95 and not found[999]


def test_licence_notices(spark, corpus):
    model = licence_scan.fit_licences(corpus)
    docs = spark.createDataFrame([
        (1, "Some text here.\nReleased under the MIT License."), (2, "the quick brown fox"), (3, None), (4, "\n\n"),
        (5, "Licensed under the Apache License, Version 2.0.\nx\nLicensed under CC BY-NC 4.0.")], "doc_id long, text string")
    found = {r.doc_id: r for r in licence_scan.scan_licences(docs, model).collect()}
    assert found[1].families == ["mit"] and found[1].notices[0].line == 1
    assert found[5].families == ["apache-2.0", "cc-by-nc-4.0"]
    assert [found[k].n_notices for k in (2, 3, 4)] == [0, 0, 0]


def test_licence_notices_inside_and_across_lines(spark, corpus):
    model = licence_scan.fit_licences(corpus)
    full = next(t for t in licence_scan.TEMPLATES["mit"] if "sublicense" in t)
    words, many = full.split(), " ".join(ENGLISH[:12])
    wrapped = "\n".join(" ".join(words[k:k + 11]) for k in range(0, len(words), 11))
    docs = spark.createDataFrame([
        (1, full), (2, f"{many}\n{wrapped}\n{many}"), (3, f"{many} Released under the MIT License. {many}"),
        (4, f"{many} released under the license of the house {many}"), (5, f"{many} Licensed under CC BY-NC 4.0. {many}")],
        "doc_id long, text string")
    found = {r.doc_id: r.families for r in licence_scan.scan_licences(docs, model).collect()}
    assert found == {1: ["mit"], 2: ["mit"], 3: ["mit"], 4: [], 5: ["cc-by-nc-4.0"]}


def test_mixture_meets_every_budget(spark):
    draw = np.random.default_rng(8)
    rows = [(k, "w " * int(draw.integers(0, 40)), [None, "a", "b", "c"][min(3, int(draw.integers(0, 9)))]) for k in range(900)]
    docs = spark.createDataFrame(rows + [rows[5], (None, None, "a")], "doc_id long, text string, source string")
    out = mixing.mix_sources(docs).collect()
    assert len(out) == 902 and sorted(out, key=str) == sorted(mixing.mix_sources(docs.repartition(3)).collect(), key=str)
    total = 0.0
    for source in {r.source for r in out}:
        own = [r for r in out if r.source == source]
        assert sum(r.taken for r in own) == int(own[0].target + 1e-6) and all(0 <= r.taken <= 2 * r.size for r in own)
        assert own[0].target <= 2 * own[0].source_size == 2 * sum(r.size for r in own)
        total += own[0].target
    assert total == pytest.approx(1.5 * sum(r.size for r in out))
    assert mixing.mix_sources(docs.limit(0)).collect() == []


def test_mixture_holds_the_texts_up_to_the_cut(spark):
    draw = np.random.default_rng(9)
    rows = [(k, "".join(f" {k}w{j}\n" for j in range(int(draw.integers(0, 40)))), "abc"[k % 3], 0) for k in range(300)]
    rows += [(999, "same  words in each copy " * 3000, "d", 0)] * 5 + [(None, None, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    words = {r.source: int(r.target) for r in mixing.mix_sources(docs).collect()}
    out = mixing.mix_documents(spark, docs, "").collect()
    for source, target in words.items():
        assert sum(len(r.text.split()) * r.repeats for r in out if r.source == source) == target
    texts = {k: text for k, text, *_ in rows}
    assert all(texts[r.doc_id].startswith(r.text) and r.n_chars == len(r.text) for r in out)
    assert any(r.text != texts[r.doc_id] for r in out) and any(r.repeats > 1 for r in out)


def test_related_licences_are_told_apart(spark, corpus):
    model = licence_scan.fit_licences(corpus)
    program = ("This program is free software: you can redistribute it and/or modify it under the terms of the {} as "
               "published by the Free Software Foundation, either version {} of the License, or (at your option) any "
               "later version.")
    work = "This work is licensed under {}."
    notices = [
        (work.format("the GNU Lesser General Public License, version 3"), ["lgpl-3.0"]),
        (work.format("the GNU Affero General Public License, version 3"), ["agpl-3.0"]),
        (work.format("the GNU General Public License, version 2"), ["gpl-2.0"]),
        (work.format("the GNU General Public License, version 3"), ["gpl-3.0"]),
        (work.format("the GNU General Public License, version 1"), []),
        (program.format("GNU General Public License", 2), ["gpl-2.0"]),
        (program.format("GNU General Public License", 3), ["gpl-3.0"]),
        (program.format("GNU Lesser General Public License", 3), ["lgpl-3.0"]),
        (work.format("a Creative Commons Attribution-ShareAlike 4.0 International License"), ["cc-by-sa-4.0"]),
        (work.format("a Creative Commons Attribution 4.0 International License"), ["cc-by-4.0"]),
        ("Licensed under CC BY-SA 4.0.", ["cc-by-sa-4.0"]), ("Licensed under CC BY 4.0.", ["cc-by-4.0"]),
        ("Licensed under CC BY-SA 2.0.", []), ("Licensed under the Apache License, Version 1.1.", []),
        ("This project is not licensed under the terms of the MIT license.", []),
        ("This project is licensed under the terms of the MIT license.", ["mit"]),
    ]
    many = " ".join(ENGLISH[:12])
    forms = [lambda t: t, lambda t: f"{many} {t} {many}", lambda t: t.replace(" License", "\nLicense")]
    rows = [(100 * f + k, form(t)) for f, form in enumerate(forms) for k, (t, _) in enumerate(notices)]
    found = {r.doc_id: r.families for r in licence_scan.scan_licences(
        spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert {k: (text, found[k]) for k, text in rows} == {k: (text, notices[k % 100][1]) for k, text in rows}


def test_stages_keep_columns_with_clashing_names(spark):
    rows = [(k, " ".join(f"w{k}x{j}" for j in range(9)), "a", 9, f"kept {k}", k) for k in range(20)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, source string, n_chars long, kept_key string, "
                                                  "part long")
    kept = near_duplicates.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and sorted(tuple(r) for r in kept.collect()) == rows
    mixed = mixing.mix_documents(spark, docs, "").collect()
    assert mixed and all(r.part == r.doc_id and r.kept_key == f"kept {r.doc_id}" for r in mixed)


def test_pseudo_labels_add_up_whatever_the_partitions(spark):
    # Made-up views: the text view is sure of every document, the page view of none.
    docs = spark.createDataFrame([(f"text {k}", "en", "web") for k in range(50)], "text string, lang string, source string")
    content, meta = np.zeros(quality_cotraining.CONTENT + 1), np.zeros(quality_cotraining.META + 1)
    content[-1] = 9
    first, second = (quality_cotraining._pseudo_labels(docs.repartition(n), [content, meta], 0.95) for n in (1, 7))
    assert first[0][2].sum() == 0 and first[1][2].sum() == 50 and first[1][1].tolist() == [1]
    mean = np.zeros(quality_cotraining.META)
    for k in range(50):
        index, value = quality_cotraining._features(f"text {k}", "en", "web")
        np.add.at(mean, index[index >= quality_cotraining.CONTENT] - quality_cotraining.CONTENT,
                  value[index >= quality_cotraining.CONTENT] / 50)
    assert np.allclose(np.bincount(first[1][0].index, first[1][0].value, len(mean)), mean, atol=1e-5)
    assert all(np.array_equal(a.value, b.value) for (a, _, _), (b, _, _) in zip(first, second))
