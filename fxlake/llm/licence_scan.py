"""Licence notices in documents: a paragraph classifier, confirmed by templates.

Every line of a text is a paragraph. A sparse logistic regression on hashed
words and word pairs gives each group of related licences (GNU, Creative
Commons, ...) a probability; one more model tells notices of any kind from
running text. The template nearest to the paragraph confirms the group and names
the licence family in it. It has to share enough words, and all its licence names
and version numbers have to be there, so related licences are told apart by the
words in which they differ. A notice without such a family is ``unknown``. Notices inside a longer line or across line breaks
are found by the words of a template that stand together, and judged by the same
classifier. A licence that a sentence denies ("not released under ...") is no notice.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.linear import Rows, calibrate, fit_logistic, scores, sigmoid
from fxlake.llm.texts import lower_bytes, map_rows, mix, word_spans

BITS = 15
UNKNOWN = "unknown"

# Customary short notices of each licence family.
TEMPLATES = {
    "apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
                   "except in compliance with the License.",
                   "SPDX-License-Identifier: Apache-2.0"),
    "mit": ("Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:",
            "SPDX-License-Identifier: MIT"),
    "bsd": ("Licensed under the BSD 3-Clause License.", "Licensed under the BSD 2-Clause License.",
            "Use of this source code is governed by a BSD-style license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met: Redistributions of source code must retain the above "
            "copyright notice, this list of conditions and the following disclaimer.", "SPDX-License-Identifier: BSD-3-Clause"),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
                "the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
                "Licensed under the Mozilla Public License 2.0.", "SPDX-License-Identifier: MPL-2.0"),
}
# GNU licences by family: name and version. Their notices differ in these alone.
GNU = {
    "gpl-2.0": ("GNU General Public License", "2"), "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.0": ("GNU Library General Public License", "2"), "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"), "agpl-3.0": ("GNU Affero General Public License", "3"),
}
for _family, (_name, _version) in GNU.items():
    _terms = (f"you can redistribute it and/or modify it under the terms of the {_name} as published by the "
              f"Free Software Foundation, either version {_version}")
    TEMPLATES[_family] = (
        f"This work is licensed under the {_name}, version {_version}.", f"Licensed under the {_name} v{_version}.",
        f"Licensed under the {_family.split('-')[0]} v{_version}.", f"This program is free software: {_terms}.",
        f"This program is free software: {_terms} of the License, or (at your option) any later version.",
        f"SPDX-License-Identifier: {_family}-or-later", f"SPDX-License-Identifier: {_family}-only")
# Creative Commons licences by the short form of their conditions.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _short, _name in CREATIVE_COMMONS.items():
    TEMPLATES[f"cc-{_short.lower()}-4.0"] = (
        f"Licensed under CC {_short} 4.0.", f"This work is licensed under a Creative Commons {_name} 4.0 License.",
        f"This work is licensed under a Creative Commons {_name} 4.0 International License.",
        f"SPDX-License-Identifier: CC-{_short}-4.0")
# Words that name a licence or a condition of it. With version numbers, they tell related licences apart.
NAMES = frozenset("apache mit bsd gnu gpl lgpl agpl lesser library affero mozilla mpl creative cc nc nd sa attribution "
                  "noncommercial noderivatives sharealike".split())
# A denial, and what it can cover: twelve words at most, in the same sentence.
DENIED = re.compile(rb"\b(?:not|never|no longer|[a-z]+n't)\s+(?:[a-z]+\s+){0,3}(?:under|by|subject to)\b"
                    rb"(?:[ \t,]+[^\s.;]+){0,12}")
# Notices that name no known family.
OTHER_NOTICES = (
    "All rights reserved.", "Licensed under the terms of the licence agreement.",
    "Released under a proprietary license.", "This work is licensed under the Sample Public License, version 1.",
    "Copyright by the authors. Redistribution is not permitted.", "Licensed under the Example Data License 1.0.",
)


def _group(family: str) -> str:
    """The group of related licences that a family belongs to."""
    return "gnu" if family in GNU else "cc" if family.startswith("cc-") else family


@dataclass
class LicenceModel:
    """Weights (features by models; the last model: a notice at all), biases, slopes and offsets.

    ``group`` has the model of each family.
    """

    families: list[str]
    group: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    scale: np.ndarray
    offset: np.ndarray
    templates: list[tuple[int, frozenset]]
    passages: Passages


def _telling(word: str) -> bool:
    """Whether a word names a licence or its version; a bare 0 says nothing."""
    return any(w in NAMES or (w != "0" and not w.isalpha()) for w in re.findall("[a-z0-9]+", word.lower()))


@dataclass
class Passages:
    """The known families' templates: family, words in all, distinct words, and which of ``vocabulary`` each has.

    ``needs`` marks the words that name the licence and its version.
    """

    family: np.ndarray
    length: np.ndarray
    distinct: np.ndarray
    vocabulary: np.ndarray
    has: np.ndarray
    needs: np.ndarray

    @classmethod
    def of(cls, notices: list[tuple[int, str]]) -> Passages:
        words = [word_spans(lower_bytes(t))[0] for _, t in notices]
        vocabulary = np.unique(np.concatenate(words))
        has = np.stack([np.isin(vocabulary, w) for w in words], 1)
        telling = {w for _, t in notices for w in re.findall("[a-z0-9]+", t.lower()) if _telling(w)}
        names = word_spans(lower_bytes(" ".join(sorted(telling))))[0]
        return cls(np.array([k for k, _ in notices]), np.array([len(w) for w in words]), has.sum(0), vocabulary, has,
                   has & np.isin(vocabulary, names)[:, None])

    def nearest(self, words: np.ndarray) -> int:
        """The family of the template that differs from ``words`` in the fewest distinct words.

        -1 if several families are as near, or if a name or number of the template is missing.
        """
        there = np.isin(self.vocabulary, words)
        distance = self.distinct - 2 * self.has[there].sum(0)  # less what is the same for all templates
        best = distance == distance.min()
        named = best & (self.needs[there].sum(0) == self.needs.sum(0))
        return int(self.family[named][0]) if named.any() and len(set(self.family[best])) == 1 else -1

    def find(self, words: np.ndarray, least: float) -> list[tuple[int, int, int, float]]:
        """(begin, end, family, share) of passages with at least this share of a template's words, best first.

        A passage is as long as its template; none overlaps another.
        """
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        at = np.flatnonzero(self.vocabulary[place] == words)
        kind = place[at]
        there = np.unique(kind)
        likely = np.flatnonzero((self.has[there].sum(0) >= least * self.distinct)
                                & (self.needs[there].sum(0) == self.needs.sum(0)))
        if not len(likely):
            return []
        order = np.argsort(kind, kind="stable")
        before = np.full(len(at), -1)  # where the same word stood last
        same = kind[order][1:] == kind[order][:-1]
        before[order[1:][same]] = at[order[:-1][same]]
        found = []
        for k in likely.tolist():
            own, size = self.has[kind, k], int(self.length[k])
            # A word counts once in each window that begins after its last occurrence.
            change = np.bincount(np.maximum(np.maximum(before[own], at[own] - size) + 1, 0), minlength=len(words) + 1)
            count = np.cumsum(change - np.bincount(at[own] + 1, minlength=len(words) + 1))
            begins = np.flatnonzero(count >= least * self.distinct[k])
            for run in np.split(begins, np.flatnonzero(np.diff(begins) > 1) + 1) if len(begins) else []:
                begin = int(run[np.argmax(count[run])])
                end = min(begin + size, len(words))
                if self.nearest(words[begin:end]) == self.family[k]:
                    found.append((begin, end, int(self.family[k]), float(count[begin] / self.distinct[k])))
        free, kept = np.ones(len(words), bool), []
        for passage in sorted(found, key=lambda f: (-f[3], f[0] - f[1], f)):
            if free[passage[0]: passage[1]].all():
                free[passage[0]: passage[1]] = False
                kept.append(passage)
        return kept


def _paragraphs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, hashed features of words and pairs, and each word's line number."""
    lowered = DENIED.sub(lambda denied: re.sub(rb"[^\n]", b" ", denied[0]), lower_bytes(text))
    words, starts, _ = word_spans(lowered)
    line = np.searchsorted(np.flatnonzero(np.frombuffer(lowered, np.uint8) == 10), starts)
    after = np.append(words[1:], np.uint64(0))[: len(words)]
    if len(line):
        after[np.append(np.diff(line) > 0, True)] = 0
    return words, np.stack(_hashed(words, after), 1), line


def _hashed(words: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of the words, and of each with the one after it."""
    mask = np.uint64((1 << BITS) - 1)
    return (words & mask).astype(np.int64), (mix(words * np.uint64(3) + after) & mask).astype(np.int64)


def _row(text: str) -> tuple[np.ndarray, np.ndarray]:
    index = np.unique(_paragraphs(text)[1])
    return index, np.full(len(index), 1 / np.sqrt(max(1, len(index))))


def _overlap(words: frozenset, template: frozenset) -> float:
    return len(words & template) / max(1, len(words | template))


def _word_set(text: str) -> frozenset:
    return frozenset(word_spans(lower_bytes(text))[0].tolist())


def fit_licences(docs: DataFrame, max_paragraphs: int = 3000) -> LicenceModel:
    """Learn from the templates, variants of them, and running text.

    Running text is a sample of ``max_paragraphs`` distinct paragraphs at most,
    from texts of any length: those with the smallest hashes that resemble no
    notice. A line over 1,000 characters gives several paragraphs.
    """
    families = sorted(TEMPLATES)
    templates = [(k, _word_set(t)) for k, name in enumerate(families) for t in TEMPLATES[name]]
    notices = [(k, t) for k, name in enumerate(families) for t in TEMPLATES[name]]
    passages = Passages.of(notices)
    notices += [(len(families), t) for t in OTHER_NOTICES]
    # Variants: one word left out that names no licence, or other words in front.
    varied = [(k, v) for k, t in notices for words in [t.split()]
              for v in [t, f"Copyright 2021 The Authors. {t}", f"{t} See the notice for details."]
              + [" ".join(words[:i] + words[i + 1:]) for i in range(0, len(words), 3)
                 if len(words) > 4 and not _telling(words[i])]]
    templates += [(len(families), _word_set(t)) for t in OTHER_NOTICES]
    known = [t for _, t in templates]
    lines = docs.select(F.explode(F.regexp_extract_all("text", F.lit(r"([^\n]{1,1000})"))).alias("line"))
    lines = lines.where(r"line rlike '\\S'").select("line", F.xxhash64("line").alias("hash"))
    # Only hashes are sorted; the limit bounds the broadcast side.
    chosen = lines.select("hash").distinct().orderBy("hash").limit(max_paragraphs)
    sample = lines.join(F.broadcast(chosen), "hash").select("line").distinct().collect()
    running = sorted(row.line for row in sample)
    running = [line for line in running if max(_overlap(_word_set(line), t) for t in known) < 0.25]
    texts = varied + [(-1, line) for line in running]
    rows, owner = Rows.of([_row(t) for _, t in texts]), np.array([k for k, _ in texts])
    groups = sorted({_group(name) for name in families})
    group = np.array([groups.index(_group(name)) for name in families])
    kind = np.append(group, [len(groups), -1])[owner]  # notices of no known family, and running text last
    weights = np.zeros((1 << BITS, len(groups) + 1), np.float32)
    bias, scale, offset = (np.zeros(len(groups) + 1) for _ in range(3))
    held = np.arange(len(texts)) % 4 == 3
    for k in range(len(groups) + 1):
        label = (kind == k if k < len(groups) else kind >= 0).astype(float)
        # Learned without every fourth paragraph, calibrated on these.
        # Rare notices weigh as much as all the other paragraphs together.
        balance = np.where(label > 0, max(1.0, (label == 0).sum() / max(1, label.sum())), 1.0)
        w = fit_logistic(rows, label, 1 << BITS, 1e-5, 60, 0.3, weights=~held * balance)
        weights[:, k], bias[k] = w[:-1], w[-1]
        scale[k], offset[k] = calibrate(scores(rows, w)[held], label[held])
    return LicenceModel(families, group, weights, bias, scale, offset, templates, passages)


def scan_licences(docs: DataFrame, model: LicenceModel, least: float = 0.5,
                  similarity: float = 0.6, resemblance: float = 0.25, containment: float = 0.85) -> DataFrame:
    """Licence notices of every document: doc_id, n_notices, families, notices.

    ``notices`` lists (line, family, probability, similarity) in text order,
    ``families`` the distinct known ones by name. A known family needs the
    nearest template and the ``similarity`` with one of its templates, an unknown one a ``resemblance``
    to any notice. Inside a line or across lines, a known family needs the
    ``containment``, a share of a template's words. A document with a NULL text
    or without a notice has empty lists. Repeated rows give repeated results.
    """
    def run(text: str | None) -> tuple[int, list, list]:
        words, features, line = _paragraphs(text or "")
        if not len(words):
            return 0, [], []
        first = np.flatnonzero(np.append(True, np.diff(line) > 0))
        count = np.diff(np.append(first, len(words)))
        each = model.weights[features[:, 0]] + model.weights[features[:, 1]]
        z = np.add.reduceat(each, first, axis=0) / np.sqrt(2 * count)[:, None]
        p = sigmoid((z + model.bias) * model.scale + model.offset)
        found = []
        for k in np.flatnonzero(p.max(1) >= least):
            own = frozenset(words[first[k]: first[k] + count[k]].tolist())
            best = model.passages.nearest(words[first[k]: first[k] + count[k]])
            near = max((_overlap(own, t) for f, t in model.templates if f == best), default=0.0)
            sure = float(p[k, model.group[best]])
            if best >= 0 and sure >= least and near >= similarity:
                found.append((int(line[first[k]]), model.families[best], sure, near))
            else:
                near = max(_overlap(own, t) for _, t in model.templates)
                if p[k, -1] >= least and near >= resemblance:
                    found.append((int(line[first[k]]), UNKNOWN, float(p[k, -1]), near))
        for begin, end, k, near in model.passages.find(words, containment):
            lines, name = (int(line[begin]), int(line[end - 1])), model.families[k]
            inside = np.concatenate(_hashed(words[begin:end], np.append(words[begin + 1: end], np.uint64(0))))
            g = model.group[k]
            z = model.weights[inside, g].sum() / np.sqrt(len(inside))
            p = float(sigmoid((z + model.bias[g]) * model.scale[g] + model.offset[g]))
            if p >= least and not any(lines[0] <= f[0] <= lines[1] and f[1] == name for f in found):
                found = [f for f in found if f[1] != UNKNOWN or not lines[0] <= f[0] <= lines[1]]
                found.append((lines[0], name, p, near))
        found.sort(key=lambda f: f[0])
        return len(found), sorted({f[1] for f in found} - {UNKNOWN}), [
            dict(zip(("line", "family", "probability", "similarity"), f)) for f in found]

    return map_rows(docs.select("doc_id", "text"), run,
                    "doc_id long, n_notices int, families array<string>, notices array<struct<"
                    "line:int, family:string, probability:double, similarity:double>>")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence families and notices of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return scan_licences(docs, fit_licences(docs))
