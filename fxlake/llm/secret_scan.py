"""Secrets in texts: exact patterns, extended by inferred credential formats.

Probabilistic automata are inferred from labelled credentials, one per format: states of
the examples' prefix tree that are equally far from the start merge if what follows them is
statistically alike. So an automaton knows a format's lengths as well as its characters. A
candidate is a secret if the automaton explains it far better than ordinary text does.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.texts import map_rows

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?ia:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
# A run of at least 16 credential characters.
_RUN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")

_UPPER, _LOWER, _DIGIT = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
_BASE64 = _UPPER + _LOWER + _DIGIT
# Public credential formats: name, fixed start, alphabet of the rest, its lengths. Those of signed
# web tokens vary without a limit.
FORMATS = (
    ("github", "ghp_", _BASE64, (36,)), ("github-fine", "github_pat_", _BASE64 + "_", (82,)),
    ("gitlab", "glpat-", _BASE64 + "-_", (20,)), ("slack", "xoxb-", _DIGIT + _BASE64 + "-", (40, 50, 51, 52)),
    ("slack-user", "xoxp-", _DIGIT + _BASE64 + "-", (71, 72, 73)), ("stripe", "sk_live_", _BASE64, (24, 32, 99)),
    ("google", "AIza", _BASE64 + "-_", (35,)), ("jwt", "eyJ", _BASE64 + "-_.", range(80, 400)),
    ("npm", "npm_", _BASE64, (36,)), ("sendgrid", "SG.", _BASE64 + "-_.", (66,)),
    ("aws", "", _BASE64 + "+/", (40,)),
)


def labelled_credentials(per_format: int = 200) -> dict[str, list[str]]:
    """Made-up credentials of each public format, the same at every call."""
    draw = random.Random(7)
    return {name: [start + "".join(draw.choices(alphabet, k=draw.choice(lengths))) for _ in range(per_format)]
            for name, start, alphabet, lengths in FORMATS}


# Log probability that a character of ordinary names, paths and words is of the class before it, or of a given other.
_SAME, _OTHER = math.log(0.8), math.log(0.05)
# What each character of a fixed start is worth: ordinary text has it there about once in thirty times.
_START_CHARACTER = math.log(30)


_CLASSES = str.maketrans(_BASE64, "A" * 26 + "a" * 26 + "0" * 10)


def _classes(run: str) -> str:
    """Class of each character: digits and letters by kind, others as they are; a blank at the end."""
    return run.translate(_CLASSES) + " "


@dataclass
class Automaton:
    """Start text, characters, and states as {symbol: (next state, log probability)}; ``$`` ends a credential.

    The score of a text is the logarithm of how much likelier it is under the
    format than as ordinary text. ``least`` is what a secret has to reach.
    """

    start: str
    letters: frozenset[str]
    states: list[dict[str, tuple[int, float]]]
    least: float = 0.0

    def begins(self, run: str) -> Iterator[int]:
        """Where a credential can begin: at the start text, or else where the format's characters begin."""
        letters = re.escape("".join(sorted(self.letters)))
        pattern = f"(?={re.escape(self.start)})" if self.start else f"(?<![{letters}])(?=[{letters}])"
        return (m.start() for m in re.finditer(pattern, run))

    def match(self, run: str, classes: str, begin: int, known: dict) -> tuple[float, int]:
        """Best score and end of a credential that begins there; minus infinity without one.

        It ends where no letter or digit follows, and without a start text where none of
        the format's characters does. ``classes`` are those of the run (see ``_classes``). ``known`` keeps
        the best way on from each place and state, so that walks from many beginnings share their steps.
        """
        at, state, path = begin + len(self.start), 0, []
        while (at, state) not in known:
            step = self.states[state].get(classes[at])
            path.append((at, state, step))
            if step is None:
                break
            at, state = at + 1, step[0]
        best = known.get((at, state), (-math.inf, 0))
        for at, state, step in reversed(path):
            if step:
                best = (best[0] + step[1] - (_SAME if classes[at] == classes[at - 1] else _OTHER), best[1])
            end = self.states[state].get("$")
            if end and not (classes[at] in "0aA" if self.start else run[at: at + 1] in self.letters):
                best = max(best, (end[1], at))
            known[at, state] = best
        return best[0] + len(self.start) * _START_CHARACTER, best[1]


def infer_automaton(examples: list[str], alpha: float = 0.01, visits: int = 10) -> Automaton:
    """Merge compatible states of the examples' prefix tree, one distance from the start after another.

    The common start of all examples is kept as text. Two states are compatible if the
    frequencies of the next symbol, of the one after it and of the lengths left differ by less
    than the Hoeffding bound at level ``alpha``; the examples that pass through them then go on
    together. A state repeats itself, with the frequencies of all that is left, if one
    character later everything looks the same, or if fewer than ``visits`` examples reach it.
    """
    start = examples[0]
    while not all(e.startswith(start) for e in examples):
        start = start[:-1]
    start = start[: max(0, min(len(start), min(map(len, examples)) - 1))]

    def alike(some: list[str], others: list[str]) -> bool:
        bound = math.sqrt(0.5 * math.log(2 / alpha)) * (len(some) ** -0.5 + len(others) ** -0.5)
        for place in (0, 1):
            a, b = (Counter(t[place: place + 1] for t in texts) for texts in (some, others))
            if any(abs(a[s] / len(some) - b[s] / len(others)) >= bound for s in a | b):
                return False
        a, b = sorted(map(len, some)), sorted(map(len, others))
        return all(abs(bisect(a, size) / len(a) - bisect(b, size) / len(b)) < bound for size in {*a, *b})

    states: list[dict[str, tuple[int, float]]] = [{}]
    layer = [(0, [_classes(e[len(start):])[:-1] + "$" for e in examples])]
    while layer:
        following: list[tuple[int, list[str]]] = []
        for state, texts in layer:
            if len(texts) < visits or alike(texts, [t[1:] for t in texts]):
                left = Counter("".join(texts))
                states[state] = {s: (state, math.log(n / left.total())) for s, n in left.items()}
                continue
            groups = defaultdict(list)
            for text in texts:
                groups[text[0]].append(text[1:])
            for symbol, rest in sorted(groups.items()):
                same = None if symbol == "$" else next((f for f in following if alike(f[1], rest)), None)
                chance = math.log(len(rest) / len(texts))
                if same:
                    same[1].extend(rest)
                elif symbol != "$":
                    same = (len(states), rest)
                    states.append({})
                    following.append(same)
                states[state][symbol] = (same[0] if same else state, chance)
        layer = following
    symbols, rare = {c for e in examples for c in _classes(e[len(start):])[:-1]}, math.log(0.5 / len(examples))
    for steps in states:  # a symbol that no example happened to have there
        onward = [(chance, goal) for symbol, (goal, chance) in steps.items() if symbol != "$"]
        if onward:
            steps.update({symbol: (max(onward)[1], rare) for symbol in symbols - steps.keys()})
    made = Automaton(start, frozenset("".join(e[len(start):] for e in examples)), states)
    made.least = max(0.0, min(made.match(e, _classes(e), 0, {})[0] for e in examples) / 2)
    return made


def _credentials(run: str, formats: list[Automaton]) -> Iterator[tuple[int, int, int]]:
    """(begin, end, number of the format) of the credentials in a run, none inside another."""
    begins = sorted((begin, k) for k, f in enumerate(formats) for begin in f.begins(run))
    known: list[dict] = [{} for _ in formats]
    classes = _classes(run)
    past = 0
    for begin, tried in groupby(begins, lambda b: b[0]):
        if begin >= past:
            scores = [(*formats[k].match(run, classes, begin, known[k]), k) for _, k in tried]
            score, end, k = max(((s, e, k) for s, e, k in scores if s >= formats[k].least), default=(0, 0, 0))
            if end:
                yield begin, end, k
                past = end


def find_secrets(text: str, formats: dict[str, Automaton]) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start, then kind as listed.

    Kinds are assign, access, hex and the names of ``formats``. A candidate
    that overlaps an exact match adds nothing.
    """
    found = []
    if "=" in text or ":" in text:
        found += [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), 2) for m in _HEX.finditer(text)]
    exact, names, automata = list(found), list(formats), list(formats.values())
    for m in _RUN.finditer(text):
        for begin, end, k in _credentials(m[0], automata):
            begin, end = begin + m.start(), end + m.start()
            if not any(b < end and begin < e for b, e, _ in exact):
                found.append((begin, end, 3 + k))
    kinds = (*KINDS, *names)
    return [(b, e, kinds[k]) for b, e, k in sorted(found, key=lambda f: (f[0], f[2]))]


def infer_formats(credentials: dict[str, list[str]]) -> dict[str, Automaton]:
    return {name: infer_automaton(examples) for name, examples in credentials.items()}


def scan_secrets(docs: DataFrame, formats: dict[str, Automaton]) -> DataFrame:
    """Per document: doc_id and secrets, a list of (start, end, kind) in code points, end exclusive.

    A NULL text counts as empty and has none. Repeated rows give repeated results.
    """
    def run(text: str | None) -> tuple[list]:
        return ([{"start": b, "end": e, "kind": k} for b, e, k in find_secrets(text or "", formats)],)

    return map_rows(docs.select("doc_id", "text"), run,
                    "doc_id long, secrets array<struct<start:int, end:int, kind:string>>")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts of the exact kinds, a digest of their spans, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = scan_secrets(docs, infer_formats(labelled_credentials()))
    exact = _of_kinds(*KINDS)
    return found.select("doc_id", *[F.size(_of_kinds(k)).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(_listed(exact).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: every document, with each secret replaced by ``[SECRET]``.

    Columns and rows stay as they are; n_chars follows the new text.
    """
    formats = infer_formats(labelled_credentials())
    names = [n for n in docs.columns if n not in ("text", "n_chars")]

    def run(text: str | None) -> tuple[str | None, int]:
        if text is None:
            return None, 0
        parts, at = [], 0
        for begin, end, _ in find_secrets(text, formats):
            if begin >= at:
                parts += [text[at:begin], "[SECRET]"]
            at = max(at, end)
        text = "".join([*parts, text[at:]])
        return text, len(text)

    kept = docs.select(*[F.col(f"`{n}`").alias(f"c{k}") for k, n in enumerate(names)], "text")
    schema = "".join(f"c{k} {docs.schema[n].dataType.simpleString()}, " for k, n in enumerate(names))
    made = map_rows(kept, run, f"{schema}text string, n_chars long", keep=len(names))
    back = {**{n: f"c{k}" for k, n in enumerate(names)}, "text": "text", "n_chars": "n_chars"}
    return made.select(*[F.col(back[n]).alias(n) for n in docs.columns])
