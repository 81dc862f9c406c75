"""Secrets in texts: fixed patterns, and a conditional random field for those without a known form."""

from __future__ import annotations

import hashlib
import random
import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadence.llm.text import batches, texts

Span = tuple[int, int, str]

#: Kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Documents whose lines the model is trained on, about, and lines taken from them at most.
TRAINING_ROWS = 400
TRAINING_LINES = 2000
#: Of longer documents only lines from this many leading characters are used for training.
TRAINING_CHARS = 20_000

TOKEN = re.compile(r"""[^\s"'=:,;()<>\[\]{}|]+""")
OUTSIDE, BEGIN, INSIDE = range(3)
#: A neighbour adds more than this to a word's case for being secret only if it is a telling word itself.
NEIGHBOUR = 1.5


def pattern_spans(text: str) -> list[Span]:
    """Spans ``(start, end, kind)`` of the fixed patterns: assignments of six characters or more to a
    telling name, access keys, and long hexadecimal numbers."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return spans


def values(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Where the secret values themselves are: of an assignment what follows the name. Overlapping ones are merged."""
    return merged((ASSIGN.match(text, a).start(2) if kind == "assign" else a, b) for a, b, kind in spans)


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges in order, overlapping ones as one."""
    apart: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if apart and start < apart[-1][1]:
            before = apart.pop()
            start, end = before[0], max(end, before[1])
        apart.append((start, end))
    return apart


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, by start and then kind."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda x: (x[0], KINDS.index(x[2]))))


# Features

ADDRESS = re.compile(r"@|//|\.[a-z]{2,4}(/|$)")
NUMBER = re.compile(r"[\d.,/+-]+")


def shape(word: str) -> str:
    """The kinds of characters that a word changes between: ``a`` for letters, ``A`` for capitals, ``9`` for digits."""
    if word.isalpha():
        if word.islower():
            return "a"
        if word[0].isupper() and word[1:].islower():
            return "Aa"
    kinds = ["9" if x.isdigit() else "A" if x.isupper() else "a" if x.isalpha() else x for x in word]
    return "".join(kind for kind, _ in groupby(kinds))


def own_features(word: str, kinds: str) -> list[str]:
    digits = 0 if kinds in ("a", "Aa") else sum(map(str.isdigit, word))
    changes = min(len(kinds), 12)
    return [
        f"shape {kinds[:4]}",
        f"changes {changes // 2}",
        f"length {min(len(word), 40) // 4}",
        f"digits {round(4 * digits / len(word))}, changes {changes // 4}",
        f"variety {min(len(set(word)), 24) // 4}, digits {digits > 0}",
        "address" if digits < len(word) and ADDRESS.search(word) else "no address",
        "number" if digits and NUMBER.fullmatch(word) else "no number",
    ]


def near_features(word: str, kinds: str) -> list[str]:
    return [f"word {word.lower()[:20]}", f"shape {kinds[:3]}"]


def _gain(scores: tuple[float, float, float]) -> float:
    return max(scores[BEGIN], scores[INSIDE]) - scores[OUTSIDE]


class Model:
    """A trained tagger: weights of features, of pairs of neighbouring tags, and of tags at either end.

    ``weights`` maps a place (own, before, after, file) and a feature to the scores of the three tags.
    """

    def __init__(self, weights: dict[tuple[str, str], np.ndarray], steps: np.ndarray):
        self.weights = {key: tuple(map(float, value)) for key, value in weights.items()}
        self.steps = steps.tolist()
        most = {"lang": 0.0, "size": 0.0}
        for (place, name), scores in self.weights.items():
            if place == "file":
                kind = name.split(" ")[0]
                most[kind] = max(most[kind], _gain(scores))
        # what the file and tag changes can add at most to a word's case for being secret; a secret
        # of n words has n + 1 changes, at most two for each word
        self.help = sum(most.values()) + 2 * max(0.0, steps.max() - steps[OUTSIDE, OUTSIDE])
        self.named = {name.removeprefix("word ") for _, name in self.weights if name.startswith("word ")}
        self.plain: dict[tuple, bool] = {}
        self.scores = cache_of(self._scores)
        self.suspect = cache_of(self._suspect)

    def _sum(self, place: str, names: list[str]) -> tuple[float, float, float]:
        a = b = c = 0.0
        for name in names:
            if scores := self.weights.get((place, name)):
                a, b, c = a + scores[0], b + scores[1], c + scores[2]
        return a, b, c

    def _scores(self, word: str) -> tuple:
        kinds = shape(word)
        near = near_features(word, kinds)
        return self._sum("own", own_features(word, kinds)), self._sum("before", near), self._sum("after", near)

    def _suspect(self, word: str) -> bool:
        """True if the word speaks strongly for its neighbours being secret, or may itself be part of a
        secret between neighbours that don't. A line without such words holds no secret."""
        if word.isalpha() and word.lower()[:20] not in self.named:
            # such words have no features but these, so most texts' many rare words share a few verdicts
            key = shape(word), min(len(word), 40) // 4, min(len(set(word)), 24) // 4
            if key not in self.plain:
                self.plain[key] = self._speaks(word)
            return self.plain[key]
        return self._speaks(word)

    def _speaks(self, word: str) -> bool:
        own, before, after = map(_gain, self._scores(word))
        return max(before, after) > NEIGHBOUR or own + 2 * NEIGHBOUR + self.help > 0

    def tags(self, words: list[str], file: list[str]) -> list[int]:
        """The most likely tags of a line's words, by Viterbi's algorithm."""
        scores = [self.scores[word] for word in words]
        always = self._sum("file", file)
        none = (0.0, 0.0, 0.0)
        best, back = [0.0, 0.0, float("-inf")], []
        for k, (own, _, _) in enumerate(scores):
            before = scores[k - 1][1] if k else none
            after = scores[k + 1][2] if k + 1 < len(scores) else none
            if k:
                came = [max(range(3), key=lambda a, b=b: best[a] + self.steps[a][b]) for b in range(3)]
                back.append(came)
                best = [best[came[b]] + self.steps[came[b]][b] for b in range(3)]
            best = [best[b] + own[b] + before[b] + after[b] + always[b] for b in range(3)]
        tag = max(range(3), key=best.__getitem__)
        path = [tag]
        for came in reversed(back):
            path.append(tag := came[tag])
        return path[::-1]


class cache_of(dict):
    """A function's results by argument; starts again when it has grown large."""

    def __init__(self, function: Callable, most: int = 300_000):
        self.function, self.most = function, most

    def __missing__(self, word: str):
        if len(self) >= self.most:
            self.clear()
        value = self.function(word)
        if len(word) <= 40:
            self[word] = value
        return value

    def __reduce__(self):
        return cache_of, (self.function, self.most)


def file_features(text: str, lang: str | None) -> list[str]:
    return [f"lang {lang}", f"size {len(text).bit_length() // 2}"]


# Training


def examples(sample: list[tuple[str | None, str | None]], lines: int = TRAINING_LINES) -> list[tuple[list[str], list[int], list[str]]]:
    """Words, tags and file features of training lines.

    Half of the sampled lines get an invented secret in one of many usual settings, or something
    that only looks like one: an address, a number, a version. Others stay as they are, with
    the spans of the fixed patterns as secrets. The generator is seeded, so reruns agree.
    """
    draw = random.Random(7)

    def text_of(letters: str, low: int, high: int) -> str:
        return "".join(draw.choices(letters, k=draw.randint(low, high)))

    lower, digits, letters = string.ascii_lowercase, string.digits, string.ascii_letters
    invented = [
        lambda: text_of("0123456789abcdef", 16, 48),
        lambda: text_of(letters + digits, 12, 40),
        lambda: text_of(letters + digits + "+/", 24, 60),
        lambda: draw.choice(["sk_live_", "ghp_", "xoxb-", "eyJ", "pk_", "AKIA"]) + text_of(letters + digits, 16, 40),
        lambda: text_of(string.ascii_uppercase + digits, 16, 24),
    ]
    settings = "password= token= secret= api_key= apikey: bearer auth credentials passphrase key: private_key= client_secret= pwd= access_key= login with".split()
    harmless = [
        lambda: f"{text_of(lower, 3, 8)}.{text_of(digits, 1, 2)}@{text_of(lower, 3, 8)}.{draw.choice(['com', 'org', 'de'])}",
        lambda: f"{text_of(lower, 3, 8)}@{text_of(lower, 3, 8)}{text_of(digits, 0, 2)}.example.com",
        lambda: text_of(digits, 1, 20),
        lambda: "-".join(text_of(digits, 2, 4) for _ in range(4)),
        lambda: f"https://{text_of(lower, 3, 9)}.com/{text_of(lower, 2, 9)}/{text_of(digits, 1, 7)}",
        lambda: f"v{text_of(digits, 1, 2)}.{text_of(digits, 1, 2)}",
        lambda: text_of(lower, 1, 4) + text_of(digits, 1, 4),
        lambda: text_of(letters, 15, 40),
        lambda: text_of(lower, 2, 12) + draw.choice(["***", "###", "$$$", "!!", "%%%", "_", "-x"]),
        lambda: text_of(string.ascii_uppercase, 4, 30),
        lambda: "password token secret key".split()[draw.randrange(4)],
    ]
    pool = [(line, text, lang) for text, lang in sample for line in (text or "").split("\n") if line.strip()]
    pool = draw.sample(pool, min(len(pool), lines)) + [(" ".join(text_of(lower, 1, 9) for _ in range(12)), "", None) for _ in range(300)]
    found = []
    for line, text, lang in pool:
        matches = list(TOKEN.finditer(line))
        start = draw.randrange(max(1, len(matches) - 20))
        secret = values(line, pattern_spans(line))
        matches = matches[start : start + 20]
        words = [m[0] for m in matches]
        tags = [BEGIN if any(a < m.end() and m.start() < b for a, b in secret) else OUTSIDE for m in matches]
        chance, at = draw.random(), draw.randint(0, len(words))
        if chance < 0.35:
            name = TOKEN.findall(draw.choice(settings)) if draw.random() < 0.8 else []
            value = [draw.choice(invented)() for _ in range(draw.choice([1, 1, 1, 1, 3]))]
            words[at:at] = name + value
            tags[at:at] = [OUTSIDE] * len(name) + [BEGIN] + [INSIDE] * (len(value) - 1)
        elif chance < 0.7:
            more = TOKEN.findall(draw.choice(harmless)())
            words[at:at], tags[at:at] = more, [OUTSIDE] * len(more)
        if words:
            found.append((words, tags, file_features(text, lang)))
    return found


def train(lines: list[tuple[list[str], list[int], list[str]]], rounds: int = 60, decay: float = 1e-4) -> Model:
    """Fit the model to tagged lines by gradient ascent on the likelihood of their tags.

    All lines are handled at once: scores go forward and backward over padded rows of words.
    """
    names: dict[tuple[str, str], int] = {}
    longest = max(len(words) for words, _, _ in lines)
    most = 7 + 2 + 2 + 2
    features = np.full((len(lines), longest, most), -1)
    gold = np.zeros((len(lines), longest), int)
    real = np.zeros((len(lines), longest), bool)
    own, near = (cache(lambda word, f=f: f(word, shape(word))) for f in (own_features, near_features))
    for i, (words, tags, file) in enumerate(lines):
        gold[i, : len(tags)], real[i, : len(tags)] = tags, True
        for k, word in enumerate(words):
            here = [("own", x) for x in own(word)] + [("file", x) for x in file]
            here += [("before", x) for x in near(words[k - 1])] if k else []
            here += [("after", x) for x in near(words[k + 1])] if k + 1 < len(words) else []
            features[i, k, : len(here)] = [names.setdefault(x, len(names)) for x in here]
    weights, steps = np.zeros((len(names) + 1, 3)), np.zeros((3, 3))
    barred = np.array([[0, 0, -1e9], [0, 0, 0], [0, 0, 0]])
    rows = np.arange(len(lines))
    places = features.ravel() % len(weights)
    change = [np.zeros_like(weights), np.zeros_like(steps)]
    for _ in range(rounds):
        scores = weights[features].sum(axis=2)
        scores[:, 0, INSIDE] = -1e9
        moves = steps + barred
        forward, backward = [scores[:, 0]], [np.zeros((len(lines), 3))]
        for k in range(1, longest):
            new = _total(forward[-1][:, :, None] + moves, 1) + scores[:, k]
            forward.append(np.where(real[:, k, None], new, forward[-1]))
        for k in range(longest - 1, 0, -1):
            new = _total(moves + (scores[:, k] + backward[-1])[:, None, :], 2)
            backward.append(np.where(real[:, k, None], new, backward[-1]))
        backward.reverse()
        whole = _total(forward[-1], 1)
        # what the model expects of each feature and each pair of tags, less what the lines have
        share = np.exp(np.stack(forward, axis=1) + np.stack(backward, axis=1) - whole[:, None, None]) - np.eye(3)[gold]
        share[~real] = 0
        slope = -np.stack([np.bincount(places, np.repeat(share[..., tag].ravel(), most), len(weights)) for tag in range(3)], axis=1)
        turn = np.zeros_like(steps)
        for k in range(1, longest):
            both = np.exp(forward[k - 1][:, :, None] + moves + (scores[:, k] + backward[k])[:, None, :] - whole[:, None, None])
            both[rows, gold[:, k - 1], gold[:, k]] -= 1
            turn -= both[real[:, k]].sum(axis=0)
        slope[-1] = 0
        for value, up, seen in ((weights, slope - decay * len(lines) * weights, change[0]), (steps, turn, change[1])):
            seen += up**2
            value += 0.5 * up / np.sqrt(seen + 1e-8)
    return Model({name: weights[k] for name, k in names.items() if np.abs(weights[k]).max() > 1e-3}, steps + barred)


def _total(scores: np.ndarray, axis: int) -> np.ndarray:
    high = scores.max(axis=axis, keepdims=True)
    return np.log(np.exp(scores - high).sum(axis=axis)) + high.squeeze(axis)


def trained_model(docs: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """A model trained on lines of about ``rows`` rows drawn from all of ``docs``, at most ``TRAINING_LINES`` lines."""
    drawn = _with_lang(docs).sample(min(1.0, rows / max(1, docs.count())), seed=7)
    return train(examples([tuple(row) for row in drawn.selectExpr(f"left(text, {TRAINING_CHARS})", "lang").collect()]))


# Search


def learned_spans(text: str, model: Model, lang: str | None, known: list[Span]) -> list[Span]:
    """Spans that the model tags as secret and that touch no known one.

    Lines are tagged one by one. Lines without a suspect word are skipped, which changes nothing: a secret
    needs at least one word whose scores and surroundings speak for it.
    """
    if not any(map(model.suspect.__getitem__, TOKEN.findall(text))):
        return []
    spans: list[Span] = []
    file = file_features(text, lang)
    taken = merged((start, end) for start, end, _ in known)
    ends = [end for _, end in taken]
    at = 0
    for line in text.split("\n"):
        found = list(TOKEN.finditer(line))
        words = [m[0] for m in found]
        if any(map(model.suspect.__getitem__, words)):
            start = None
            for m, tag in zip([*found, None], [*model.tags(words, file), OUTSIDE]):
                if tag != INSIDE and start is not None:
                    spans.append((at + start, at + end, "learned"))
                    start = None
                if tag == BEGIN:
                    start = m.start()
                if m:
                    end = m.end()
        at += len(line) + 1

    def free(start: int, end: int) -> bool:
        # the first known one that ends behind the start is the only one to look at
        k = bisect_left(ends, start + 1)
        return k == len(taken) or end <= taken[k][0]

    return [span for span in spans if free(*span[:2])]


def found_secrets(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """Return ``(doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_learned)``, a row for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, and may have ``lang``. ``spans`` lists all secrets as ``kind:start:end`` in code points, end
    exclusive, by start and then kind, comma-joined; ``base_sha256`` is the checksum of the same list without
    the learned ones. Null and empty texts have none. A model is trained on ``docs`` if none is given.
    """
    model = model or trained_model(docs)
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_learned"]

    def search(text: str, lang: str | None) -> tuple:
        known = pattern_spans(text)
        more = learned_spans(text, model, lang, known)
        counts = [sum(kind == x for _, _, x in known) for kind in KINDS[:3]]
        return *counts, hashlib.sha256(listed(known).encode()).hexdigest(), listed(known + more), len(more)

    kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
    schema = T.StructType().add("doc_id", docs.schema["doc_id"].dataType)
    for name, kind in zip(names[1:], ["long"] * 3 + ["string"] * 2 + ["long"]):
        schema = schema.add(name, kind)

    def searched(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(source):
            rows = zip(*map(search, texts(batch.column(1)), batch.column(2).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows, kinds)], names)

    return _with_lang(docs).mapInArrow(searched, schema)


def _with_lang(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("doc_id", "text", "lang" if "lang" in docs.columns else "cast(null as string) lang")


def redacted(docs: DataFrame, model: Model | None = None, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``, and ``n_chars``, if it is there, counted anew.

    Of an assignment the name stays and the value goes. Null texts stay null, all rows and other columns stay as they are.
    """
    model = model or trained_model(docs)
    at = docs.columns.index("text")
    lang = docs.columns.index("lang") if "lang" in docs.columns else None
    size = docs.columns.index("n_chars") if "n_chars" in docs.columns else None

    def clean(text: str | None, lang: str | None) -> str | None:
        if not text:
            return text
        known = pattern_spans(text)
        spans = known + learned_spans(text, model, lang, known)
        places = values(text, spans)
        starts, ends = [start for start, _ in places], [end for _, end in places]
        return mark.join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))

    def cleaned(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(source):
            columns = batch.columns
            langs = columns[lang].to_pylist() if lang is not None else [None] * len(batch)
            found = list(map(clean, columns[at].to_pylist(), langs))
            columns[at] = pa.array(found, columns[at].type)
            if size is not None:
                columns[size] = pa.array([n if text is None else len(text) for n, text in zip(columns[size].to_pylist(), found)], columns[size].type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(cleaned, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document, by fixed patterns and by a model trained on the documents."""
    return found_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
