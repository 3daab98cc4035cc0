"""Personal data in texts: exact patterns, and a random field over word shapes."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from postlens.llm.chains import fit_chain, viterbi
from postlens.llm.pii_examples import EXAMPLES
from postlens.llm.texts import Remembered, map_texts, text_function
from postlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# What the random field adds: emails and phone numbers in forms that the
# patterns don't know, and keys or passwords. Its cards and addresses must pass
# the exact rules, so they add nothing.
ADDED = {"email": "contact", "phone": "contact", "secret": "secret"}
LABELS = ("none", *KINDS, "secret")
ORDER = {kind: i for i, kind in enumerate((*KINDS, "contact", "secret"))}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGITS = bytes(c for c in range(256) if not 0x30 <= c <= 0x39)

Span = tuple[str, int, int]


def _passes_luhn(digits: str) -> bool:
    """Whether the check digit is right: every second digit from the right counts double, less 9 above 9."""
    doubled = sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Found from the @ outwards, so a long run of letters is read once."""
    end = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            end = found.end()
            yield "email", start, end


def pattern_spans(text: str, digits: bool = True) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that pass its rule.

    An address has parts of at most 255, a card 16 to 19 digits with a right
    check digit, a phone number 8 to 15 digits. ``digits`` says whether the text
    has any. Positions are code points, with the end exclusive.
    """
    spans = list(_emails(text)) if "@" in text else []
    if digits:
        if "." in text:
            spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16 and 16 <= len(number := m[0].replace(" ", "").replace("-", "")) <= 19 and _passes_luhn(number):
                spans.append(("card", *m.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


# Shapes: letters as A or a, digits as 0, punctuation as it stands. Texts are
# read as Latin-1, one byte per code point; characters beyond it count as "?".
_SHAPE = bytes(
    0x30 if 0x30 <= c <= 0x39 else 0x41 if chr(c).isupper() else 0x61 if chr(c).isalpha() else c for c in range(256)
)
_EDGE = b"\n"  # stands before and after every sequence


def _shapes(text: str) -> list[bytes]:
    return text.encode("latin-1", "replace").translate(_SHAPE).split()


def shape_features(shape: bytes) -> np.ndarray:
    """What a word's shape says, as zeros and ones."""
    core = shape.strip(b"\"'.,;:!?()[]{}<>*$%&#|")
    zeros, letters, n = core.count(b"0"), core.count(b"a") + core.count(b"A"), len(core)
    digits_only = zeros > 0 and not letters
    return np.array(
        [
            1,
            shape == _EDGE,
            letters > 0 and not zeros and b"@" not in core and n < 24,
            shape[:1] == b"A",
            digits_only and zeros < 4,
            digits_only and 4 <= zeros < 8,
            digits_only and 8 <= zeros < 13,
            digits_only and 13 <= zeros < 20,
            digits_only and b"-" in core,
            digits_only and core.count(b".") == 3,
            shape[:1] == b"+",
            shape[:1] == b"(" and zeros > 0,
            b"@" in core,
            b"@" in core and b"." in core,
            zeros > 3 and letters > 3 and n >= 16,
            n >= 28,
            shape in (b"=", b":", b"=>"),
            shape[-1:] == b":",
            shape[:1] in b"\"'" and zeros > 0,
            n == 0,
        ],
        float,
    )


def _windows(vectors: np.ndarray) -> np.ndarray:
    """Each row of a padded sequence with its neighbours' features beside it."""
    none = np.zeros((1, vectors.shape[1]))
    return np.hstack([vectors, np.vstack([none, vectors[:-1]]), np.vstack([vectors[1:], none])])


_MARK = re.compile(r"\[(\w+):([^\]]*)\]")


def read_examples(lines: Sequence[str]) -> tuple[list[list[bytes]], list[list[int]]]:
    """Shapes and labels of lines in which personal data stands as [kind:value]."""
    shapes, labels = [], []
    for line in lines:
        words, marks = [_EDGE], [0]
        for i, part in enumerate(_MARK.split(line)):
            if i % 3 != 1:
                found = _shapes(part)
                words += found
                marks += [LABELS.index(kind) if i % 3 == 2 else 0] * len(found)
            else:
                kind = part
        shapes.append([*words, _EDGE])
        labels.append([*marks, 0])
    return shapes, labels


class ShapeField:
    """A trained random field, as scores per shape for itself and its neighbours."""

    def __init__(self, examples: Sequence[str] = EXAMPLES):
        shapes, labels = read_examples(examples)
        features = np.vstack([_windows(np.stack([shape_features(s) for s in line])) for line in shapes])
        weights, self.switch = fit_chain(features, np.concatenate([np.array(x) for x in labels]), np.array([len(x) for x in labels]), len(LABELS))
        self.parts = np.stack(np.split(weights, 3))
        t = self.switch
        # How much two switches can speak for a label against "none" at most.
        self.slack = (t - t[:, :1]).max(0) + (t - t[:1]).max(1)


class ShapeDecoder:
    """Labels the words of whole texts within a task."""

    def __init__(self, field: ShapeField):
        self.field = field
        self.start()

    def start(self) -> None:
        self.rows: list[np.ndarray] = []
        self.ids = Remembered(self.learn)
        self.ids[_EDGE]
        self.table = np.zeros((0, 3, len(LABELS)))

    def learn(self, shape: bytes) -> int:
        self.rows.append(np.einsum("f,pfl->pl", shape_features(shape), self.field.parts))
        return len(self.rows) - 1

    def labels(self, texts: list[str]) -> Iterator[list[tuple[int, int]]]:
        """For each text, the (word, label) pairs of what isn't "none".

        The best path is worked out in full only where it is open. A word whose
        own score for "none" beats every other label by more than the switches
        around it can ever give back is "none" on the best path, whatever its
        neighbours are, and so parts the chain there.
        """
        if len(self.rows) > 200_000:
            self.start()
        flat, sizes = [0], []
        for text in texts:
            before = len(flat)
            flat.extend(map(self.ids.__getitem__, _shapes(text)))
            sizes.append(len(flat) - before)
            flat.append(0)
        if len(self.table) < len(self.rows):
            self.table = np.concatenate([self.table, np.stack(self.rows[len(self.table) :])])
        ids = np.array(flat)
        own, before, after = self.table[:, 0], self.table[:, 1], self.table[:, 2]
        gain = [(x - x[:, :1]).max(0) for x in (before, after)]
        sure = ((own - own[:, :1] + gain[0] + gain[1] + self.field.slack)[:, 1:] < 0).all(1)
        sure[0] = True
        maybe = np.flatnonzero(~sure[ids])
        scores = own[ids[maybe]] + before[ids[maybe - 1]] + after[ids[maybe + 1]]
        still = ((scores - scores[:, :1] + self.field.slack)[:, 1:] >= 0).any(1)
        maybe, scores = maybe[still], scores[still]
        found = np.zeros(len(ids), np.uint8)
        if len(maybe):
            # Each open stretch stands between two words that are "none".
            new = np.r_[True, np.diff(maybe) > 1]
            lengths = np.diff(np.r_[np.flatnonzero(new), len(maybe)]) + 2
            place = np.arange(len(maybe)) + 2 * np.cumsum(new) - 1
            padded = np.full((len(maybe) + 2 * new.sum(), len(LABELS)), -1e9)
            padded[:, 0] = 0
            padded[place] = scores
            found[maybe] = viterbi(padded, lengths, self.field.switch)[place]
        starts = np.cumsum(np.array(sizes) + 1) - np.array(sizes)
        hits = np.flatnonzero(found)
        at = np.searchsorted(hits, starts)
        for start, size, i in zip(starts, sizes, at, strict=True):
            marked = []
            while i < len(hits) and hits[i] < start + size:
                marked.append((int(hits[i] - start), int(found[hits[i]])))
                i += 1
            yield marked


def _added_spans(text: str, marked: list[tuple[int, int]], known: list[Span]) -> list[Span]:
    """Runs of words with one label, less punctuation around them, beside known spans."""
    if not marked:
        return []
    words = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", text.encode("latin-1", "replace"))]
    runs: list[list[int]] = []
    for word, label in marked:
        if runs and runs[-1][0] == label and runs[-1][2] == word - 1:
            runs[-1][2] = word
        else:
            runs.append([label, word, word])
    spans = []
    for label, first, last in runs:
        start, end = words[first][0], words[last][1]
        while start < end and not (text[start].isalnum() or text[start] in "(+"):
            start += 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        if (kind := ADDED.get(LABELS[label])) and start < end and not any(s < end and start < e for _, s, e in known):
            spans.append((kind, start, end))
    return spans


def _finder(field: ShapeField) -> Callable[[list[str | None]], Iterator[tuple[str, list[Span], list[Span]]]]:
    """A function from texts to (text, pattern spans, all spans), in order."""
    decoder = ShapeDecoder(field)

    def find(texts: list[str | None]) -> Iterator[tuple[str, list[Span], list[Span]]]:
        texts = [t or "" for t in texts]
        for text, marked in zip(texts, decoder.labels(texts), strict=True):
            base = pattern_spans(text, bool(text.encode("latin-1", "replace").translate(None, _NO_DIGITS)))
            spans = base + _added_spans(text, marked, base)
            yield text, base, sorted(spans, key=lambda s: (ORDER[s[0]], s[1]))

    return find


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, examples: Sequence[str] = EXAMPLES) -> DataFrame:
    """Personal data in every whole text (null: empty).

    Returns ``doc_id``, counts of pattern matches ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone``, ``base_sha256`` (of those matches as
    kind:start:end, joined by commas) and ``spans`` (the same with what the
    random field adds, as ``contact`` and ``secret``). ``examples`` is the small
    labelled table that the field learns from. Every row gives one row.
    """
    field = ShapeField(examples)

    def make():
        find = _finder(field)

        def each(rows, texts):
            columns = {name: [] for name in ("n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")}
            for _, base, spans in find(texts):
                for kind in KINDS:
                    columns[f"n_{kind}"].append(sum(s[0] == kind for s in base))
                columns["base_sha256"].append(sha256(_listed(base).encode()).hexdigest())
                columns["spans"].append(_listed(spans))
            return {"doc_id": rows.column("doc_id"), **columns}

        return each

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return map_texts(docs.select("doc_id", "text"), schema, make)


def mask_personal_data(docs: DataFrame, text: str = "text", examples: Sequence[str] = EXAMPLES) -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind, as in [EMAIL].

    Overlapping spans are replaced together, under the kind of the first. A null
    text stays null.
    """
    field = ShapeField(examples)

    def make():
        find = _finder(field)

        def masked(text: str, spans: list[Span]) -> str:
            parts, end = [], 0
            for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
                if start >= end:
                    parts += [text[end:start], f"[{kind.upper()}]"]
                end = max(end, stop)
            return "".join([*parts, text[end:]])

        return lambda texts: [None if was is None else masked(text, spans) if spans else text for was, (text, _, spans) in zip(texts, find(texts), strict=True)]

    return docs.withColumn(text, text_function(make, "string")(text))


def run_find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each of the ``documents``."""
    return find_personal_data(read_table(spark, folder, "documents"))
