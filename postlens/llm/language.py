"""Language of texts, by spans of words under a penalty for switching."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable
from itertools import chain, groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.chains import viterbi
from postlens.llm.texts import Remembered, fitting_sample, is_held_out, map_texts, numbered_words, text_function
from postlens.runtime import materialize
from postlens.sources.tables import read_table

# Bounds on what the word scores are learned from.
SAMPLE_PER_LANGUAGE = 1500
SAMPLE = 100_000
PARTS_PER_LANGUAGE = 20_000

# What a change of language between two words costs, in log probability.
SWITCH = 8.0

# A language is a candidate for a script that holds this share of its letters.
SCRIPT_SHARE = 0.02

UNDECIDED = "und"

# Starts of ranges of code points whose letters are read as one script.
SCRIPTS = [
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0900, "indic"),
    (0x0E00, "thai"),
    (0x0E80, "other"),
    (0x1100, "hangul"),
    (0x1200, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x3040, "kana"),
    (0x3100, "other"),
    (0x3400, "han"),
    (0xA000, "other"),
    (0xAC00, "hangul"),
    (0xD7B0, "other"),
    (0x20000, "han"),
]
_STARTS = [start for start, _ in SCRIPTS]

# Letters of a longer word are scored in pieces of this length.
PIECE = 40

# Marks around words, which say nothing of their language.
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalpha())

# Pieces of words that a task remembers, which bounds its memory. Beyond it, the
# words used most stay.
MEMORY_PIECES = 200_000


def script_of(character: str) -> str:
    return SCRIPTS[bisect_right(_STARTS, ord(character)) - 1][1]


def word_pieces(word: str) -> list[str]:
    """The letters of a word in lower case, cut at changes of script and after every 40.

    Where text has no spaces, a word is a whole stretch of it.
    """
    core = word.lower()
    if not core.isalpha():
        core = "".join(filter(str.isalpha, core))
    runs = [core] if core.isascii() else ["".join(run) for _, run in groupby(core, script_of)]
    return [run[i : i + PIECE] for run in runs for i in range(0, len(run), PIECE)]


def piece_parts(piece: str) -> list[str]:
    """The runs of three letters of a piece with its ends marked; a short piece is also a part as a whole."""
    framed = f"^{piece}$"
    parts = [framed[i : i + 3] for i in range(len(framed) - 2)]
    return [*parts, framed] if 3 < len(framed) < 7 else parts


class LanguageModel:
    """Log probabilities of word parts in each language, and the languages of each script."""

    def __init__(self, languages: list[str], parts: list[str], scores: np.ndarray, scripts: dict[str, np.ndarray]):
        """``scores`` has a row for each part, and a last one for unknown parts."""
        self.languages, self.parts, self.scores = languages, {p: i for i, p in enumerate(parts)}, scores.astype(np.float32)
        # Scripts that no language is written in leave every language out, and so say nothing.
        names = sorted({name for _, name in SCRIPTS})
        self.script = {name: i for i, name in enumerate(names)}
        self.allowed = np.array([scripts.get(name, np.zeros(len(languages), bool)) for name in names], bool).reshape(len(names), len(languages))

    def score_pieces(self, pieces: list[str]) -> np.ndarray:
        """Score of each piece in each language, 0 for the best.

        Only languages written in the piece's script are candidates.
        """
        unknown, find = len(self.parts), self.parts.get
        scripts, sizes, flat = [], [], []
        for piece in pieces:
            parts = piece_parts(piece)
            scripts.append(self.script[script_of(piece[0])])
            sizes.append(len(parts))
            flat += [find(p, unknown) for p in parts]
        if not pieces:
            return np.zeros((0, len(self.languages)), np.float32)
        total = np.add.reduceat(self.scores[flat], np.cumsum(sizes) - sizes) / 2
        total[~self.allowed[scripts]] = -1e3
        total -= total.max(1, keepdims=True)
        return np.maximum(total, -30)

    def scorer(self) -> Callable[[list[str | None]], list[dict]]:
        k = len(self.languages)
        switch = (SWITCH * (np.eye(k) - 1)).astype(np.float32)
        ids: dict[str, int] = {}
        uses = np.zeros(0, int)
        # Each word's first piece and number of pieces, and each piece's letters and scores.
        first, many = np.zeros(0, int), np.zeros(0, int)
        letters, scores = np.zeros(0, int), np.zeros((0, k), np.float32)

        def score(texts: list[str | None]) -> list[dict]:
            nonlocal ids, uses, first, many, letters, scores
            # Only letters count, whatever their case, so words are known without the rest.
            spellings, word, lengths = numbered_words(texts)
            words = [spelling.lower().strip(MARKS) for spelling in spellings]
            if not lengths.any() or not k:
                return [{"lang": UNDECIDED, "score": 0.0} for _ in texts]
            if max(len(ids), len(letters)) > MEMORY_PIECES:
                kept = np.argsort(-uses, kind="stable")[: MEMORY_PIECES // 4]
                kept = kept[np.cumsum(many[kept]) <= MEMORY_PIECES // 2]
                names = list(ids)
                ids = {names[i]: n for n, i in enumerate(kept.tolist())}
                flat = np.repeat(first[kept] - np.cumsum(many[kept]) + many[kept], many[kept]) + np.arange(many[kept].sum())
                many, uses, letters, scores = many[kept], uses[kept] // 2, letters[flat], scores[flat]
                first = np.cumsum(many) - many
            if new := list(dict.fromkeys(w for w in words if w not in ids)):
                ids.update(zip(new, range(len(ids), len(ids) + len(new)), strict=True))
                cut = list(map(word_pieces, new))
                pieces, sizes = list(chain.from_iterable(cut)), np.array(list(map(len, cut)))
                uses = np.concatenate([uses, np.zeros(len(new), int)])
                first, many = np.concatenate([first, len(letters) + np.cumsum(sizes) - sizes]), np.concatenate([many, sizes])
                letters, scores = np.concatenate([letters, np.array(list(map(len, pieces)), int)]), np.concatenate([scores, self.score_pieces(pieces)])
            word = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))[word]
            del spellings, words
            uses += np.bincount(word, minlength=len(uses))
            sizes = many[word]
            flat = np.repeat(first[word] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            text_of = np.repeat(np.repeat(np.arange(len(texts)), lengths), sizes)
            del word, sizes
            if not len(flat):
                return [{"lang": UNDECIDED, "score": 0.0} for _ in texts]
            spans = viterbi(scores, np.bincount(text_of, minlength=len(texts)), switch, flat)
            held = np.bincount(text_of * k + spans, letters[flat], k * len(texts)).reshape(-1, k)
            total, best = held.sum(1), held.argmax(1)
            return [{"lang": self.languages[b], "score": float(h[b] / t)} if t else {"lang": UNDECIDED, "score": 0.0} for h, b, t in zip(held, best, total, strict=True)]

        return score


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn word parts from documents with a language, outside the held-out fold.

    A bounded number of documents of each language takes part, with an equal
    share of the bound on all for each. Spark counts the parts; the commonest of
    each language come to the driver.
    """
    known = docs.select("doc_id", "lang").where(F.col("lang").isNotNull() & ~is_held_out("doc_id"))
    share = SAMPLE // max(1, known.select("lang").distinct().count())
    picked = fitting_sample(known, max(1, min(SAMPLE_PER_LANGUAGE, share)), "lang").distinct()

    def make():
        def each(rows, texts):
            counts: Counter = Counter()
            seen = Remembered(lambda word: [("script " + script_of(piece[0]), *piece_parts(piece)) for piece in word_pieces(word)])
            for lang, text in zip(rows.column("lang").to_pylist(), texts, strict=True):
                for word, n in Counter((text or "").split()).items():
                    for part in chain.from_iterable(seen[word]):
                        counts[lang, part] += n
            return {"lang": [k[0] for k in counts], "part": [k[1] for k in counts], "n": list(counts.values())}

        return each

    chosen = docs.select("doc_id", "lang", "text").join(F.broadcast(picked), ["doc_id", "lang"]).select("lang", "text")
    counts = materialize(map_texts(chosen, "lang string, part string, n long", make).groupBy("lang", "part").agg(F.sum("n").alias("n")), "language-parts")
    totals = dict(counts.where("part not like 'script %'").groupBy("lang").agg(F.sum("n")).collect())
    languages = sorted(totals)
    column = {lang: i for i, lang in enumerate(languages)}
    common = commonest_parts(counts, PARTS_PER_LANGUAGE).collect()
    seen: dict[str, np.ndarray] = {}
    for lang, part, n in common:
        seen.setdefault(part, np.zeros(len(languages)))[column[lang]] = n
    scripts = {part.removeprefix("script "): seen.pop(part) for part in [p for p in seen if p.startswith("script ")]}
    words = sum(scripts.values(), np.zeros(len(languages)))
    size = np.array([float(totals[lang]) for lang in languages])
    rows = np.vstack([*seen.values(), np.zeros(len(languages))]) + 0.5
    return LanguageModel(languages, list(seen), np.log(rows / (size + 0.5 * len(rows))), {name: row >= np.maximum(1, SCRIPT_SHARE * words) for name, row in scripts.items()})


def commonest_parts(counts: DataFrame, size: int) -> DataFrame:
    """The ``size`` commonest parts of each language."""
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "part")
    return counts.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= size).select("lang", "part", "n")


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for every row.

    Each word, or piece of a long one, has a score per language of its script, and the best path over
    the whole text, which pays for every switch, cuts it into spans of one
    language. The prediction is the language with most letters, and the score
    its share of them. A text that is null or has no letter is ``und``.
    """
    found = text_function(model.scorer, "lang string, score double")
    rows = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), found(text).alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def run_identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each of the ``documents``."""
    docs = read_table(spark, folder, "documents")
    return identify_languages(docs, fit_languages(docs))
