"""Secrets in texts: exact patterns, and random strings that a tokenizer cuts into short tokens."""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.texts import text_function
from postlens.sources.tables import read_table

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
SPANS = "array<struct<kind: string, start: long, end: long>>"

# A name, a sign and a value, as in password = "..."; case counts for ASCII alone.
_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_NAMES = ("passw", "secret", "token", "api")
VALUE_CHARS = 8

# Keys and random strings lie within such runs.
_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}+={0,2}")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

# Random strings have this many characters at least, and fewer than so many a
# token. Words of European languages, even long compounds, have over 2.2.
RANDOM_CHARS = 20
CHARS_PER_TOKEN = 2.1

# Hexadecimal digits of common digests: MD5, SHA-1 and the SHA-2 family.
_DIGEST = re.compile(r"(?:[0-9a-f]+|[0-9A-F]+)")
DIGEST_CHARS = frozenset((32, 40, 56, 64, 96, 128))
_UUID = re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
# Parts of names, paths and dates: numbers, words in one case, and short ones.
_PART = re.compile(r"[^+/_-]+")
_PLAIN_PART = re.compile(r"[0-9]+|[A-Z]?[a-z]+|[A-Z]+|.{1,5}")

# How the tokenizer of the vocabulary file parts texts before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Span = tuple[str, int, int]


def token_counter(vocabulary: bytes) -> Callable[[str], int]:
    """A function that counts the tokens of a string, from the text of a tiktoken rank file."""
    from tiktoken import Encoding

    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    encode = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    # Pieces bound the work on very long strings; a cut adds a token at most.
    return lambda text: sum(len(encode(text[i : i + 256])) for i in range(0, len(text), 256))


def is_known(text: str) -> bool:
    """Whether a string is a digest, a UUID, or a name or path of plain parts."""
    if len(text) in DIGEST_CHARS and _DIGEST.fullmatch(text) or _UUID.fullmatch(text):
        return True
    parts = _PART.findall(text.rstrip("="))
    strange = sum(len(p) for p in parts if not _PLAIN_PART.fullmatch(p))
    return text.isdigit() or len(parts) != 1 and strange < VALUE_CHARS


def pattern_spans(text: str, runs: list[re.Match]) -> list[Span]:
    """Matches of the exact patterns, by start and then by kind.

    ``runs`` are the places that can hold keys: both patterns for them take only
    characters of runs, so no match lies outside one.
    """
    spans = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= VALUE_CHARS]
    for run in runs:
        for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
            spans += [(kind, *m.span()) for m in pattern.finditer(text, *run.span())]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def random_spans(text: str, runs: list[re.Match], taken: list[Span], count_tokens: Callable[[str], int]) -> Iterator[Span]:
    """Runs with few characters a token that are nothing known and touch no other span."""
    for run in runs:
        start, end = run.span()
        # A run beside a letter of another alphabet is part of a word.
        beside = text[max(0, start - 1) : start] + text[end : end + 1]
        if end - start < RANDOM_CHARS or any(map(str.isalnum, beside)) or any(s < end and start < e for _, s, e in taken):
            continue
        if not is_known(run[0]) and end - start < CHARS_PER_TOKEN * count_tokens(run[0]):
            yield "random", start, end


def secrets_of(vocabulary: bytes, text: Column | str = "text") -> Column:
    """Secrets in each whole text, as an array of (kind, start, end) by start.

    ``assign``: a value of 8 characters or more given to a password, secret,
    token or API key. ``access``: an access key id. ``hex``: 32 hexadecimal digits
    or more. ``random``: any other string that the vocabulary, the text of a
    tiktoken rank file, cuts into unusually short tokens; digests, UUIDs and
    names made of plain parts are left out. Matches of one kind never overlap,
    and random strings overlap nothing. Positions are code points, with the end
    exclusive. A null text counts as empty and gives an empty array.
    """

    def make() -> Callable[[list[str | None]], list[list[dict]]]:
        count_tokens = None

        def find(text: str | None) -> list[dict]:
            nonlocal count_tokens
            runs = list(_RUN.finditer(text or ""))
            spans = pattern_spans(text or "", runs)
            if runs:
                count_tokens = count_tokens or token_counter(vocabulary)
                spans = sorted([*spans, *random_spans(text, runs, spans, count_tokens)], key=lambda s: (s[1], KINDS.index(s[0])))
            return [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]

        return lambda texts: list(map(find, texts))

    return text_function(make, SPANS)(text)


def find_secrets(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``secrets`` (see ``secrets_of``), one row for each row of ``docs``.

    ``vocabulary`` is the path of a tiktoken rank file, which only this process
    reads: under a megabyte that goes along with the tasks.
    """
    with open(vocabulary, "rb") as file:
        return docs.select(F.col(key), secrets_of(file.read(), text).alias("secrets"))


def run_find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each of the ``documents``: counts of pattern matches, their digest, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERN_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
