"""Sizes and targets of a mix against a plain computation, odd rows included."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from postlens.llm.mixing import mixing_plan


def plain_targets(sizes: dict, order: list) -> dict:
    """Shares by weight, none above twice its source, found by halving an interval."""
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(order)}
    low, high = 0.0, 2.0 * sum(sizes.values())
    for _ in range(200):
        factor = (low + high) / 2
        enough = sum(min(2 * sizes[s], factor * weights[s]) for s in order) >= 1.5 * sum(sizes.values())
        low, high = (low, factor) if enough else (factor, high)
    return {s: min(2 * sizes[s], high * weights[s]) for s in order}


def test_targets_of_uneven_sources(spark):
    texts = [None, "", " \n\t", "a b c\x0bd", "é 東京 🙂", "word " * 5000, "one two\r\nthree"]
    sources = ["b", None, "a", "Z", "é", "", "\U0001f600", "￮"]
    rows = [(i, texts[i * i % 7], sources[i % 8 if i % 3 else 0]) for i in range(300)] + [(3, texts[3], "b"), (None, "no id", "a")]
    found = mixing_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == len(rows)
    count = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count(text)
    # By code point, null last.
    targets = plain_targets(sizes, sorted((s for s in sizes if s is not None)) + [None])
    wanted = sorted((i if i is not None else -1, count(text), sizes[source], targets[source]) for i, text, source in rows)
    got = sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["size"], r["source_size"], r["target"]) for r in found)
    for row, want in zip(got, wanted, strict=True):
        assert row == pytest.approx(want, rel=1e-9)
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in found)
