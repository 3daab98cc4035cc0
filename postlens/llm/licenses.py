"""License wording in texts, matched by templates with optional and free parts."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from postlens.llm.texts import map_texts
from postlens.sources.tables import read_table

# Plain phrases and the labels they give on their own.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# License notices as templates. Wording between <<beginOptional>> and
# <<endOptional>> may be absent, and <<var>> stands for any number of words of
# any kind. All other words must stand as given, case and punctuation aside.
TEMPLATES = {
    "apache-2.0": [
        "licensed under the apache license <<beginOptional>>version<<endOptional>> 2.0",
        'licensed under the apache license, version 2.0 <<beginOptional>>(the "license")<<endOptional>>; you may not use this file except in compliance with the license',
    ],
    "mit": [
        "<<beginOptional>>released<<endOptional>> <<beginOptional>>licensed<<endOptional>> under the mit license",
        "permission is hereby granted, free of charge, to any person obtaining a copy of <<var>> to deal in the software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the software",
    ],
    "isc": ["permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or without fee is hereby granted"],
    "gpl-3.0": [
        "licensed under the gnu general public license <<beginOptional>>as published by the free software foundation<<endOptional>> <<beginOptional>>either<<endOptional>> version 3",
        "it under the terms of the gnu general public license as published by the free software foundation, either version 3 of the license",
    ],
    "gpl-2.0": ["it under the terms of the gnu general public license as published by the free software foundation; either version 2 of the license"],
    "lgpl": [
        "licensed under the <<beginOptional>>gnu<<endOptional>> lesser general public license",
        "it under the terms of the gnu lesser general public license as published by the free software foundation",
    ],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license, v. 2.0"],
    "bsd": ["redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "cc-by-4.0": ["licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>creative commons<<endOptional>> cc by 4.0"],
    "cc-by-sa-4.0": ["licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>creative commons<<endOptional>> cc by-sa 4.0"],
    "cc-by-nc-4.0": ["licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>creative commons<<endOptional>> cc by-nc 4.0"],
    "all-rights-reserved": ["copyright <<beginOptional>>c<<endOptional>> <<var>> all rights reserved"],
}

# ASCII upper case becomes lower case; every other ASCII character that is no
# letter or digit parts words. Bytes of other characters belong to words.
_FOLD = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
_MARKUP = re.compile(r"<<(beginOptional|endOptional|var)>>")


def split_words(text: str | None) -> list[bytes]:
    """Words of ASCII letters and digits and of any non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Automaton:
    """A template as a chain of states over words, with ways around optional ones.

    ``steps[i]`` is the word that leads from state i to i + 1, or None if no word
    does; ``around[i]`` holds the states reached from i without a word. In a
    state of ``free`` any word may pass.
    """

    def __init__(self, template: str):
        self.steps: list[bytes | None] = []
        self.around: defaultdict[int, set[int]] = defaultdict(set)
        self.free: set[int] = set()
        opened: list[int] = []
        for i, part in enumerate(_MARKUP.split(template)):
            if i % 2 == 0:
                self.steps += split_words(part)
            elif part == "beginOptional":
                opened.append(len(self.steps))
            elif part == "endOptional":
                self.around[opened.pop()].add(len(self.steps))
            else:
                # A state of its own, entered and left without a word.
                for at in (len(self.steps), len(self.steps) + 1):
                    self.around[at].add(at + 1)
                self.free.add(len(self.steps) + 1)
                self.steps += [None, None]
        self.words = {w for w in self.steps if w}
        self.first = self._open({0})
        skipped = {i for a, ends in self.around.items() for b in ends for i in range(a, b)}
        # The longest wording that can't be missing: texts without it are passed over.
        self.needed = max((w for i, w in enumerate(self.steps) if w and i not in skipped), key=len)

    def _open(self, states: set[int]) -> set[int]:
        """``states`` and all that are reached from them without a word."""
        found, todo = set(states), list(states)
        while todo:
            new = self.around.get(todo.pop(), set()) - found
            found |= new
            todo += new
        return found

    def found_in(self, words: Sequence[bytes]) -> bool:
        """Whether the template matches anywhere, in one pass over the words."""
        states: set[int] = set()
        for word in words:
            if word in self.words:
                states = states | self.first
                states = self._open({i + 1 for i in states if i < len(self.steps) and self.steps[i] == word} | (states & self.free))
                if len(self.steps) in states:
                    return True
            elif states:
                states = self._open(states & self.free)
        return False


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, Sequence[str]] = TEMPLATES) -> DataFrame:
    """Find license wording in every text (null: empty).

    Returns ``doc_id``, ``n_words``, ``n_base`` (places where a phrase's words
    stand together), ``first_word`` and ``last_word`` (the smallest and largest
    start of such places, from 0; null without any), ``base_labels``,
    ``labels`` (with those of templates that match; both distinct, sorted and
    joined by commas) and ``score``: 1 if a template matches, 0.5 if only
    phrases do, else 0. Every row of the input gives one row.
    """

    def make():
        plain = [(b" " + b" ".join(split_words(p)) + b" ", label) for p, label in phrases.items()]
        compiled = [(Automaton(t), label) for label, ts in templates.items() for t in ts]
        needed = {a.needed for a, _ in compiled}

        def scan(text: str | None) -> tuple:
            words = split_words(text)
            line = b" " + b" ".join(words) + b" "
            places, base, labels = [], set(), set()
            for phrase, label in plain:
                at = line.find(phrase)
                seen = before = 0
                while at >= 0:
                    before, seen = before + line.count(b" ", seen, at), at
                    places.append(before)
                    base.add(label)
                    at = line.find(phrase, at + 1)
            if any(w in line for w in needed):
                known = set(words)
                for automaton, label in compiled:
                    if automaton.needed in known and label not in labels and automaton.found_in(words):
                        labels.add(label)
            score = 1.0 if labels else 0.5 if base else 0.0
            return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(base | labels)), score

        names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
        return lambda rows, texts: {"doc_id": rows.column("doc_id"), **dict(zip(names, zip(*map(scan, texts), strict=True), strict=True))}

    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return map_texts(docs.select("doc_id", "text"), schema, make)


def run_scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License wording in each of the ``documents``."""
    return scan_licenses(read_table(spark, folder, "documents"))
