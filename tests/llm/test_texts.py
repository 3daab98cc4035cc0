"""Text operators on small made-up documents, odd rows included."""

from __future__ import annotations

import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import language, toxicity
from postlens.llm.language import fit_languages, identify_languages
from postlens.llm.licenses import Automaton, scan_licenses, split_words
from postlens.llm.mixing import mix_sources, mixing_plan
from postlens.llm.near_copies import keep_one_of_each, linked_rows, near_copies
from postlens.llm.packing import pack_documents
from postlens.llm.pii import find_personal_data, mask_personal_data, pattern_spans
from postlens.llm.quality import fit_quality, score_quality, spread_lines
from postlens.llm.texts import fitting_sample, numbered_words
from postlens.llm.tokens import word_encoder
from postlens.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, score_toxicity, text_features, text_words, word_features

SCHEMA = "doc_id long, text string, lang string, source string, score double, count long"
EMPTY_LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, repeated and very long texts, null ids, and clashing column names."""
    texts = [None, "", " \n\t", "one two three four five six", "one two three four five six", "é ü 東京 🙂", "x" * 200_000, "word " * 50_000]
    rows = [(i, t, None, None if i % 3 else "s", 0.5, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, "s", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_operator_takes_odd_rows_and_empty_tables(spark, odd, nothing, tokenizer):
    labels = spark.createDataFrame([], EMPTY_LABELS)
    operators = [
        near_copies,
        mixing_plan,
        find_personal_data,
        scan_licenses,
        lambda d: score_toxicity(d, fit_toxicity(d, labels)),
        lambda d: score_quality(d, fit_quality(d, labels)),
        lambda d: identify_languages(d, fit_languages(d)),
    ]
    for operator in operators:
        assert operator(odd).count() == odd.count()
        assert operator(nothing).count() == 0
    assert pack_documents(nothing, tokenizer).count() == 0


def test_groups_equal_a_full_comparison():
    rng = np.random.default_rng(1)
    bits = rng.integers(0, 2**63, 40).astype(np.uint64).repeat(8)
    for _ in range(3):
        bits ^= np.uint64(1) << rng.integers(0, 64, len(bits)).astype(np.uint64)
    group = rng.integers(0, 3, len(bits))
    a, b = linked_rows(group, bits, 4)

    def components(pairs):
        root = list(range(len(bits)))

        def top(i):
            while root[i] != i:
                i = root[i]
            return i

        for x, y in pairs:
            root[top(x)] = top(y)
        return {frozenset(i for i in range(len(bits)) if top(i) == r) for r in map(top, range(len(bits)))}

    near = [(i, j) for i in range(len(bits)) for j in range(i) if group[i] == group[j] and (int(bits[i]) ^ int(bits[j])).bit_count() <= 4]
    assert components(zip(a, b, strict=True)) == components(near)


def test_near_copies_link_and_one_stays(spark, odd):
    found = {(r["doc_id"]): r for r in near_copies(odd).collect()}
    assert found[3]["component_id"] == found[4]["component_id"] == 3
    assert found[0]["fingerprint"] == found[2]["fingerprint"] == "0" * 16 and found[2]["component_id"] == 0
    kept = keep_one_of_each(odd)
    assert kept.columns == odd.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([None, 0, 3, 5, 6, 7])


def test_mix_meets_targets_with_whole_documents(spark):
    rows = [(i, "w " * (1 + i % 40), None, ["a", "b", "c", None][i % 4], 0.0, 0) for i in range(800)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing_plan(docs).collect()
    words = sum(1 + i % 40 for i in range(800))
    sources = {r["target"] / r["source_size"] for r in plan}
    assert max(sources) <= 2 + 1e-9
    taken = Counter()
    targets = {}
    for r in plan:
        name = rows[r["doc_id"]][3]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[name] += r["taken"]
        targets[name] = r["target"]
    assert sum(targets.values()) == pytest.approx(1.5 * words)
    assert all(abs(taken[s] - targets[s]) <= 20 for s in targets)
    assert mix_sources(docs).columns == docs.columns
    assert mix_sources(docs).count() == sum(r["taken"] // r["size"] for r in plan)


def test_mix_passes_over_documents_that_do_not_fit(spark):
    # One document holds a fifth of each source's words.
    rows = [(1000 * s + i, "w " * (1000 if i == 0 else 1 + i % 40), None, f"{s:02}", 0.0, 0) for s in range(24) for i in range(200)]
    plan = mixing_plan(spark.createDataFrame(rows, SCHEMA)).withColumn("source", F.floor(F.col("doc_id") / 1000))
    sums = plan.groupBy("source").agg(F.first("target"), F.sum("taken")).collect()
    assert len(sums) == 24 and all(abs(taken - target) <= 2 for _, target, taken in sums)


def test_packing_keeps_every_id_once(spark, odd, tokenizer):
    from tokenizers import Tokenizer

    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"])
    expected = {r["doc_id"]: [*Tokenizer.from_file(tokenizer).encode(r["text"] or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    pieces = pack_documents(docs.coalesce(1), tokenizer).orderBy("doc_id", "start").collect()
    got, sequences = {}, {}
    for p in pieces:
        assert p["start"] == len(got.setdefault(p["doc_id"], [])) and p["length"] == len(p["ids"])
        assert p["ids_crc32"] == crc32(np.array(p["ids"], "<u4").tobytes())
        got[p["doc_id"]] += p["ids"]
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert got == expected
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total == 2048 or total & (total - 1) == 0 and total < 2048


# Made-up personal data, some of it deliberately malformed.
PERSONAL = "a.b@example.com@x.org 1.2.3.4.5 999.1.1.1 4000 1234-1234 1234 +1 (555) 010-0142 é+12 @no.example a@b 4111111111111111"


def test_patterns_equal_plain_regular_expressions():
    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    for text in (PERSONAL, PERSONAL[::-1], PERSONAL.replace(" ", ""), ""):
        assert pattern_spans(text) == [(k, *m.span()) for k, p, ok in rules for m in re.finditer(p, text) if ok(m)]


def test_keys_are_found_and_masked(spark):
    # The key is made up.
    docs = spark.createDataFrame([(1, 'then token = "77b2c4e69f0a13d58e2b7c90af14d36582cbe071" was set by x@example.com', "en")], "doc_id long, text string, lang string")
    assert find_personal_data(docs).first()["spans"] == "email:67:80,secret:14:54"
    assert mask_personal_data(docs).first()["text"] == 'then token = "[SECRET]" was set by [EMAIL]'


def test_templates_accept_optional_and_free_wording():
    notice = Automaton("copyright <<var>> all <<beginOptional>>of the<<endOptional>> rights reserved")
    says = lambda text, automaton=notice: automaton.found_in(split_words(text))
    assert says("Copyright (c) 2020 Someone. All rights reserved") and says("x copyright all of the rights reserved.")
    assert says("Copyright (c) 1979, 1980, 1983, 1986, 1988, 1989 The Regents of the University of California. All rights reserved.")
    assert not says("all rights reserved copyright") and not says("copyright x all the rights reserved") and not says("")
    nested = Automaton("<<beginOptional>><<beginOptional>>the<<endOptional>> apache<<endOptional>> license")
    assert all(says(text, nested) for text in ("license", "apache license", "the apache license"))
    inner = Automaton("a <<beginOptional>><<var>> b<<endOptional>> c")
    assert says("a c", inner) and says("a x y b c", inner) and not says("a x c", inner)


def test_license_phrases_equal_a_plain_search(spark, odd):
    # Made-up notices among odd texts.
    texts = ["CC BY cc-by, ccby cc é by", "All rights RESERVED all rights reserved" * 2, "general public\nlicense", *[r["text"] for r in odd.collect()]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    for row in scan_licenses(docs).collect():
        folded = "".join(c.lower() if c.isascii() else c for c in texts[row["doc_id"]] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
        places = [(i, label) for i in range(len(words)) for phrase, label in phrases.items() if tuple(words[i : i + len(phrase)]) == phrase]
        at = [i for i, _ in places]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(words), len(at), min(at, default=None), max(at, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))


def test_ids_equal_those_of_the_tokenizer(tokenizer):
    from tokenizers import Tokenizer

    whole, encode = Tokenizer.from_file(tokenizer), word_encoder(tokenizer)
    rng = np.random.default_rng(9)
    letters = [*map(chr, range(32, 127)), *map(chr, range(0xA0, 0x100)), *"abcdefgh \n\t" * 8]
    texts = ["km² x² 1½ a¼b", *("".join(rng.choice(letters, rng.integers(1, 30))) for _ in range(5000))]
    assert [np.frombuffer(encode(t), "<u4").tolist() for t in texts] == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_samples_are_the_smallest_hashes(spark):
    rows = spark.range(0, 60_000, 1, 40).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 50 == 0, "rare").otherwise("common").alias("lang"))
    ranked = rows.withColumn("chance", F.xxhash64("doc_id", F.lit(17))).toPandas().sort_values("chance")
    assert {r[0] for r in fitting_sample(rows, 1500).select("doc_id").collect()} == set(ranked.doc_id[:1500])
    found = fitting_sample(rows, 1500, "lang").toPandas()
    for lang, size in (("common", 1500), ("rare", 1200)):
        assert set(found.doc_id[found.lang == lang]) == set(ranked.doc_id[ranked.lang == lang][:size])


def test_long_documents_are_sampled_over_their_whole_length():
    assert spread_lines(7).tolist() == list(range(7))
    for count in (101, 1000, 12_345):
        lines = spread_lines(count, 100)
        assert len(set(lines)) == 100 and np.diff(lines, prepend=0, append=count).max() < 4 * count / 100 + 2


def test_toxic_words_joined_by_marks_or_nothing_count():
    # Made-up words.
    assert text_words("one two") == ["one", "two"] and text_words(None) == []
    joined = ",".join(["badword", "harmless"] * 9)
    assert text_words(joined) == ["badword", "harmless"] * 9
    assert {"badwo", "ba"} <= set(text_words("badword" * 9)) and word_features("badwo")[0] == word_features("badword")[0]


def test_toxicity_of_a_text_equals_scoring_word_by_word():
    # Made-up words, some with marks, capitals, odd white space or no space between them.
    words = ["badword", "(Badwords!)", "BADLY", "harmless", "été", "ÉTÉS,", "--", "a\x1fbadword", "badword" * 7, "badword,harmless," * 3, "ΌΛΟΥΣ"]
    rng = np.random.default_rng(3)
    texts = [None, "", " \n", *(" ".join(rng.choice(words, n)) for n in [*range(1, 7)] * 15)]
    known = sorted({code for word in ("badword", "étés", "όλους") for code in word_features(word)})
    codes = np.array([*known, *(-c for c in known[::2])])
    model = ToxicityModel(codes, rng.normal(size=len(codes)), -0.5)
    assert word_features("(Badwords!)") == tuple(crc32(b"badwords"[:n], n) for n in (4, 5, 6, 7)) + (crc32(b"badwords"),)
    assert word_features("étés") == (crc32("étés".encode()),) and word_features("--") == ()
    scores = model.scorer()(texts)
    for text, score in zip(texts, scores, strict=True):
        features = text_features(code for word in text_words(text) for code in word_features(word))
        assert score == pytest.approx(1 / (1 + np.exp(0.5 - sum(model.weights.get(f, 0.0) for f in features))), abs=1e-12)
    assert len(set(scores)) > 20


def test_scoring_looks_at_each_distinct_word_once(monkeypatch):
    seen = Counter()
    monkeypatch.setattr(toxicity, "word_features", lambda word: seen.update([word]) or word_features(word))
    # Made-up words.
    ToxicityModel(np.array([1]), np.array([1.0]), 0.0).scorer()(["Badword, badword (badword) harmless", "BADWORD"] * 3)
    assert seen == {"badword": 1, "harmless": 1}


def test_every_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE", 160)
    texts = [(i, chr(97 + i % 80 % 9) * 3 + " " + chr(97 + i % 80 // 9) * 4, f"l{i % 80}") for i in range(8000)]
    assert len(fit_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string")).languages) == 80


def test_languages_inside_text_without_spaces(spark):
    # Made-up texts, each of a few repeated words.
    said = {"de": "guten morgen zusammen", "en": "hello there everybody", "el": "καλημέρα σε όλους", "ru": "доброе утро всем"}
    docs = spark.createDataFrame([(i, text, lang, None, 0.0, 0) for lang, text in said.items() for i in range(20)], SCHEMA)
    joined = {lang: text.replace(" ", "") for lang, text in said.items()}
    texts = [joined["ru"] + joined["el"] * 9, joined["en"] * 3 + joined["de"] * 30, "12 34", None, joined["ru"]]
    found = fit_languages(docs).scorer()(texts)
    assert [f["lang"] for f in found] == ["el", "de", "und", "und", "ru"]
    assert 0.8 < found[0]["score"] < 1 and 0.8 < found[1]["score"] < 1


def test_numbered_words_equal_plain_splitting():
    # Made-up texts with odd white space.
    texts = [None, "", " \n", "a b\ta\u2003b\x1fc\u00a0a", " é  A\r\n", "a" * 5000]
    words, numbers, counts = numbered_words(texts)
    assert len(set(words)) == len(words)
    found = [[words[i] for i in part if words[i]] for part in np.split(numbers, np.cumsum(counts)[:-1])]
    assert found == [(text or "").split() for text in texts]


def test_language_of_a_text_equals_scoring_word_by_word(spark):
    # Made-up texts, each of a few repeated words.
    said = {"de": "guten morgen zusammen", "en": "hello there everybody", "el": "καλημέρα σε όλους"}
    docs = spark.createDataFrame([(i, text, lang, None, 0.0, 0) for lang, text in said.items() for i in range(20)], SCHEMA)
    model = fit_languages(docs)
    rng = np.random.default_rng(2)
    words = [*" ".join(said.values()).split(), "ΌΛΟΥΣ", "(Hello)", "--", "x9y", "GUTEN\x1fmorgen", "İi", "there" * 20]
    texts = [None, "", " \n", "12 --", *(" ".join(rng.choice(words, n)) for n in range(1, 60))]
    texts += texts[::-1]
    for text, found in zip(texts, model.scorer()(texts), strict=True):
        pieces = [piece for word in (text or "").lower().split() for piece in language.word_pieces(word.strip(language.MARKS))]
        paths = [(0.0, Counter())] * len(model.languages)
        for piece, scores in zip(pieces, model.score_pieces(pieces).tolist(), strict=True):
            before = [[(total - language.SWITCH * (i != j), held) for i, (total, held) in enumerate(paths)] for j in range(len(paths))]
            paths = [(total + scores[j], held + Counter({j: len(piece)})) for j, (total, held) in enumerate(max(b, key=lambda x: x[0]) for b in before)]
        held = max(paths, key=lambda x: x[0])[1]
        best = max(sorted(held), key=held.get) if held else None
        assert found == ({"lang": "und", "score": 0.0} if best is None else {"lang": model.languages[best], "score": held[best] / held.total()})


def test_classifiers_on_held_out_documents(spark, tables_root):
    docs, labels = (spark.read.parquet(os.path.join(tables_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    model = fit_toxicity(docs, labels)
    scored = score_toxicity(docs, model).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored.predicted == scored.toxic).mean() > 0.95 and scored.predicted[scored.toxic == 1].mean() > 0.85
    assert drop_toxic(docs, model).columns == docs.columns
    joined = docs.withColumn("text", F.regexp_replace("text", r"\s+", ",")).join(labels.where("toxic = 1"), "doc_id", "left_semi")
    assert score_toxicity(joined, model).where("held_out").agg(F.avg("predicted")).first()[0] > 0.85
    scored = score_quality(docs, fit_quality(docs, labels)).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.97
    scored = identify_languages(docs, fit_languages(docs)).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert (scored.lang_pred == scored.lang).mean() > 0.98
