"""Phrase mining against plain counting, on texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from loomstat.llm import phrases

LEAST, TOP = 5, 40


def made_up_rows() -> list[tuple]:
    rng = random.Random(11)
    words = ["New", "york", "CITY", "hall", "é", "ß,", "a.", "b", "c\t", "d\n", "e ", "\x0b", "ﬁn", "of", "the", "x;y",
             "en", "de", "und"]  # words that are also names of languages
    weights = [9, 9, 6, 3, *[1] * 15]
    rows = []
    for k in range(300):
        text = " ".join(w for _ in range(rng.randint(0, 40)) for w in (
            ["New", "york", "city"] if rng.random() < 0.1 else rng.choices(words, weights)))
        rows.append((k % 7 or None, text, rng.choice(["en", "en", "und", None, "de"]), "x", "y"))
    return [*rows, *rows[:20], (1, None, "en", None, None), (2, "", None, None, None), (3, "same word " * 9000, "fr", "", ""),
            (4, " . ,", "en", "", "")]


def plain_counts(rows) -> dict[str, Counter]:
    out: dict[str, Counter] = {}
    for _, text, lang, *_ in rows:
        counts = out.setdefault(lang or "und", Counter())
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            own = re.findall(r"[^\x20\x09]+", piece)
            counts[""] += len(own)
            counts.update(" ".join(own[i:i + n]) for n in range(1, 5) for i in range(len(own) - n + 1))
    return {lang: Counter({p: f for p, f in c.items() if f >= LEAST}) for lang, c in out.items()}


def plain_collocations(counts: Counter) -> list[tuple]:
    phrase_words = {p: p.split(" ") for p in counts if " " in p}
    inside = lambda p, q: any(phrase_words[q][i:i + len(phrase_words[p])] == phrase_words[p]
                              for i in range(len(phrase_words[q]) - len(phrase_words[p]) + 1))
    out = []
    for p, own in phrase_words.items():
        a = counts[p]
        if any(len(phrase_words[q]) > len(own) and 100 * counts[q] >= 80 * a and inside(p, q) for q in phrase_words):
            continue
        cuts = []
        for k in range(1, len(own)):
            l, r = counts[" ".join(own[:k])], counts[" ".join(own[k:])]
            cuts.append((2_000_000 * a // (l + r), k, l, r))
        score, _, l, r = min(cuts)
        out.append((-score, -a, p.encode(), l, r))
    return [(rank, p.decode(), -a, l, r, counts[""], -score) for rank, (score, a, p, l, r) in enumerate(sorted(out)[:TOP], 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), "doc_id long, text string, lang string, phrase string, f string").repartition(5)


def test_counts_and_ranks_equal_plain_counting(docs):
    want = plain_counts(made_up_rows())
    frequent = phrases.frequent_phrases(docs, LEAST)
    got: dict[str, dict] = {}
    for row in frequent.collect():
        assert row["words"] == len(row["phrase"].split())
        got.setdefault(row["lang"], {})[row["phrase"]] = row["f"]
    assert got == {lang: dict(c) for lang, c in want.items() if c} and sum(map(len, got.values())) > 300
    ranked: dict[str, list] = {}
    for row in phrases.collocations(frequent, TOP).orderBy("lang", "rank").collect():
        ranked.setdefault(row["lang"], []).append(tuple(row)[1:])
    assert ranked == {lang: plain for lang, c in want.items() if (plain := plain_collocations(c))}


def test_scores_stay_exact_beyond_64_bits(spark):
    a, l, r = 6 * 10**15 + 1, 7 * 10**15, 9 * 10**15 + 5
    frequent = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, l), ("en", "y", 1, r), ("en", "", 0, 10**17)],
                                     "lang string, phrase string, words int, f long")
    assert [tuple(row) for row in phrases.collocations(frequent).collect()] == [("en", 1, "x y", a, l, r, 10**17, 2_000_000 * a // (l + r))]


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(2)
    parts = [rng.zipf(1.3, 500).astype(np.uint32) for _ in range(40)]
    counts = Counter(np.concatenate(parts).tolist())
    for least in (2, 10, 100):
        capacity = sum(map(len, parts)) // least + 1
        keys, left, short = phrases.merge_summaries((phrases.summed(p, np.ones(len(p), np.int64)) for p in parts), capacity)
        assert {k for k, n in counts.items() if n >= least} <= set(keys.tolist()) and len(keys) <= capacity
        assert short < least and all(0 < n <= counts[k] <= n + short for k, n in zip(keys.tolist(), left.tolist()))


def test_tables_without_phrases(docs):
    for empty in (docs.limit(0), docs.where("text IS NULL")):
        assert phrases.collocations(phrases.frequent_phrases(empty)).collect() == []
