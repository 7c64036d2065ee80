"""Misspellings against a version that compares every pair of words."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from formgraph.llm import spelling, tables


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts, chars=5, least=3, ratio=2):
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= chars and n >= least}
    near = {w: [v for v in counts if one_apart(v, w)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v), default=None) for w, found in near.items()}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def found(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect()}


def test_all_pairs_one_edit_apart(spark):
    """Made-up words of few letters, so that many are near each other and hold the same run twice."""
    rng = np.random.default_rng(4)
    words = ["".join(np.array([*"abÉé"])[rng.integers(0, 4, rng.integers(4, 9))]) for _ in range(500)]
    texts = [" ".join(rng.choice(words, 400)) for _ in range(15)] + ["aaaaa " * 50, "aaaaaa, AAAAAA;aaaaaa", "aaaaaaa " * 9]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert found(spelling.spelling_variants(docs)) == plain_variants(texts)


def test_chains_lead_to_the_last_form(spark):
    texts = [None, "", "1 2", "letter " * 100 + "lettr " * 40 + "letr " * 9 + "lettrs " * 12 + "Lettre " * 3 + "other×x other other lett'er"]
    docs = spark.createDataFrame([(t, "made up", 1) for t in texts], "text string, word string, n int")
    expected = plain_variants(texts, chars=4)
    assert expected["letr"][:2] == ("lettr", "letter")
    assert found(spelling.spelling_variants(docs, min_chars=4)) == expected


def test_no_words(spark):
    assert found(spelling.spelling_variants(spark.createDataFrame([], "text string"))) == {}


def test_words_are_not_sent_to_every_task(spark, capsys):
    """Files of words are small next to the rows that come of them."""
    words = tables.written(spark.range(100).select(F.format_string("made up %05d", "id").alias("word"), F.lit(3).alias("n")), "made-up-words")
    spelling.near_words(words).explain()
    spelling.spelling_variants(words.select(F.concat_ws(" ", "word", F.lit("letter letters letter letters letter letters")).alias("text"))).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "Broadcast" not in plans
