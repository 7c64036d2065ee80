"""Group words with their misspellings: words one edit apart, each led back to a far more frequent form.

A word is cut into two halves. One inserted, deleted or replaced character
spoils one half at most; the other stands in the changed word too, at its place
or one beside it. The spoilt half is cut once more in the same way, so that
three quarters of a word survive every edit. The shorter word of a pair gives
its surviving parts, the longer one all runs of characters that an edit can have
moved to their places, and the two meet where these are equal. Each meeting is
verified by its edit distance.

Tables of words are joined by sorting. Spark judges them by their compressed files,
and would send millions of words or parts to every task as small ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgraph.llm.tables import written

MIN_CHARS = 5
MIN_COUNT = 3
#: How many times more frequent a word's correct form is.
RATIO = 2

LETTER = "[A-Za-zÀ-ÿ]"


def count_words(min_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts to (word, n), one row for each different word of a batch."""
    find = re.compile(f"{LETTER}{{{min_chars},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch.column(0):
                counts.update(find((text.as_py() or "").encode("utf-8").lower().decode("utf-8")))  # on bytes, lower treats ASCII only
            yield pa.record_batch([pa.array([*counts], pa.string()), pa.array([*counts.values()], pa.int64())], ["word", "n"])

    return count


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the runs of Latin letters in all texts, A-Z in lower case, with their number."""
    counts = docs.select("text").mapInArrow(count_words(min_chars), "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def surviving_parts(word: Column, length: Column, moved: int) -> Column:
    """What an edit leaves of a word of ``length`` characters: (length, way, part) for each place of the edit.

    ``word`` is that word, or one that ``moved`` more characters at the place of
    the edit have made of it.
    """
    def halves(text: Column, size: Column) -> list[tuple[Column, Column, Column]]:
        """The half that survives, the one that doesn't, and the latter's size before the edit."""
        middle = F.floor(size / 2).cast("int")
        first = F.substring(text, F.lit(1), middle), F.substring(text, middle + 1, size - middle + moved), size - middle
        last = F.substring(text, middle + 1 + moved, size - middle), F.substring(text, F.lit(1), middle + moved), middle
        return [first, last]

    parts = [F.concat(half, quarter) for half, spoilt, size in halves(word, length) for quarter, _, _ in halves(spoilt, size)]
    return F.array(*[F.struct(length.alias("length"), F.lit(way).alias("way"), part.alias("part")) for way, part in enumerate(parts)])


def near_words(words: DataFrame) -> DataFrame:
    """(a, b): the pairs of different words one edit apart, each once; ``words`` has unique ``word``."""
    length = F.char_length("word")
    shorter = words.select(F.col("word").alias("a"), F.inline(surviving_parts(F.col("word"), length, 0)))
    longer = words.select(F.col("word").alias("b"), F.inline(F.concat(*[surviving_parts(F.col("word"), length - moved, moved) for moved in (0, 1)])))
    once = (F.char_length("b") > F.col("length")) | (F.col("a") < F.col("b"))  # words of equal length meet both ways
    met = shorter.join(longer.hint("merge"), ["length", "way", "part"]).where(once & (F.levenshtein("a", "b", 1) == 1))
    return met.select("a", "b").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) from each word ends. The way covered doubles from round to round."""
    roots = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        moved = written(roots.join(onward.hint("merge"), F.col("root") == F.col("at"), "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Each word of ``text`` with the form that it probably misspells.

    Words are runs of Latin letters with at least ``min_chars`` characters that
    occur at least ``min_count`` times. Returns word, form, root, n
    (occurrences), n_near (words one edit apart) and form_n. The form is the most
    frequent near word (ties to the smallest in code-point order) if it occurs at least
    ``ratio`` times as often, else null; the root is the last form reached from
    form to form, or the word itself. Null and empty texts have no words; other
    columns are ignored. ``ratio`` is at least 2, so that forms never lead back.
    """
    words = written(word_counts(docs, min_chars, min_count), "word-counts")
    pairs = written(near_words(words), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(words.select(F.col("word").alias("b"), "n").hint("merge"), "b").groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), F.col("b").alias("word"))).alias("best"))
    frequent = -F.col("best")["n"] >= ratio * F.col("n")
    found = written(words.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best")["word"]).alias("form"), F.when(frequent, -F.col("best")["n"]).alias("form_n")), "spelling-forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
