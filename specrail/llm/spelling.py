"""Spelling variants: words that differ by one letter, found through their rotations."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specrail.llm.shared import placed, stored, whole_text

LETTERS = r"[A-Za-zÀ-ÿ]+"
SHORTEST, RAREST = 6, 5
#: A word's form is its most frequent near word if that is so many times as frequent.
AHEAD = 5
#: Marks the end of a word in its rotations; no word may hold it.
END = "\0"
#: Distinct words that a task counts before it hands them on.
HELD = 500_000


def word_counts(docs: DataFrame, text_col: str = "text", letters: str = LETTERS, shortest: int = SHORTEST) -> DataFrame:
    """Count the words of at least ``shortest`` code points over all texts: ``word``, ``n``.

    Words are maximal runs of ``letters`` with A-Z made small. Null texts have none. Each task
    adds up its own words first, so that a frequent word costs one row a task and no more.
    """
    pattern = re.compile(letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(pattern.findall(text.as_py().encode().lower().decode()))
                if len(found) > HELD:
                    yield counted(found)
                    found.clear()
        yield counted(found)

    def counted(found: Counter[str]) -> pa.RecordBatch:
        words = [w for w in found if len(w) >= shortest]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())], ["word", "n"])

    parts = docs.select(whole_text(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """Find the words that one inserted, deleted or replaced code point turns into one another.

    ``words`` has a distinct ``word`` per row and its ``position`` in an order of preference.
    Returns, for each word with near ones, its ``position``, their number ``n_near`` and the
    position of the ``best``.

    Every rotation of a word and its end mark is filed under all but its last character. Words that
    differ in that character only meet there, and so does the word that lacks it, whose own whole
    rotation is the same text. A group thus holds one word for each letter of the alphabet and one
    shorter word at most; each member takes its number of neighbours and the best one from it, so
    pairs are never written out. Only hashes of rotations are shuffled. The work for one word grows
    with the square of its length.
    """
    last = F.expr("substring(word, 1, i - 1)")
    # Where a letter repeats, taking out either one gives the same word: only the first one counts as an insertion.
    first = F.expr("i = 1 or substring(word, i, 1) != substring(word, i - 1, 1)")
    after = F.concat(F.expr("substring(word, i + 1)"), F.lit(END))
    letters = words.select("word", "position", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("i"))
    gaps = words.select("word", "position", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("i"))
    filed = letters.select(F.concat(after, last).alias("key"), "position", first.alias("first"), F.lit(True).alias("longer"))
    whole = gaps.select(F.concat(after, F.expr("substring(word, 1, i)")).alias("key"), "position", F.lit(True).alias("first"), F.lit(False).alias("longer"))
    groups = (
        filed.unionByName(whole)
        .groupBy(F.xxhash64("key").alias("key"), F.hash("key").alias("check"))
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("longer"), F.struct("position", "first")))).alias("longer"),
            F.max(F.when(~F.col("longer"), F.col("position"))).alias("shorter"),
        )
        .where("size(longer) > 1 or (size(longer) = 1 and shorter is not null)")
    )
    inserted = F.filter("longer", lambda x: x["first"])
    of_longer = F.transform(
        "longer",
        lambda x, i: F.struct(
            x["position"].alias("position"),
            (F.size("longer") - 1 + F.when(x["first"] & F.col("shorter").isNotNull(), 1).otherwise(0)).alias("near"),
            F.least(F.get("longer", F.when(i == 0, 1).otherwise(0))["position"], F.when(x["first"], F.col("shorter"))).alias("best"),
        ),
    )
    of_shorter = F.array(F.struct(F.col("shorter").alias("position"), F.size(inserted).alias("near"), F.get(inserted, F.lit(0))["position"].alias("best")))
    found = groups.select(F.explode(F.concat(of_longer, of_shorter)).alias("f")).select("f.*").where("position is not null and near > 0")
    return found.groupBy("position").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the last one; each round doubles the steps taken.

    Counts grow by a factor with every step, so chains are short and never closed.
    """
    now = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onwards = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = stored(now.join(onwards, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if after.where("moved").isEmpty():
            return after.select("word", "root")
        now = after.select("word", "root")


def spelling_variants(
    docs: DataFrame, text_col: str = "text", letters: str = LETTERS, shortest: int = SHORTEST, rarest: int = RAREST, ahead: int = AHEAD
) -> DataFrame:
    """Group the words of all texts that are probably the same word, spelt differently.

    Takes every word of at least ``shortest`` code points that occurs ``rarest`` times or more.
    Returns one row per word: ``word``, ``form`` (the most frequent word that is one inserted, deleted
    or replaced code point away, if it is at least ``ahead`` times as frequent, else null), ``root``
    (where following the forms ends; the word itself if it has none), ``n`` (its occurrences),
    ``n_near`` (how many words are one edit away) and ``form_n``.

    Null and empty texts have no words, and texts may be of any length. Repeated rows count each
    time. Other columns of ``docs`` are not read. An empty table gives an empty result.
    """
    counted = word_counts(docs, text_col, letters, shortest).where(F.col("n") >= rarest)
    counted = stored(counted.select(F.lit(0).alias("all"), (-F.col("n")).alias("rank"), "word", "n"), "words")
    words = stored(placed(counted, "all", ["rank", "word"]), "ordered-words")
    best = words.select(F.col("position").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = words.join(near_words(words).join(best, "best"), "position", "left")
    frequent = F.col("form_n") >= ahead * F.col("n")
    formed = stored(
        near.select(
            "word",
            F.when(frequent, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(frequent, F.col("form_n")).alias("form_n"),
        ),
        "word-forms",
    )
    rooted = formed.join(_roots(formed.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
