"""Grouping spelling variants: words that differ by one code point, and the common form of each.

Near words are found with an index of variable-length grams.

1. The dictionary holds grams anchored at the start or at the end of a word. A
   gram grows by a code point only while many words share it, so that common
   beginnings are told apart and rare ones stay short.
2. Every word is decomposed into its dictionary grams, the rarest first. One
   edit cannot reach both a gram at the start and a gram at the end that lies
   wholly behind it. So a word looks up its rarest grams up to the first such
   pair: two near words surely meet in one of these lists.
3. Words that meet are compared exactly.

Words of equal length and words whose lengths differ by one are indexed apart,
which keeps the lists short. A list that is long all the same is dealt over
several tasks.

Tables here hold many more rows than the files they come from let Spark expect,
so joins ask for a merge join: a broadcast would pass them through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.scratch import Scratch

#: Letters that make up a word, as a character class.
LETTERS = r"[A-Za-zÀ-ÿ]"

#: Shortest gram, and how far grams may reach beyond the middle of a word.
SHORTEST_GRAM, BEYOND_MIDDLE = 2, 2

#: A gram that more words share also has longer grams in the dictionary.
COMMON = 50

#: Words of one list that a task compares with the whole list.
LIST_PART = 4096

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(documents: DataFrame, least_length: int = 1) -> DataFrame:
    """Every run of letters of the whole texts, A-Z in lower case: ``doc_id``, ``word``, one row per occurrence.

    Runs shorter than ``least_length`` code points are left out. Null texts have none.
    """
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"({LETTERS}{{{int(least_length)},}})"), 1)
    return documents.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))


def counted_words(words: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """Distinct words that are long and frequent enough: ``word``, ``n``, ``size`` in code points."""
    known = words.select(F.col("word").cast("string").alias("word")).where(F.length("word") >= least_length)
    counts = known.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    return counts.withColumn("size", F.length("word"))


def _grams(words: DataFrame) -> DataFrame:
    """All grams a dictionary may hold, for each word and each kind of partner.

    ``lengths`` is twice the length that two words share, or the sum of their two lengths.
    """
    kinds = words.select("word", "n", "size", F.explode(F.sequence(2 * F.col("size") - 1, 2 * F.col("size") + 1)).alias("lengths"))
    longest = F.least(F.floor((F.floor(F.col("lengths") / 2) + 1) / 2).cast("int") + BEYOND_MIDDLE, F.col("size"))
    spans = kinds.select("*", F.explode(F.sequence(F.lit(SHORTEST_GRAM), longest)).alias("span"))
    first = F.struct(F.lit(True).alias("at_start"), F.expr("left(word, span)").alias("gram"))
    last = F.struct(F.lit(False).alias("at_start"), F.expr("right(word, span)").alias("gram"))
    return spans.select("*", F.inline(F.array(first, last)))


def _lookups(words: DataFrame) -> DataFrame:
    """The grams each word looks up, with ``held``: how many words have the gram."""
    grams, gram = _grams(words), ["lengths", "at_start", "gram"]
    held = grams.groupBy(*gram).agg(F.count(F.lit(1)).alias("held"))
    growing = Window.partitionBy("word", "lengths", "at_start").orderBy("span")
    shorter = F.lag("held").over(growing)
    dictionary = grams.join(held.hint("merge"), gram).withColumn("shorter", shorter).where(F.col("shorter").isNull() | (F.col("shorter") > COMMON))
    rarer = Window.partitionBy("word", "lengths").orderBy("held", "span", "at_start", "gram").rowsBetween(Window.unboundedPreceding, -1)
    ends = F.min(F.when(F.col("at_start"), F.col("span"))).over(rarer)
    begins = F.max(F.when(~F.col("at_start"), F.col("size") - F.col("span"))).over(rarer)
    bounded = dictionary.withColumn("safe", F.coalesce(ends <= begins, F.lit(False)))
    return bounded.where(~F.col("safe")).select(*gram, "held", "word", "n", "size")


def near_words(scratch: Scratch, words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``, ``size``) one edit apart, both ways round: ``word``, ``near``, ``near_n``."""
    lookups = scratch.store("lookups", _lookups(words))
    parts = F.ceil(F.col("held") / LIST_PART).cast("int")
    some = lookups.select("lengths", "at_start", "gram", F.pmod(F.xxhash64("word"), parts).cast("int").alias("part"),
                          F.struct("word", "n").alias("a"), F.col("size").alias("a_size"))
    every = lookups.select("lengths", "at_start", "gram", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"),
                           F.struct("word", "n").alias("b"), F.col("size").alias("b_size"))
    same_length = F.col("lengths") % 2 == 0
    once = F.when(same_length, F.col("a.word") < F.col("b.word")).otherwise(F.col("a_size") < F.col("b_size"))
    met = some.join(every.hint("merge"), ["lengths", "at_start", "gram", "part"]).where(once & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = scratch.store("pairs", met.select("a", "b").distinct())
    return pairs.select("a.word", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).unionByName(
        pairs.select("b.word", F.col("a.word").alias("near"), F.col("a.n").alias("near_n")))


def _with_roots(scratch: Scratch, forms: DataFrame) -> DataFrame:
    """``forms`` with ``root``: the last word reached by going from word to form again and again.

    Every step multiplies the count, so paths are short; each turn doubles the distance covered.
    """
    reached = scratch.store("roots-0", forms.select("word", F.coalesce("form", "word").alias("root")))
    turn = 0
    while True:
        ahead = reached.where("root <> word").select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.where("root <> word").join(ahead.hint("merge"), "root", "left_semi").isEmpty():
            return forms.join(reached.hint("merge"), "word")
        turn += 1
        reached = scratch.store(f"roots-{turn}", reached.join(ahead.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")))
        scratch.drop(f"roots-{turn - 1}")


def spelling_variants(spark: SparkSession, words: DataFrame, least_length: int = 6, least_count: int = 5,
                      times: int = 5) -> DataFrame:
    """The common form of every word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has one row per occurrence in its column ``word`` (see
    :func:`text_words`); other columns are ignored. Words of at least
    ``least_length`` code points that occur ``least_count`` times count. Two
    are near if one inserted, deleted or replaced code point tells them apart.
    ``form`` is the most frequent near word (of equals, the first in
    code-point order) if it occurs at least ``times`` times as often, else null;
    ``root`` follows forms to the last. Null and empty words are ignored; an
    empty table gives an empty result.
    """
    if least_length < 2 * SHORTEST_GRAM or times < 2:
        raise ValueError(f"words need at least {2 * SHORTEST_GRAM} code points, and forms twice the count")
    scratch = Scratch(spark, "spelling")
    known = scratch.store("words", counted_words(words, least_length, least_count))
    near = near_words(scratch, known).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    joined = known.join(near.hint("merge"), "word", "left")
    chosen = -F.col("top.less") >= times * F.col("n")
    forms = scratch.store("forms", joined.select(
        "word", F.when(chosen, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, -F.col("top.less")).alias("form_n")))
    scratch.drop("lookups", "pairs")
    return _with_roots(scratch, forms).select("word", "form", "root", "n", "n_near", "form_n")
