"""Words of Chinese text, found by how its characters keep together.

Chinese has no spaces between words.  A string of characters is likely to be a
word if its parts stand together far more often than by chance (*cohesion*) and
if many different characters come before and after it (*freedom*).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.scratch import stored

#: Stands for the edge of a run of Chinese characters.
EDGE = "|"
#: A character of a run, once edges stand for all others.  A match must not start in the middle of a surrogate pair.
_INSIDE = r"[^|\x{DC00}-\x{DFFF}]"


def _strings(text: Column, size: int) -> Column:
    """All strings of ``size`` Chinese characters, overlaps included, and those of one less at either edge of a run.

    A look-ahead matches nothing itself, so the next match starts one character on.
    """
    forms = [f"{_INSIDE}{{{size}}}"]
    if size > 2:
        forms += [rf"\|{_INSIDE}{{{size - 1}}}", rf"{_INSIDE}{{{size - 1}}}\|"]
    return F.regexp_extract_all(text, F.lit(f"(?=({'|'.join(forms)}))"), F.lit(1))


def string_counts(texts: DataFrame, text_col: str, longest: int) -> DataFrame:
    """Occurrences of all strings of up to ``longest`` characters and of the strings around them.

    The longest words need strings of one more character, which tell what
    stands before and after.  Counts are combined before the shuffle.
    """
    runs = F.concat(F.lit(EDGE), F.regexp_replace(text_col, r"\P{IsHan}+", EDGE), F.lit(EDGE))
    # An edge at the very start or end of a text would stand twice.
    marked = texts.select(F.regexp_replace(runs, r"\|+", EDGE).alias("runs"))
    found = marked.select(F.explode(F.concat(*[_strings(F.col("runs"), n) for n in range(1, longest + 2)])).alias("string"))
    return found.groupBy("string").agg(F.count("*").alias("n"))


def _freedom(counts: DataFrame, least_count: int) -> DataFrame:
    """The entropy of the characters before or after each string of two or more, whichever is smaller."""
    size = F.length("string")
    before = F.struct(F.substr("string", F.lit(2)).alias("word"), F.lit(True).alias("before"))
    after = F.struct(F.substr("string", F.lit(1), size - 1).alias("word"), F.lit(False).alias("before"))
    sides = counts.where(size > 2).select("n", F.inline(F.array(before, after))).where(~F.contains("word", F.lit(EDGE)))

    words = counts.where((size > 1) & (F.col("n") >= least_count) & ~F.contains("string", F.lit(EDGE)))
    spread = F.col("n") * F.log("n")
    around = sides.groupBy("word").agg(
        F.sum(F.when(F.col("before"), spread).otherwise(0.0)).alias("before"),
        F.sum(F.when(F.col("before"), 0.0).otherwise(spread)).alias("after"),
    )
    joined = words.select(F.col("string").alias("word"), F.col("n").alias("word_count")).join(around, "word")
    # The entropy of counts n with total N is ln N - sum(n ln n) / N.
    return joined.select("word", "word_count", (F.log("word_count") - F.greatest("before", "after") / F.col("word_count")).alias("freedom"))


def discover_words(
    texts: DataFrame, text_col: str, longest: int = 4, least_count: int = 5, least_cohesion: float = 5.0, least_freedom: float = 1.5
) -> DataFrame:
    """``word``, ``word_count``, ``cohesion`` and ``freedom`` of the words of two to ``longest`` Chinese characters.

    Every distinct text counts once; NULL has no words.  Any other character
    ends a run, and a run's edge counts as one more character around a word.
    ``cohesion`` is how many times more often the word occurs than its two parts
    would meet by chance, for the cut where that is least.
    """
    distinct = texts.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    counts = stored(string_counts(distinct, text_col, longest), "string-counts")
    characters = counts.where(F.length("string") == 1).agg(F.sum("n")).first()[0]
    free = _freedom(counts, least_count).where(F.col("freedom") >= least_freedom)

    size = F.length("word")
    cuts = F.sequence(F.lit(1), size - 1)
    parts = F.flatten(F.transform(cuts, lambda i: F.array(F.substr("word", F.lit(1), i), F.substr("word", i + 1))))
    listed = free.select("*", F.explode(F.array_distinct(parts)).alias("string"))
    known = listed.join(counts, "string").groupBy("word", "word_count", "freedom")
    counted = known.agg(F.map_from_entries(F.collect_list(F.struct("string", "n"))).alias("parts"))

    def chance(i: Column) -> Column:
        first, second = F.substr("word", F.lit(1), i), F.substr("word", i + 1)
        return F.col("parts")[first].cast("double") * F.col("parts")[second]

    cohesion = F.col("word_count") * F.lit(float(characters or 0)) / F.array_max(F.transform(cuts, chance))
    return counted.select("word", "word_count", cohesion.alias("cohesion"), "freedom").where(F.col("cohesion") >= least_cohesion)
