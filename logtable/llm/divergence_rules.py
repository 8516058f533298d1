"""Quality rules: plain limits on a text, then its distance from its language.

What is typical of a language is measured on the documents themselves: the
shares of character classes and of the commonest function words over all texts
in it. A text whose shares lie too far from these, by Jensen-Shannon distance,
is rejected; texts too short for a stable histogram are not judged by it. The
function words of all languages are counted, so that those of another one tell, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtable.llm.tables import stored
from logtable.llm.text import SPACE_RUN, once, strip_spaces, text_or_empty

WINDOW = 8  # a power of two
# Character classes that are counted; everything else, mostly letters, is one class more.
CLASSES = ["[A-Z]", "[0-9]", "[.,;:!?]", "[#*$%&|<>]"]
# The commonest function words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "it", "was"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del"],
}

EVERY_COMMON_WORD = sorted({word for words in COMMON_WORDS.values() for word in words})


def repeated_words(hashes: Column) -> Column:
    """How many words lie in windows of WINDOW words that occur more than once."""
    def doubled(spans: Column, length: int) -> Column:
        """Hashes of spans twice as long, from each span and the one that follows it."""
        return F.transform(F.array(spans), lambda s: F.zip_with(
            F.slice(s, 1, F.size(s) - length), F.slice(s, length + 1, F.size(s)), lambda a, b: F.xxhash64(a, b)))[0]

    windows = F.when(F.size(hashes) > WINDOW, doubled(doubled(doubled(hashes, 1), 2), 4))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = F.transform(F.array(placed), lambda p: F.filter(
            p, lambda x, j: (x["h"] == F.get(p, j - 1)["h"]) | (x["h"] == F.get(p, j + 1)["h"])))[0]
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        return F.aggregate(
            F.sort_array(F.transform(again, lambda x: x["i"])), zero,
            lambda sum_, i: F.struct((i + WINDOW).alias("end"),
                                     (sum_["total"] + i + WINDOW - F.greatest(i, sum_["end"])).alias("total")),
            lambda sum_: sum_["total"])

    return F.coalesce(F.transform(F.array(windows), lambda found: F.when(
        F.size(F.array_distinct(found)) < F.size(found), covered(found)))[0], F.lit(0)).cast("long")


def measures(documents: DataFrame) -> DataFrame:
    """Per document its counts, and the histograms ``classes`` and ``common``."""
    text, stripped = text_or_empty(), strip_spaces(text_or_empty())
    lines = F.filter(F.split(text, "\n"), lambda line: strip_spaces(line) != "")
    words = F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, SPACE_RUN))
    lang = F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang")).otherwise("")
    listed = F.when(F.col("_lang") != "", F.array(*map(F.lit, EVERY_COMMON_WORD))).otherwise(F.array().cast("array<string>"))

    def of_words(value: Column) -> Column:
        w, common_words = value["words"], value["listed"]
        common = F.transform(F.array(F.filter(w, lambda x: F.array_contains(common_words, x))), lambda found: F.transform(
            common_words, lambda word: F.size(F.filter(found, lambda x: x == word)).cast("double")))[0]
        return F.struct(
            F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.transform(F.array(F.transform(w, lambda x: F.xxhash64(x))), repeated_words)[0].alias("n_repeat_words"),
            common.alias("_found"))

    counted = (documents.select("doc_id", "text", lang.alias("_lang"))
               .select("doc_id", "text", "_lang", once(F.struct(words.alias("words"), listed.alias("listed")), of_words))
               .select("doc_id", "_lang", "n_words", "word_chars", "n_repeat_words", "_found",
                       once(lines, lambda x: F.struct((F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))),
                       F.array(*(F.regexp_count(text, F.lit(c)).cast("double") for c in CLASSES)).alias("_classes")))
    rest = lambda total, parts: F.concat(parts, F.array(total - F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)))
    return counted.select(
        "doc_id", F.col("_lang").alias("lang"), "n_words", "word_chars", F.col("_classes")[3].cast("long").alias("n_symbols"),
        "n_dup_lines", "n_repeat_words", rest(F.col("word_chars").cast("double"), F.col("_classes")).alias("classes"),
        rest(F.col("n_words").cast("double"), F.col("_found")).alias("common"))


def jensen_shannon(left: Column, right: Column) -> Column:
    """The distance, 0 to 1, of two histograms of equal length; null if one is empty."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
    share = lambda x: F.transform(F.array(total(x)), lambda t: F.transform(x, lambda v: F.try_divide(v, t)))[0]
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    terms = F.zip_with(share(left), share(right), lambda p, q: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2)
    return F.sqrt(F.greatest(total(terms), F.lit(0.0)))


def judge(documents: DataFrame, max_class_distance: float = 0.34, min_chars: int = 200, min_words: int = 50) -> DataFrame:
    """Counts and verdict for each document.

    Takes doc_id, text and lang. A document fails the plain limits with under
    20 words or with over 30 percent of its words in repeated windows of eight.
    Otherwise it is kept unless a histogram over enough characters or words
    lies further from its language than the limit. For words the limit comes from
    the distances of all documents in the language: those beyond the upper quartile
    by 1.5 times the range of the middle half, but it stays within the last tenth
    below the distance of a text without any common word. Null texts are empty and
    fail; in an unknown or null language only character classes are compared,
    with all texts of such languages. Returns one row for each row.
    """
    found = stored(measures(documents), "measures")
    sums = lambda name, n: F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(n))).alias(f"_{name}")
    n_common = len(EVERY_COMMON_WORD) + 1
    usual = found.groupBy("lang").agg(sums("classes", len(CLASSES) + 1), sums("common", n_common))
    # One row for each language listed above and one for all others.
    known = F.col("lang") != ""
    joined = (found.join(F.broadcast(usual), "lang")
              .withColumn("word_distance", F.when(known, jensen_shannon(F.col("common"), F.col("_common")))))
    quartiles = joined.filter(known & (F.col("n_words") >= min_words)).groupBy("lang").agg(
        F.percentile_approx("word_distance", [0.25, 0.75]).alias("q"))
    without = F.array(*[F.lit(0.0)] * (n_common - 1), F.lit(1.0))
    limits = (usual.join(quartiles, "lang").withColumn("none", jensen_shannon(without, F.col("_common")))
              .select("lang", F.least(F.greatest(2.5 * F.col("q")[1] - 1.5 * F.col("q")[0], 0.9 * F.col("none")),
                                      F.col("none") - 1e-9).alias("max_word_distance")))
    joined = joined.join(F.broadcast(limits), "lang", "left")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    far = (((F.col("word_chars") >= min_chars) & (F.col("class_distance") > max_class_distance))
           | ((F.col("n_words") >= min_words) & known & (F.col("word_distance") > F.col("max_word_distance"))))
    return (joined.withColumn("class_distance", jensen_shannon(F.col("classes"), F.col("_classes")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & ~F.coalesce(far, F.lit(False))).alias("kept"),
                    "class_distance", "word_distance"))
