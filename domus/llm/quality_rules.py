"""Quality rules that need no training: counts of each text, and how far it strays from its language.

A text's histogram of character classes, and that of its language's most common
words, are compared with those of all texts in that language.  The measure is the
Jensen-Shannon distance, 0 for equal histograms and 1 for disjoint ones.  A text
passes if it is near enough to any of the languages with listed words; texts too short
for a steady histogram are not judged by it.  Texts in other languages are compared
with the characters of their own language only, and have no word distance.

Only built-in column functions run.  The counts are stored once below the shared
checkpoint folder, since the references are sums over all of them.

Defined results: a null or empty text has no words and so fails; repeated rows are
judged each; a text without a language has no word distance either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus.session import work_dir

SPACE = r"[ \t-\r]"
SHINGLE_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Characters counted by class; white space and all others are two more classes.
CHARACTER_CLASSES = {"upper": "[A-Z]", "digit": "[0-9]", "symbol": r"[#*$%&|<>]", "mark": "[!?]", "stop": r"[.,;:]"}
#: Very common words of each language, each counted by itself.
COMMON_WORDS = {
    "en": ("the", "and", "of", "to", "in", "is", "that", "it", "for", "was", "on", "are", "with", "as", "this", "be"),
    "de": ("der", "die", "und", "das", "ist", "nicht", "mit", "von", "ein", "eine", "zu", "den", "für", "auf", "im", "dem"),
    "fr": ("le", "les", "des", "et", "un", "une", "est", "du", "que", "qui", "dans", "pour", "pas", "sur", "au", "la"),
    "es": ("el", "los", "las", "y", "una", "por", "con", "para", "es", "que", "del", "se", "lo", "al", "en", "de"),
}
#: Fewest characters and words from which each histogram is judged, and the farthest it may be.
MIN_CHARS, MAX_CHARACTER_DISTANCE = 200, 0.24
MIN_COMMON_WORDS, MAX_WORD_DISTANCE = 80, 0.25


def repeated_words(windows: Column) -> Column:
    """How many words lie in a window that occurs twice or more, given each window's hash in text order."""

    def covered(sorted_windows: Column) -> Column:
        twins = F.zip_with(sorted_windows, F.slice(sorted_windows, 2, F.size(sorted_windows)),
                           lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
        starts = F.sort_array(F.array_distinct(F.flatten(F.array_compact(twins))))
        return F.transform(F.array(starts), lambda s: F.aggregate(
            F.zip_with(s, F.slice(s, 2, F.size(s)),
                       lambda a, b: F.least(F.coalesce(b - a, F.lit(SHINGLE_WORDS)), F.lit(SHINGLE_WORDS))),
            F.lit(0), lambda total, step: total + step))[0]

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        F.transform(F.array(placed), covered)[0])


def text_counts(documents: DataFrame) -> DataFrame:
    """The counts of each text: doc_id, lang, the base counts, and both histograms."""
    split = documents.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "words", F.array_remove(F.split("text", f"{SPACE}+"), ""))
    common = [w for words in COMMON_WORDS.values() for w in words]
    counted = split.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length("text").cast("long").alias("n_chars"),
        F.array(*[F.regexp_count("text", F.lit(p)).cast("long") for p in CHARACTER_CLASSES.values()]).alias("classes"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
        F.filter("words", lambda w: w.isin(common)).alias("common"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = F.when(F.size("hashes") < SHINGLE_WORDS, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("hashes") - SHINGLE_WORDS + 1, F.lit(1))),
        lambda i: F.xxhash64(F.slice("hashes", i, SHINGLE_WORDS))))
    symbol = list(CHARACTER_CLASSES).index("symbol")
    return (counted.withColumn("windows", windows)
            .withColumn("space", F.col("n_chars") - F.col("word_chars"))
            .select("doc_id", "lang", "n_words", "word_chars", F.col("classes")[symbol].alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"), "n_chars",
                    F.concat("classes", F.array("space", F.col("n_chars") - F.col("space") - F.aggregate(
                        "classes", F.lit(0).cast("long"), lambda total, n: total + n))).alias("characters"),
                    F.transform(F.array(*map(F.lit, common)), lambda w: (
                        F.size("common") - F.size(F.array_remove("common", w))).cast("long")).alias("common")))


def distance(counts: Column, total: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of a histogram of ``counts`` from the shares in ``reference``."""

    def part(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        return (F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)
                + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)) / 2

    terms = F.zip_with(counts, reference, lambda n, q: part(n / total, q))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)))


def _with_rest(counts: Column, total: Column) -> Column:
    return F.concat(counts, F.array(total - F.aggregate(counts, F.lit(0).cast("long"), lambda s, n: s + n)))


def _shares(counts: list[int]) -> Column:
    return F.array(*[F.lit(n / sum(counts)) for n in counts])


def _own_words(language: str) -> Column:
    at = list(COMMON_WORDS).index(language)
    size = len(COMMON_WORDS[language])
    return _with_rest(F.slice("common", at * size + 1, size), F.col("n_words"))


def judge_quality(documents: DataFrame) -> DataFrame:
    """Counts, distances and verdict of every row of ``documents`` (doc_id, lang, text)."""
    path = work_dir(documents.sparkSession, "text-counts")
    text_counts(documents).write.parquet(path)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counts = documents.sparkSession.read.parquet(path).withColumn("base_failed", failed)

    # One row for each language and bin of its histograms comes to the driver.
    words = F.coalesce(*[F.when(F.col("lang") == x, _own_words(x)) for x in COMMON_WORDS],
                       F.array().cast("array<bigint>"))
    summed = (counts.filter(F.col("lang").isNotNull() & ~F.col("base_failed"))
              .select("lang", F.posexplode(F.concat("characters", words)).alias("bin", "n"))
              .groupBy("lang", "bin").agg(F.sum("n").alias("n")))
    totals: dict[str, dict[int, int]] = {}
    for row in summed.collect():
        totals.setdefault(row["lang"], {})[row["bin"]] = row["n"]

    by_characters, by_words, others = [], [], []
    classes = len(CHARACTER_CLASSES) + 2
    for language, found in sorted(totals.items()):
        values = [found[k] for k in sorted(found)]
        reference = _shares(values[:classes])
        if language in COMMON_WORDS:
            by_characters.append(distance(F.col("characters"), F.col("n_chars"), reference))
            by_words.append(distance(_own_words(language), F.col("n_words"), _shares(values[classes:])))
        else:
            others += [F.lit(language), reference]
    nearest = lambda found: F.array_min(F.array(*found)) if found else F.lit(0.0)
    from_language = nearest(by_characters)
    if others:
        own = F.try_element_at(F.create_map(*others), F.col("lang"))
        from_language = F.when(own.isNotNull(), distance(
            F.col("characters"), F.col("n_chars"), own)).otherwise(from_language)
    judged = counts.withColumn("character_distance", F.when(F.col("n_chars") >= MIN_CHARS, from_language))
    has_words = F.col("lang").isin([x for x in COMMON_WORDS if x in totals])
    judged = judged.withColumn("word_distance", F.when(
        has_words & (F.col("n_words") >= MIN_COMMON_WORDS), nearest(by_words)))
    near = (F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & near).alias("kept"),
                         "character_distance", "word_distance")
