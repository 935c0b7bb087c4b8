"""Quality rules for texts: repetition, length, and divergence from ordinary writing.

The divergence rule compares two histograms of a text with those of its language: the
shares of character classes, and the shares of the language's most common words. Both are
compared by Jensen-Shannon distance (0: equal, 1: nothing in common). Short texts have
unreliable histograms and are not judged by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.llm.storage import stored
from civitas.llm.text import WHITE_SPACE, words_between

WINDOW = 5
COMMON_WORDS = 12
LONGEST_COMMON_WORD = 6
LEAST_WORDS = 50
FURTHEST_CHARACTERS = 0.27
FURTHEST_WORDS = 0.45
PLACE_BITS = 24
PUNCTUATION = r"!-/:-@\\[-`{-~"
# Characters that are neither printable ASCII nor white space, as the complement of a class.
BEYOND_ASCII = r"\\x00-\\x08\\x0E-\\x1F\\x7F-\\x{10FFFF}"


def common_words(documents: DataFrame) -> dict[str, list[str]]:
    """The most common short words of each language, over all texts; ``""`` for no language."""
    words = documents.select(F.coalesce("lang", F.lit("")).alias("lang"), F.explode(words_between(F.col("text"), WHITE_SPACE)).alias("word"))
    counts = words.where(F.length("word") <= LONGEST_COMMON_WORD).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS).groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("words"))
    return {r["lang"]: r["words"] for r in top.collect()}


def _characters(text: str, kept: str) -> str:
    return f"length(regexp_replace({text}, '[^{kept}]+', ''))"


def text_measures(documents: DataFrame, common: dict[str, list[str]]) -> DataFrame:
    """Counts for each text: words, repetition, character classes and common words."""
    known = F.create_map(*[x for lang, words in common.items() for x in (F.lit(lang), F.array(*map(F.lit, words)))]) if common else F.lit(None).cast("map<string,array<string>>")
    rows = documents.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("text", F.lit("")).alias("text"),
        words_between(F.col("text"), WHITE_SPACE).alias("words"),
        F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    run = ", ".join(f"words[i + {j}]" for j in range(WINDOW))
    hashed = F.expr(f"if(size(words) >= {WINDOW}, transform(sequence(0, size(words) - {WINDOW}), i -> xxhash64({run})), array())")
    rows = rows.select("*", hashed.cast("array<bigint>").alias("runs"), F.coalesce(known[F.col("lang")], F.array().cast("array<string>")).alias("common"))
    # Hashes with their places in the low bits: once sorted, equal runs stand side by side.
    # Most texts repeat no run and need no sorting.
    placed = F.expr(
        f"if(size(array_distinct(runs)) = size(runs), array(), sort_array(transform(runs, (h, i) -> shiftleft(shiftright(h, {PLACE_BITS}), {PLACE_BITS}) + i)))"
    ).cast("array<bigint>")
    rows = rows.select("*", placed.alias("placed"))
    place = f"cast(%s & {(1 << PLACE_BITS) - 1} as int)"
    here, before, after = place % "p", place % "placed[i - 1]", place % "placed[i + 1]"
    repeated = F.expr(
        f"sort_array(transform(filter(placed, (p, i) -> (i > 0 and runs[{here}] = runs[{before}]) or (i + 1 < size(placed) and runs[{here}] = runs[{after}])), p -> {here}))"
    )
    rows = rows.select("*", repeated.alias("repeated"))
    covered = f"aggregate(transform(repeated, (p, i) -> if(i + 1 < size(repeated), least({WINDOW}, repeated[i + 1] - p), {WINDOW})), 0L, (a, b) -> a + b)"
    counted = rows.selectExpr(
        "doc_id",
        "lang",
        "cast(size(words) as bigint) n_words",
        "cast(length(array_join(words, '')) as bigint) word_chars",
        f"cast({_characters('text', '#*$%&|<>')} as bigint) n_symbols",
        "cast(size(lines) - size(array_distinct(lines)) as bigint) n_dup_lines",
        f"{covered} n_repeat_words",
        f"array({_characters('text', 'A-Z')}, {_characters('text', '0-9')}, {_characters('text', PUNCTUATION)}, {_characters('text', BEYOND_ASCII)}, length(text)) rare",
        "transform(common, c -> size(words) - size(array_remove(words, c))) common_counts",
    )
    # Small letters are what the other classes leave of the words: they are too many to pick out.
    small = "cast(word_chars - rare[0] - rare[1] - rare[2] - rare[3] as int)"
    return counted.select("*", F.expr(f"array(rare[0], rare[1], {small}, rare[2], rare[4])").alias("classes")).drop("rare")


def _shares(counts: Column, total: Column) -> Column:
    """A histogram with what the counts leave of the total as its last bin."""
    rest = total - F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    return F.transform(F.concat(counts, F.array(rest.cast("int"))), lambda n: n / F.greatest(total, F.lit(1)))


def jensen_shannon(left: Column, right: Column) -> Column:
    """The Jensen-Shannon distance of two histograms, with logarithms to base 2."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)))


def judge(documents: DataFrame) -> DataFrame:
    """Apply all rules to ``documents`` (``doc_id``, ``text``, ``lang``).

    Returns the counts of ``text_measures``, both distances, ``base_failed`` (fewer than 10
    words, or over a fifth of them in runs of 5 words that occur again) and ``kept``. Null
    texts have no words and fail. Texts without a language are compared with each other.
    """
    documents = documents.select("doc_id", "text", "lang")
    measures = stored(text_measures(documents, common_words(documents)), "text_measures")
    measures = measures.select(
        "*",
        _shares(F.slice("classes", 1, 4), F.element_at("classes", 5)).alias("characters"),
        _shares(F.col("common_counts"), F.col("n_words").cast("int")).alias("frequent"),
    )
    bins = [(name, i) for name, n in (("characters", 5), ("frequent", COMMON_WORDS + 1)) for i in range(n)]
    usual = measures.where(F.col("n_words") >= LEAST_WORDS).groupBy("lang").agg(*[F.avg(F.get(name, F.lit(i))).alias(f"{name}_{i}") for name, i in bins])
    references = usual.select("lang", *[F.array_compact(F.array(*[f"{name}_{i}" for other, i in bins if other == name])).alias(f"usual_{name}") for name in ("characters", "frequent")])
    compared = measures.join(references, "lang", "left").select(
        *[c for c in measures.columns if c not in ("characters", "frequent", "classes", "common_counts")],
        jensen_shannon(F.col("characters"), F.col("usual_characters")).alias("character_distance"),
        jensen_shannon(F.col("frequent"), F.col("usual_frequent")).alias("word_distance"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    strange = (F.col("character_distance") > FURTHEST_CHARACTERS) | (F.col("word_distance") > FURTHEST_WORDS)
    judged = F.when(F.col("n_words") >= LEAST_WORDS, ~F.coalesce(strange, F.lit(False))).otherwise(True)
    return compared.withColumn("base_failed", failed).withColumn("kept", ~failed & judged)


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """``judge`` over all documents."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"))
