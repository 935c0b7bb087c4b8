"""Toxicity scores from two Kneser-Ney character models, one per class.

One model is fitted on all texts labelled toxic, one on all that are labelled ordinary. Both
spell words character by character from up to seven characters of context. Their top level
has counts of its own class; below it both back off to the same continuation counts, which
come from the words of all documents and weigh as much as ``BACKOFF_WEIGHT`` observations. So
a spelling too rare to say anything about a class gets nearly the same probability from both.

A word's evidence is the difference of its two log-likelihoods. A text is judged by its
evidence per word and by its two strongest words, so a short insult in a long text counts.
A logistic curve turns both into a score from 0 to 1. It is fitted on a sample of labelled
texts, with evidence from models that have not seen them.

Words and spellings grow with the corpus and stay in tables. Words are spelled in blocks: each
block counts its distinct spellings and gets back the evidence of just these. Only the
commonest words are sent to the executors with their evidence; all others get theirs by a join.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.llm.samples import fold, sample_per_label
from civitas.llm.storage import passing_tables, stored
from civitas.llm.text import row_key

ORDER = 8
DISCOUNT = 0.75
BACKOFF_WEIGHT = 5.0
WORD = re.compile(r"[^\W\d_]+")
# Lower case for ASCII letters and a space for all other ASCII characters; the bytes of others stay.
ASCII_LETTERS = bytes(byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalpha() else ord(" ") for byte in range(256))
COMMON_WORDS = 300_000
LONGEST_COMMON_WORD = 64
HELD_WORDS = 200_000
BLOCK = 1 << 17
CURVE_TEXTS = 500
PARTS = 2

# Word counts by the texts that they come from: the first two leave out the texts of the curve.
COUNTS = {
    "tried_toxic": "toxic = 1 and not for_curve",
    "tried_ordinary": "toxic = 0 and not for_curve",
    "toxic_count": "toxic = 1",
    "ordinary_count": "toxic = 0",
}


def words_of(text: str | None) -> list[str]:
    """The matches of ``WORD`` in the text in lower case.

    ASCII is split by a table of its letters, so the slower pattern only sees pieces with other
    characters that aren't all letters.
    """
    if not text:
        return []
    if "Σ" in text:  # its lower case depends on the characters around it, also on those between words
        return WORD.findall(text.lower())
    pieces = text.encode().translate(ASCII_LETTERS).decode()
    if pieces.isascii():
        return pieces.split()
    words = []
    for piece in pieces.lower().split():
        if piece.isalpha():
            words.append(piece)
        else:
            words += WORD.findall(piece)
    return words


def spell(word: str) -> list[str]:
    """Each character of a word, and its end, after up to seven characters of context."""
    spelled = f"^{word}$"
    return [spelled[:end] for end in range(2, min(ORDER, len(spelled)) + 1)] + [spelled[end - ORDER : end] for end in range(ORDER + 1, len(spelled) + 1)]


def word_counts(texts: DataFrame) -> DataFrame:
    """Distinct words of ``texts`` (``text``, ``toxic``, ``for_curve``; the last two may be null).

    Returns ``word``, its count ``n`` and the columns of ``COUNTS``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[int, bool], Counter] = defaultdict(Counter)

        def counted() -> Iterator[pd.DataFrame]:
            for (toxic, for_curve), words in found.items():
                if not words:
                    continue
                yield pd.DataFrame({"toxic": toxic, "for_curve": for_curve, "word": list(words.keys()), "n": list(words.values())})
            found.clear()

        for batch in batches:
            for text, toxic, for_curve in zip(batch["text"], batch["toxic"], batch["for_curve"]):
                found[toxic, for_curve].update(words_of(text))
            if sum(map(len, found.values())) > HELD_WORDS:
                yield from counted()
        yield from counted()

    rows = texts.select("text", F.coalesce("toxic", F.lit(-1)).alias("toxic"), F.coalesce("for_curve", F.lit(False)).alias("for_curve"))
    return rows.mapInPandas(count, "toxic int, for_curve boolean, word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.expr(which), F.col("n")).otherwise(0)).alias(name) for name, which in COUNTS.items()]
    )


def count_words(documents: DataFrame, marks: DataFrame) -> DataFrame:
    """Distinct words of ``documents`` (``doc_id``, ``text``), counted by ``marks`` (``doc_id``, ``toxic``, ``for_curve``).

    Returns the columns of ``word_counts`` and ``block``, a number that the word shares with
    ``BLOCK`` words at most. Texts are shuffled to meet their marks. This is done for one of
    ``PARTS`` parts of the documents at a time, so the disk never holds all texts once more.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS))
    with passing_tables(documents.sparkSession):
        parts = [
            stored(word_counts(documents.where(part == i).select("doc_id", "text").join(marks, "doc_id", "left")), "toxicity_word_counts")
            for i in range(PARTS)
        ]
        counts = reduce(DataFrame.unionByName, parts).groupBy("word").agg(*[F.sum(c).alias(c) for c in ("n", *COUNTS)])
        return stored(counts.withColumn("block", F.floor(F.monotonically_increasing_id() / BLOCK)), "toxicity_words", lasting=True)


def block_spellings(words: DataFrame) -> DataFrame:
    """The spellings of each block of counted words: ``block``, ``gram`` and the columns of ``COUNTS``.

    A spelling may have several rows in a block, each with a part of its counts.
    """

    def distinct(block: int, rows: pd.DataFrame) -> pd.DataFrame:
        places: dict[str, int] = {}
        spelled = [spell(word) for word in rows["word"]]
        at = np.fromiter((places.setdefault(gram, len(places)) for grams in spelled for gram in grams), np.int64)
        lengths = np.fromiter(map(len, spelled), np.int64)
        counts = {name: np.bincount(at, np.repeat(rows[name].to_numpy(), lengths)).astype(np.int64) for name in COUNTS}
        return pd.DataFrame({"block": block, "gram": list(places), **counts})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BLOCK:
                yield from (distinct(*block) for block in pd.concat(held).groupby("block"))
                held = []
        if held:
            yield from (distinct(*block) for block in pd.concat(held).groupby("block"))

    return words.select("block", "word", *COUNTS).mapInPandas(count, f"block long, gram string, {', '.join(f'{name} long' for name in COUNTS)}")


def shared_backoff(grams: DataFrame) -> DataFrame:
    """Interpolated continuation probabilities, from the distinct left neighbours of each gram.

    Returns ``ending`` (every gram without its first character, and all endings of those) and
    its probability ``lower``.
    """
    context = Window.partitionBy(F.expr("left(ending, length(ending) - 1)"))
    total = F.sum("n").over(context)
    followed, endings = {}, None
    for size in range(ORDER - 1, 0, -1):
        longer = grams.where(F.length("gram") == size + 1).select("gram")
        longer = longer if endings is None else longer.unionByName(endings.select(F.col("ending").alias("gram")))
        endings = stored(longer.groupBy(F.expr("substring(gram, 2)").alias("ending")).agg(F.count(F.lit(1)).alias("n")), "toxicity_endings")
        followed[size] = endings
    letters = max(2, endings.count())
    levels: list[DataFrame] = []
    for size in range(1, ORDER):
        shares = followed[size].select(
            "ending",
            (F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) / total).alias("own"),
            (DISCOUNT * F.count(F.lit(1)).over(context) / total).alias("rest"),
        )
        if levels:
            shares = shares.join(levels[-1].select(F.col("ending").alias("shorter"), "lower"), F.expr("substring(ending, 2) = shorter"))
        else:
            shares = shares.withColumn("lower", F.lit(1.0) / letters)
        levels.append(stored(shares.select("ending", (F.col("own") + F.col("rest") * F.col("lower")).alias("lower")), "toxicity_backoff"))
    return reduce(DataFrame.unionByName, levels)


def _probability(count: str) -> Column:
    """Of a gram's last character after the others, in the class that ``count`` belongs to."""
    context = Window.partitionBy(F.expr("left(gram, length(gram) - 1)"))
    left_over = DISCOUNT * F.sum((F.col(count) > 0).cast("int")).over(context) + BACKOFF_WEIGHT
    return (F.greatest(F.col(count) - DISCOUNT, F.lit(0.0)) + left_over * F.col("lower")) / (F.sum(count).over(context) + BACKOFF_WEIGHT)


def spelling_evidence(in_blocks: DataFrame) -> DataFrame:
    """``gram``, ``evidence`` and ``tried`` of those spellings in ``block_spellings`` that have any.

    ``tried`` is null for spellings that don't occur in the curve's texts, where it isn't used.
    """
    in_curve = F.expr("toxic_count + ordinary_count > tried_toxic + tried_ordinary")
    with passing_tables(in_blocks.sparkSession):
        grams = stored(in_blocks.groupBy("gram").agg(*[F.sum(c).alias(c) for c in COUNTS]), "toxicity_spellings")
        with passing_tables(in_blocks.sparkSession):
            backed = grams.join(shared_backoff(grams), F.expr("substring(gram, 2) = ending")).drop("ending")
            backed = stored(backed, "toxicity_backed_spellings", lasting=True)
        found = backed.select(
            "gram",
            F.log(_probability("toxic_count") / _probability("ordinary_count")).alias("evidence"),
            F.when(in_curve, F.log(_probability("tried_toxic") / _probability("tried_ordinary"))).alias("tried"),
        )
        return stored(found.where("evidence <> 0 or tried <> 0"), "toxicity_spelling_evidence", lasting=True)


def word_evidence(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``evidence`` and ``tried`` of counted words.

    ``tried`` is the evidence without the curve's texts, for the words of these texts.
    """

    def add_up(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        places = {gram: i for i, gram in enumerate(known["gram"], 1)}
        spelled = [spell(word) for word in rows["word"]]
        at = np.fromiter((places.get(gram, 0) for grams in spelled for gram in grams), np.int64)
        starts = np.cumsum([0, *map(len, spelled[:-1])])
        sums = {name: np.add.reduceat(np.r_[0.0, known[name].fillna(0.0).to_numpy(float)][at], starts) for name in ("evidence", "tried")}
        return pd.DataFrame({"word": rows["word"], "n": rows["n"], **sums})

    with passing_tables(words.sparkSession):
        with passing_tables(words.sparkSession):
            in_blocks = stored(block_spellings(words), "toxicity_block_spellings")
            known = in_blocks.select("block", "gram").join(spelling_evidence(in_blocks), "gram")
            known = stored(known, "toxicity_known_spellings", lasting=True)
        found = words.select("block", "word", "n").groupBy("block").cogroup(known.groupBy("block"))
        return stored(found.applyInPandas(add_up, "word string, n long, evidence double, tried double"), "toxicity_evidence", lasting=True)


def common_words(evidence: DataFrame) -> pa.Table:
    """About ``COMMON_WORDS`` of the commonest words at most, none of them very long."""
    total = evidence.count()
    least = evidence.agg(F.percentile_approx("n", 1 - COMMON_WORDS / total)).first()[0] if total > COMMON_WORDS else 0
    return evidence.where((F.col("n") > least) & (F.length("word") <= LONGEST_COMMON_WORD)).select("word", "evidence", "tried").toArrow()


def text_features(rows: DataFrame, evidence: DataFrame, common: pa.Table, column: str = "evidence") -> DataFrame:
    """Mean evidence per word (``mean``), and the mean of the two strongest words (``strongest``).

    ``rows`` has ``text`` and ``document``; the latter is returned as it came. ``column`` names
    the evidence to use. Texts without a word have 0 for both.
    """
    shared = rows.sparkSession.sparkContext.broadcast(common.select(["word", column]))

    @F.pandas_udf("n long, total double, top array<double>, others array<string>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = dict(zip(*(values.to_pylist() for values in shared.value.columns)))
        for texts in batches:
            found = []
            for text in texts:
                words = words_of(text)
                values = np.fromiter(map(known.get, words, repeat(np.nan)), np.float64, len(words))
                missing = np.isnan(values)
                others = [words[i] for i in np.flatnonzero(missing)]
                values = values[~missing] if others else values
                top = np.partition(values, -2)[-2:] if len(values) > 1 else values
                found.append((len(words), float(values.sum()), top.tolist(), others))
            yield pd.DataFrame(found, columns=["n", "total", "top", "others"])

    found = stored(rows.select(F.monotonically_increasing_id().alias("row"), "document", read("text").alias("found")), "toxicity_texts")
    others = found.select("row", F.explode("found.others").alias("word")).join(evidence.select("word", F.col(column).alias("value")), "word")
    others = others.groupBy("row").agg(F.sum("value").alias("total"), F.slice(F.sort_array(F.collect_list("value"), False), 1, 2).alias("top"))
    top = F.slice(F.sort_array(F.concat("found.top", F.coalesce("top", F.array().cast("array<double>"))), False), 1, 2)
    return found.join(others, "row", "left").select(
        "document",
        ((F.col("found.total") + F.coalesce("total", F.lit(0.0))) / F.greatest("found.n", F.lit(1))).alias("mean"),
        (F.aggregate(top, F.lit(0.0), lambda a, b: a + b) / 2).alias("strongest"),
    )


def fit_curve(features: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, ...]:
    """Intercept and weights of a ridge logistic regression (Newton's method)."""
    x = np.column_stack([np.ones(len(features)), features])
    beta, ridge = np.zeros(x.shape[1]), np.diag([1e-6] + [0.1] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (p - toxic) + ridge @ beta
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(hessian + 1e-9 * np.eye(len(beta)), gradient)
        beta -= step * min(1.0, 5 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(b) for b in beta)


def toxicity_scores(documents: DataFrame, labels: DataFrame, kept: list[str]) -> DataFrame:
    """Score ``documents`` (``doc_id``, ``text``) with models of those in ``labels`` (``doc_id``, ``toxic``).

    Returns ``document``, a struct of the columns ``kept``, and ``score`` between 0 and 1. The
    whole text counts, whatever its length. Null, empty and wordless texts score what a text
    without any evidence scores. Without texts of both classes every text scores near 0.
    ``labels`` has one row for each document.
    """
    with passing_tables(documents.sparkSession):
        return stored(_scores(documents, labels, kept), "toxicity_scores", lasting=True)


def _scores(documents: DataFrame, labels: DataFrame, kept: list[str]) -> DataFrame:
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    for_curve = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(4)) == 0
    curve_labels = stored(sample_per_label(labels.where(for_curve), "doc_id", "toxic", CURVE_TEXTS), "toxicity_curve")
    marks = labels.join(F.broadcast(curve_labels.select("doc_id", F.lit(True).alias("for_curve"))), "doc_id", "left")
    words = count_words(documents, marks)
    evidence = word_evidence(words)
    common = common_words(evidence)

    curve_texts = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(curve_labels), "doc_id")
    tried = text_features(curve_texts.select("text", F.struct("toxic").alias("document")), evidence, common, "tried")
    tried = tried.select("document.toxic", "mean", "strongest").toPandas()
    seen = words.agg(*[F.sum(c).alias(c) for c in COUNTS]).first()
    if not (seen.toxic_count and seen.ordinary_count):
        curve = (-20.0, 0.0, 0.0)
    elif tried["toxic"].nunique() < 2 or not (seen.tried_toxic and seen.tried_ordinary):
        curve = (-8.0, 0.0, 1.0)
    else:
        curve = fit_curve(tried[["mean", "strongest"]].to_numpy(dtype=float), tried["toxic"].to_numpy())

    found = text_features(documents.select("text", F.struct(*kept).alias("document")), evidence, common)
    linear = curve[0] + curve[1] * F.col("mean") + curve[2] * F.col("strongest")
    return found.select("document", (F.lit(1.0) / (F.lit(1.0) + F.exp(-linear))).alias("score"))


def training_labels(labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """``doc_id`` and ``toxic`` of the labelled documents outside the held-out fold.

    A document with several labels counts as toxic if one of them says so.
    """
    known = labels.where(F.col("toxic").isNotNull() & (fold(F.col("doc_id"), folds) != held_out))
    return known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; the models learn from labels outside the held-out fold.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5 on).
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity_scores(documents, training_labels(labels), ["doc_id"]).select("document.doc_id", "score")
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that score below 0.5, with their columns as they came.

    Equal texts score the same, so the toxic ones are left out by a digest of their text.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    digest = row_key(F.col("text"))
    with passing_tables(spark):
        scored = toxicity_scores(docs.select("doc_id", "text", digest.alias("digest")), training_labels(labels), ["digest"])
        toxic = stored(scored.where("score >= 0.5").select(F.col("document.digest").alias("toxic_text")).distinct(), "toxic_texts", lasting=True)
    return docs.join(toxic, digest == F.col("toxic_text"), "left_anti")
