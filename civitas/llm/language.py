"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit, a binary classifier tells from a
text's character n-grams whether its language has the bit set. The text's language is the
one whose codeword fits the bits' margins with the least loss, so a few wrong bits do no
harm. When a second codeword fits nearly as well, the text is flagged as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.samples import fold, sample_per_label

BUCKETS = 1 << 13
LETTERS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
CHUNK_CHARS = 1 << 20
AMBIGUOUS_BELOW = 0.51


@dataclass
class LanguageModel:
    """``codes``: a row of +1/-1 for each language; ``weights``: log ratios by n-gram bucket and bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def ngram_histogram(text: str | None) -> np.ndarray:
    """Counts of the text's byte bigrams to quadrigrams within words, by hash bucket.

    Case, digits and punctuation don't count. The text is read in pieces that end between
    words, so memory stays bounded.
    """
    total = np.zeros(BUCKETS, np.int64)
    words = LETTERS.findall(text.lower()) if text and any(map(str.isalpha, text)) else []
    start = 0
    while start < len(words):
        end = min(len(words), start + CHUNK_CHARS // 8)
        codes = np.frombuffer((" " + " ".join(words[start:end]) + " ").encode(), np.uint8).astype(np.uint32)
        two = codes[:-1] * np.uint32(257) + codes[1:]
        three = two[:-1] * np.uint32(263) + codes[2:]
        four = three[:-1] * np.uint32(269) + codes[3:]
        for grams in (two, three, four):
            total += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(32 - 13), minlength=BUCKETS)
        start = end
    return total


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """A code of +1/-1 for ``n`` classes.

    Up to six classes get every distinct split of the classes. More get random splits,
    chosen among several draws for the largest distance between the nearest two codewords.
    """
    if n < 2:
        return np.ones((n, 1), int)
    if n <= 6:
        splits = range(1, 2 ** (n - 1))
        return np.array([[1 if (s >> c) & 1 else -1 for s in splits] for c in range(n)])
    rng, best, distance = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], (n, int(np.ceil(12 * np.log2(n)))))
        code = code[:, np.abs(code.sum(axis=0)) < n]
        apart = (code.shape[1] - code @ code.T)[~np.eye(n, dtype=bool)].min()
        if apart > distance:
            best, distance = code, apart
    return best


def fit_languages(labelled: DataFrame, texts_per_language: int = 1500) -> LanguageModel:
    """Fit on ``labelled`` (``doc_id``, ``text``, ``lang``).

    About ``texts_per_language`` texts of each language are used, whole. Rows without a text
    or a language are left out. Only one histogram a language and task reaches the driver.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")

    def histograms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counts = ngram_histogram(text)
                sums[lang] = sums.get(lang, 0) + counts / max(1, counts.sum())
        for lang, counts in sums.items():
            filled = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": filled, "share": counts[filled]})

    chosen = sample_per_label(rows, "doc_id", "lang", texts_per_language)
    shares = chosen.mapInPandas(histograms, "lang string, bucket int, share double").groupBy("lang", "bucket").agg(F.sum("share").alias("share"))
    found = shares.toPandas()
    languages = sorted(found["lang"].unique())
    by_language = np.zeros((len(languages), BUCKETS))
    by_language[found["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(int), found["bucket"].to_numpy(int)] = found["share"]
    by_language /= np.maximum(1e-12, by_language.sum(axis=1, keepdims=True))
    codes = codewords(len(languages))
    weights = np.zeros((BUCKETS, codes.shape[1] if len(languages) else 0))
    for bit in range(weights.shape[1]):
        on, off = (by_language[codes[:, bit] == side].mean(axis=0) if (codes[:, bit] == side).any() else np.zeros(BUCKETS) for side in (1, -1))
        weights[:, bit] = np.log((on + 0.1 / BUCKETS) / (off + 0.1 / BUCKETS))
    return LanguageModel(languages, codes, weights)


def decode(model: LanguageModel, histogram: np.ndarray, sharpness: float = 4.0) -> tuple[str, float]:
    """The language whose codeword has the least logistic loss, and its share of the belief."""
    if not model.languages or not histogram.sum():
        return UNDETERMINED, 0.0
    margins = (histogram @ model.weights) / histogram.sum()
    losses = np.logaddexp(0, -sharpness * model.codes * margins).sum(axis=1)
    belief = np.exp(losses.min() - losses)
    best = int(losses.argmin())
    return model.languages[best], float(belief[best] / belief.sum())


def language_of(spark: SparkSession, model: LanguageModel):
    """A column function from texts to structs of ``lang``, ``score`` and ``ambiguous``.

    Null texts and texts without a letter are ``und`` with a score of 0. Ties go to the
    language that sorts first.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = [decode(shared.value, ngram_histogram(text)) for text in texts]
        out = pd.DataFrame(found, columns=["lang", "score"])
        out["ambiguous"] = (out["lang"] != UNDETERMINED) & (out["score"] < AMBIGUOUS_BELOW)
        return out

    return identify


def run_language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from documents outside the held-out fold.

    Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``ambiguous``.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_of(spark, model)(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose language can be told, with their columns as they came.

    Texts without a letter and texts that fit two languages equally well go. Where no text
    is labelled with a language, none can be told, and only texts without a letter go.
    """
    model = fit_languages(docs.where(fold(F.col("doc_id"), 4) != 2))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_of(spark, model)(F.col("text"))
    return docs.where((found["lang"] != UNDETERMINED) & ~found["ambiguous"])
