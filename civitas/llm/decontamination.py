"""Benchmark passages in training documents, found by winnowing.

A document is contaminated by a benchmark item where 13 consecutive words of the item
stand in it. Items with fewer words must stand in it as a whole.

Comparing every run of 13 words would be costly. Instead, the hashes of all runs of 5
words are taken, and of every 9 neighbouring hashes only the smallest is kept, in documents
and items alike. Two texts that share 13 words share 9 neighbouring hashes and so keep the
same one. Joining the kept hashes therefore misses no shared passage. Each hit is then
extended to the runs of 13 words around it, and these are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.storage import passing_tables, stored
from civitas.llm.text import alphanumeric_words, row_key

WINDOW = 13
GRAM = 5
NEIGHBOURS = WINDOW - GRAM + 1
PLACE_BITS = 24


def _hashed_runs(words: str, length: int) -> str:
    """SQL for the hashes of all runs of ``length`` words, each with its place in the low bits."""
    return (
        f"transform(sequence(1, size({words}) - {length - 1}), i -> "
        f"shiftleft(shiftright(xxhash64(slice({words}, i, {length})), {PLACE_BITS}), {PLACE_BITS}) + i)"
    )


def _kept(words: str, length: int) -> str:
    """SQL for the hashes that stand for a text, none where it has too few words.

    For ``WINDOW`` the smallest of every 9 neighbouring hashes of 5 words, else the hashes of
    all runs of ``length`` words.
    """
    if length < WINDOW:
        return f"if(size({words}) >= {length}, {_hashed_runs(words, length)}, array())"
    least = ", ".join(f"grams[i + {j}]" for j in range(NEIGHBOURS))
    return f"if(size(grams) > 0, array_distinct(transform(sequence(0, size(grams) - {NEIGHBOURS}), i -> least({least}))), array())"


def fingerprints(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """``key``, ``n_words`` and, for every window length, the kept hashes of ``words``."""
    grams = F.expr(f"if(size(words) >= {WINDOW}, {_hashed_runs('words', GRAM)}, array())").alias("grams")
    return rows.select("key", "words", grams).select(
        "key", F.size("words").cast("long").alias("n_words"), *[F.expr(_kept("words", n)).cast("array<bigint>").alias(f"kept_{n}") for n in lengths]
    )


def _by_place(rows: DataFrame, length: int) -> DataFrame:
    """One row for each kept hash: ``key``, ``gram`` and ``place`` (words from 1)."""
    placed = rows.select("key", F.explode(f"kept_{length}").alias("kept"))
    return placed.select("key", F.shiftright("kept", PLACE_BITS).alias("gram"), F.expr(f"cast(kept & {(1 << PLACE_BITS) - 1} as int)").alias("place"))


def _document_key() -> Column:
    """The document's id with a digest of its text, since ids may repeat."""
    return F.struct("doc_id", row_key(F.col("text")).alias("digest"))


def _windows(place: Column, length: Column) -> Column:
    return F.struct(place.cast("int").alias("start"), length.cast("int").alias("length"))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Places in ``documents`` (``key``, ``text``) where windows of ``benchmark`` items stand.

    Returns two tables. The first has ``key`` and ``n_words`` of every document. The second
    has a row for each document with hits: ``key``, ``n_hit`` (words inside any occurrence)
    and ``item_ids`` (sorted as strings). Documents with the same key must be equal.

    The fingerprints of both sides are stored first, so texts are hashed once only.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("key"), alphanumeric_words(F.col("text")).alias("words")).where("size(words) > 0")
    lengths = [WINDOW, *(r[0] for r in items.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect())]
    marked = stored(fingerprints(documents.select("key", alphanumeric_words(F.col("text")).alias("words")), lengths), "document_fingerprints")
    item_marks = stored(fingerprints(items, lengths), "benchmark_fingerprints")

    found = None
    for length in lengths:
        of_length = item_marks.where(F.col("n_words") >= WINDOW if length == WINDOW else F.col("n_words") == length)
        matched = _by_place(marked, length).join(_by_place(of_length, length).select("gram").distinct(), "gram", "left_semi")
        first = F.greatest(F.lit(1), F.col("place") - (NEIGHBOURS - 1)) if length == WINDOW else F.col("place")
        windows = matched.select("key", F.explode(F.sequence(first, F.col("place"))).alias("start"))
        windows = windows.select("key", _windows(F.col("start"), F.lit(length)).alias("window"))
        found = windows if found is None else found.unionByName(windows)

    to_compare = found.groupBy("key").agg(F.collect_set("window").alias("windows"))
    compared = (
        documents.select("key", "text")
        .join(to_compare, "key")
        .select("key", alphanumeric_words(F.col("text")).alias("words"), F.explode("windows").alias("window"))
        .where("window.start + window.length - 1 <= size(words)")
        .select("key", "window", F.expr("slice(words, window.start, window.length)").alias("run"))
    )
    item_runs = items.select(
        F.col("key").alias("item_id"),
        F.explode(F.expr(f"transform(sequence(1, greatest(1, size(words) - {WINDOW - 1})), i -> slice(words, i, {WINDOW}))")).alias("run"),
    ).distinct()
    hits = compared.withColumn("hash", F.xxhash64("run")).join(item_runs.withColumn("hash", F.xxhash64("run")), ["hash", "run"])
    hit_words = F.expr("size(array_distinct(flatten(transform(windows, w -> sequence(w.start, w.start + w.length - 1)))))")
    hit = (
        hits.groupBy("key")
        .agg(F.collect_set("window").alias("windows"), F.collect_set("item_id").alias("items"))
        .select("key", hit_words.cast("long").alias("n_hit"), F.array_sort("items").alias("item_ids"))
    )
    return marked.select("key", "n_words"), hit


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document (``doc_id``, ``text``) stands in ``benchmark`` items.

    Returns a row a document: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``item_ids``
    and ``contaminated``, which is true if hit words make up a twentieth or more. Null and
    wordless texts have no words and no hits. An empty benchmark hits nothing.
    """
    keyed = documents.select("doc_id", "text", _document_key().alias("key"))
    counted, hits = benchmark_hits(keyed.select("key", "text"), benchmark)
    found = counted.join(hits, "key", "left").select(
        F.col("key.doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
    hit = (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    return found.withColumn("n_items", F.size("item_ids").cast("long")).withColumn("contaminated", hit)


def run_benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """``contamination`` of every document, with the items' ids as a digest."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    digest = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that benchmark items don't contaminate, with their columns as they came."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    with passing_tables(spark):
        counted, hits = benchmark_hits(docs.select(_document_key().alias("key"), "text"), benchmark)
        worst = counted.join(hits, "key").where("20 * n_hit >= n_words").select(F.col("key").alias("contaminated_key")).distinct()
        worst = stored(worst, "contaminated_documents", lasting=True)
    return docs.join(worst, _document_key().eqNullSafe(F.col("contaminated_key")), "left_anti")
