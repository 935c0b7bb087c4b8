"""Ranked lexical search that scores equal bags of words once.

Seen through the words of the searched items, many documents are equal: copies, and texts
that differ only in words no item holds. Documents are therefore reduced to a bag, how often
each item word occurs, and a length factor. Those that agree in both form a class. Each
class is scored once, and its members take its score in ascending order of their ids.

Items are searched in blocks, so that what tasks know about the items stays bounded.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from civitas.llm.ranking import best_per_group
from civitas.llm.storage import stored
from civitas.llm.text import alphanumeric_words

#: Words of a block of items, in expectation and counted per item. One item is never split.
BLOCK_WORDS = 500_000
#: Pairs of a class and an item that a task scores at once.
PAIRS_AT_ONCE = 250_000

_WORD_BYTES = (string.digits + string.ascii_lowercase).encode() + bytes(range(0x80, 0x100))
#: Turns A-Z into lower case and every byte outside words into a space.
_TO_WORDS = bytes(b if b in _WORD_BYTES else ord(chr(b).lower()) if chr(b) in string.ascii_uppercase else 0x20 for b in range(256))


def term_bags(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the count of all words, and number and count of each known word.

    ``numbers`` maps known words to their numbers. Documents without words are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = bytes(text.as_buffer()).translate(_TO_WORDS).split()
                if words:
                    known = Counter(map(numbers.get, words))
                    known.pop(None, None)
                    terms = sorted(known)
                    rows.append((doc_id, len(words), terms, [known[t] for t in terms]))
            columns = zip(*rows) if rows else ((), (), (), ())
            types = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n_words", "terms", "counts"])

    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(count, "doc_id long, n_words long, terms array<int>, counts array<long>")


def _classes(bags: DataFrame, n_documents: int, n_words: int, keep: int) -> DataFrame:
    """Documents with the same bag and length factor, as one row with their ``keep`` least ids.

    Classes are told apart by a hash first and then by their full contents.
    """
    factor = F.expr(f"10L + (90L * n_words * {n_documents}L) div {n_words}L").alias("factor")
    bags = bags.where("size(terms) > 0").select("doc_id", factor, "terms", "counts")
    contents = ["digest", "factor", "terms", "counts"]
    by_id = Window.partitionBy(*contents).orderBy("doc_id")
    members = bags.withColumn("digest", F.xxhash64("factor", "terms", "counts")).withColumn("place", F.row_number().over(by_id))
    return members.where(F.col("place") <= keep).groupBy(*contents).agg(F.array_sort(F.collect_list("doc_id")).alias("doc_ids"))


class _Scorer:
    """Scores classes against a block of items and keeps each item's best ones."""

    def __init__(self, item_terms: list[list[int]], weights: np.ndarray, keep: int):
        item = np.repeat(np.arange(len(item_terms)), [len(t) for t in item_terms])
        term = np.concatenate([np.array(t, np.int64) for t in item_terms])
        self.items_of_terms = item[np.argsort(term, kind="stable")]
        self.first_item = np.r_[0, np.cumsum(np.bincount(term, minlength=weights.size))]
        self.n_items, self.weights, self.keep = len(item_terms), weights, keep

    def scores(self, factor: np.ndarray, size: np.ndarray, term: np.ndarray, count: np.ndarray) -> np.ndarray:
        """One row a class and one column an item. Sums stay below 2**53 and so are exact."""
        share = self.weights[term] * ((1_000_000_000 * count) // (1000 * count + 8 * np.repeat(factor, size)))
        holders = self.first_item[term + 1] - self.first_item[term]
        row = np.repeat(np.repeat(np.arange(size.size), size), holders)
        place = np.arange(holders.sum()) + np.repeat(self.first_item[term] - np.cumsum(holders) + holders, holders)
        cell = row * self.n_items + self.items_of_terms[place]
        return np.bincount(cell, np.repeat(share, holders), size.size * self.n_items).astype(np.int64).reshape(size.size, -1)

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``item`` (its place), ``score`` and ``doc_ids`` of each item's best classes of a partition."""
        best = None
        for batch in batches:
            size = batch["terms"].value_lengths().to_numpy().astype(np.int64)
            end = np.cumsum(size)
            terms, counts = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
            factor, first_ids = batch["factor"].to_numpy(), batch["doc_ids"].flatten().to_numpy()[np.r_[0, np.cumsum(batch["doc_ids"].value_lengths())[:-1]]]
            step = max(1, PAIRS_AT_ONCE // self.n_items)
            for start in range(0, batch.num_rows, step):
                some = slice(start, start + step)
                words = slice(end[start] - size[start], end[some][-1])
                score = self.scores(factor[some], size[some], terms[words], counts[words])
                row, item = np.nonzero(score)
                top = best_per_group(item, score[row, item], first_ids[some][row], self.keep)
                row, item = row[top], item[top]
                found = pa.table({"item": item, "score": score[row, item], "first_id": first_ids[some][row], "doc_ids": batch["doc_ids"].take(pa.array(start + row))})
                best = self._merged(best, found)
        if best is not None:
            yield from best.select(["item", "score", "doc_ids"]).combine_chunks().to_batches()

    def _merged(self, best: pa.Table | None, found: pa.Table) -> pa.Table:
        if best is None:
            return found
        both = pa.concat_tables([best, found])
        columns = [both[name].to_numpy() for name in ("item", "score", "first_id")]
        return both.take(pa.array(best_per_group(*columns, self.keep)))


def _search_block(documents: DataFrame, items: list, keep: int) -> DataFrame:
    """Each item's best documents as ``item`` (its place in ``items``), ``rank``, ``doc_id``, ``score``."""
    words = sorted({word for item in items for word in item.words})
    numbers = {word: i for i, word in enumerate(words)}
    bags = stored(term_bags(documents, {word.encode(): i for word, i in numbers.items()}), "term_bags")
    total = bags.agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("n_words"), F.lit(0)).alias("words")).first()
    holding = np.zeros(len(words), np.int64)
    for term, n in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    scorer = _Scorer([[numbers[word] for word in item.words] for item in items], weights, keep)
    best = _classes(bags, total.documents, max(1, total.words), keep).mapInArrow(scorer.best, "item long, score long, doc_ids array<long>")
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    members = best.select("item", "score", F.explode("doc_ids").alias("doc_id"))
    return members.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= keep)


def ranked_search(documents: DataFrame, items: DataFrame, keep: int = 10) -> DataFrame:
    """The ``keep`` documents (``doc_id``, ``text``) that fit each of ``items`` (``item_id``, ``text``) best.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case. A
    rare word weighs more, further occurrences in a document add less and less, and long
    documents are marked down. All arithmetic is on whole numbers, so ties are exact; they
    rank by ascending ``doc_id``. Documents without any word of an item are not returned.

    Returns ``item_id, rank, doc_id, score``. Null and empty texts have no words. Rows that
    share an ``item_id`` are one item; rows that share a ``doc_id`` are documents of their
    own. Rows with a null id take no part. Without items or documents there are no rows.
    """
    words = items.where("item_id is not null").select("item_id", F.explode(alphanumeric_words(F.col("text"))).alias("word"))
    words = stored(words.groupBy("item_id").agg(F.array_sort(F.collect_set("word")).alias("words")), "item_words")
    blocks = 1 + (words.agg(F.sum(F.size("words"))).first()[0] or 0) // BLOCK_WORDS
    id_type = items.schema["item_id"].dataType
    found = []
    for block in range(blocks):
        some = words.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if some:
            found.append(_named(_search_block(documents, some, keep), [item.item_id for item in some], id_type))
    if not found:
        return words.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    union = found[0]
    for more in found[1:]:
        union = union.unionByName(more)
    return union


def _named(found: DataFrame, item_ids: list, id_type) -> DataFrame:
    """Replace the items' places by their ids."""
    ids = pa.table({"item": pa.array(range(len(item_ids)), pa.int64()), "item_id": pa.array(item_ids, to_arrow_type(id_type))})
    names = found.sparkSession.createDataFrame(ids)
    return found.join(names, "item").select("item_id", "rank", "doc_id", "score")


def run_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
