"""Hard negatives for contrastive training: unlike rows that score close below the positives.

An anchor's positives are its best rows of the same label. A row of another label is a hard
negative of a positive if its score lies between two shares of the positive's score. The
windows of one anchor's positives overlap, so searching each on its own would rank the same
rows many times. Instead, the windows' upper limits cut the scores into slots. Tasks keep the
best few rows of every slot; the best rows below an upper limit are then found by merging the
slots from that limit downwards.

Every anchor is compared with every row. Both are dealt into blocks of bounded size, and each
pair of blocks is one group of work, scored as a product of two matrices.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.llm.ranking import best_per_group
from civitas.llm.storage import stored

#: Rows of a block, in expectation.
BLOCK_ROWS = 4096
#: Anchors scored at once inside a task, which bounds the matrix of scores.
ANCHORS_AT_ONCE = 512
#: Components are whole multiples of 1 / STEPS after rounding down.
STEPS = 256.0
#: Below this bound, sums of whole numbers are exact in double precision.
EXACT = 2.0**53

FOUND = "anchor_id long, slot int, vec_id long, score long"


def _usable(rows: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector of finite components only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy().astype(np.int64)
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(STEPS * values)
    return out


def _once(table: pa.Table) -> pa.Table:
    """Rows in order of their ids; of rows that share an id, the least by label and vector stays."""
    ids = table["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    if np.unique(ids).size < ids.size:
        labels, vectors = table["label"].to_pylist(), table["embedding"].to_pylist()
        order = np.array(sorted(range(ids.size), key=lambda i: (ids[i], labels[i], vectors[i])))
        order = order[np.r_[True, np.diff(ids[order]) != 0]]
    return table.take(pa.array(order))


def _products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    bound = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * max(1, rows.shape[1])
    if bound < EXACT:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def _search(slots_of: Callable[[np.ndarray, np.ndarray, pa.Table], np.ndarray], keep: int):
    """The work on one pair of blocks: the best ``keep`` rows of every anchor's slots.

    ``slots_of`` takes scores, whether labels are equal, and the anchors; it returns each
    pair's slot, -1 for pairs that don't count.
    """

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            anchors, rows = _once(anchors), _once(rows)
            width = max(pc.max(pc.list_value_length(t["embedding"])).as_py() for t in (anchors, rows))
            row_matrix, row_ids, row_labels = _matrix(rows["embedding"], width), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for start in range(0, anchors.num_rows, ANCHORS_AT_ONCE):
                some = anchors.slice(start, ANCHORS_AT_ONCE)
                ids = some["vec_id"].to_numpy()
                score = _products(_matrix(some["embedding"], width), row_matrix)
                slot = slots_of(score, some["label"].to_numpy()[:, None] == row_labels, some)
                slot[ids[:, None] == row_ids] = -1
                a, r = np.nonzero(slot >= 0)
                slot, score = slot[a, r].astype(np.int64), score[a, r]
                best = best_per_group(a * (slot.max(initial=0) + 1) + slot, score, row_ids[r], keep)
                found.append((ids[a[best]], slot[best].astype(np.int32), row_ids[r[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, t) for t in ("i8", "i4", "i8", "i8")]
        return pa.table(dict(zip(["anchor_id", "slot", "vec_id", "score"], columns)))

    return search


def _best_of_slots(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], search: Callable, keep: int) -> DataFrame:
    """Run ``search`` on every pair of blocks and keep the best rows of each anchor's slots."""
    anchor_blocks, row_blocks = blocks

    def dealt(table: DataFrame, own: int, others: int, own_first: bool) -> DataFrame:
        mine, other = F.pmod(F.xxhash64("vec_id"), F.lit(own)), F.explode(F.expr(f"sequence(0L, {others - 1}L)"))
        pair = (mine.alias("a"), other.alias("r")) if own_first else (other.alias("a"), mine.alias("r"))
        return table.select("*", *pair)

    left = dealt(anchors, anchor_blocks, row_blocks, True).groupBy("a", "r")
    right = dealt(rows, row_blocks, anchor_blocks, False).groupBy("a", "r")
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return left.cogroup(right).applyInArrow(search, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)


def _same_label(score: np.ndarray, same: np.ndarray, anchors: pa.Table) -> np.ndarray:
    return np.where(same, 0, -1)


def _slots_of_limits(score: np.ndarray, same: np.ndarray, anchors: pa.Table) -> np.ndarray:
    """The slot of each score: how many of the anchor's upper limits lie below it.

    ``limits`` holds an anchor's upper limits from high to low. Scores above the highest
    or below ``least`` are in no window.
    """
    limits = _padded(anchors["limits"])
    slot = np.full(score.shape, -1, np.int32)
    for place in range(limits.shape[1]):
        slot[score <= limits[:, place, None]] = place
    slot[same | (score < anchors["least"].to_numpy()[:, None])] = -1
    return slot


def _padded(lists: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    out = np.full((len(lengths), lengths.max(initial=0)), np.iinfo(np.int64).min)
    out[np.arange(out.shape[1]) < lengths[:, None]] = pc.list_flatten(lists).to_numpy()
    return out


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives of every anchor and positive among ``vectors`` (``vec_id``, ``embedding``, ``label``).

    ``is_anchor`` is an SQL condition on ``vec_id``. Components are rounded down to whole
    multiples of 1/256 and scores are inner products of those multiples, so ties are exact;
    among equal scores, smaller ids come first. Each anchor's ``positives`` best other rows of
    its label are its positives. For each of them, the ``negatives`` best rows of other
    labels are returned whose scores lie between the two percentages of the positive's score.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Rows with a null id, label or vector, or with a null or non-finite component take no part.
    A shorter vector counts as filled up with zeros. Of rows that share an id, the least by
    label and vector counts. Positives with a negative score have no negatives, and an
    empty table gives no rows.
    """
    low, high = window
    rows = _usable(vectors.select("vec_id", "embedding", "label"))
    anchors = rows.where(is_anchor)
    sizes = rows.agg(F.count_if(F.expr(is_anchor)).alias("anchors"), F.count(F.lit(1)).alias("rows")).first()
    blocks = tuple(1 + n // BLOCK_ROWS for n in sizes)

    same = stored(_best_of_slots(anchors, rows, blocks, _search(_same_label, positives), positives), "positives")
    same = same.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).where("positive_score >= 0")
    limit = F.expr(f"{high} * positive_score div 100")
    wanted = same.groupBy("anchor_id").agg(
        F.reverse(F.array_sort(F.collect_set(limit))).alias("limits"), F.min(F.expr(f"({low} * positive_score + 99) div 100")).alias("least")
    )
    searching = anchors.join(wanted.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    searching = searching.toDF(*searching.columns)
    slots = _best_of_slots(searching, rows, blocks, _search(_slots_of_limits, negatives), negatives)

    # At most `positives` slots with `negatives` rows each, from high to low scores.
    by_score = F.expr("array_sort(collect_list(struct(-score as below, vec_id, score)))")
    merged = slots.groupBy("anchor_id").agg(by_score.alias("found"))
    under = F.expr(f"slice(filter(found, n -> n.score <= {high} * positive_score div 100), 1, {negatives})")
    fitting = F.expr(f"filter(under, n -> 100 * n.score >= {low} * positive_score)")
    return (
        same.join(merged, "anchor_id")
        .select("anchor_id", "positive_id", "positive_score", under.alias("under"))
        .select("anchor_id", "positive_id", "positive_score", F.posexplode(fitting).alias("place", "negative"))
        .select(
            "anchor_id",
            "positive_id",
            (F.col("place") + 1).alias("rank"),
            F.col("negative.vec_id").alias("negative_id"),
            "positive_score",
            F.col("negative.score").alias("negative_score"),
        )
    )


def run_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every 50th row; every 7th row first moves on to the next of ten labels."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), "vec_id % 50 = 0")
