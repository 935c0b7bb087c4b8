"""Removal of passages that already stand earlier in a corpus, found in sorted suffixes.

A byte goes if some ``length`` bytes around it also start earlier in the corpus. Sorting all
suffixes of a large corpus in one place is impossible, so texts are first cut into
short pieces that can be sorted apart:

1. Every window of ``length`` bytes names the least hash among its runs of ``gram`` bytes.
   Neighbouring windows that name the same run make up a piece. Equal windows name equal
   hashes, so they lie in pieces of one group.
2. Groups of one piece hold nothing repeated. Of equal pieces the first one stays, and all
   later ones are repeats as a whole.
3. The different pieces of a group may still share windows. Their suffixes are sorted by
   inserting one symbol of every piece at a time, from the last to the first, into the
   collection's Burrows-Wheeler transform, with the lengths of common prefixes kept up to
   date. Suffixes with ``length`` bytes in common then lie side by side.
4. Groups with very many different pieces, such as the edges of a widely copied passage, are
   compared window by window through a shuffle instead, so no task holds a large group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.storage import stored
from civitas.llm.text import row_key

#: Pieces sorted together, in expectation.
PIECES_AT_ONCE = 1024
#: Groups with more different pieces are compared window by window.
MOST_PIECES = 1000
#: Windows that a task hashes at once.
WINDOWS_AT_ONCE = 1 << 17
#: Precedes the first symbol of a piece; no UTF-8 text holds this byte.
END = 0xFF

PLACE = "doc_id long, digest long, start int, size int"
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(29))) * _SPREAD


#: One odd number for every byte.
_OF_BYTE = _mix(_mix(np.arange(1, 257, dtype=np.uint64) * _SPREAD)) | np.uint64(1)


def gram_length(length: int) -> int:
    """The greatest power of two that is at most a third of ``length``."""
    return 1 << ((length // 3).bit_length() - 1)


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    hashes, done = _OF_BYTE[data], 1
    while done < gram:
        hashes = hashes[:-done] * _OF_BYTE[done] + hashes[done:]
        done *= 2
    return _mix(hashes)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least of every ``width`` neighbouring values first stands.

    Values are compared by their high bits. The low ones hold the place, so of equal values
    the first one wins.
    """
    low = np.uint64((1 << values.size.bit_length()) - 1)
    least, done = (values & ~low) | np.arange(values.size, dtype=np.uint64), 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[step:], least[:-step])
        done += step
    return (least & low).astype(np.int64)


def cut(data: np.ndarray, inside: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Pieces of ``data``: first window, number of windows, group and hash of the contents.

    ``inside`` tells for every window whether it lies within one text.
    """
    gram = gram_length(length)
    hashes = _gram_hashes(data, gram)
    place = _least(hashes, length - gram + 1)
    changes = np.r_[True, place[1:] != place[:-1]]
    first = np.flatnonzero(inside & (changes | ~np.r_[False, inside[:-1]]))
    last = np.flatnonzero(inside & (np.r_[changes[1:], True] | ~np.r_[inside[1:], False]))
    size = last - first + 1
    end = last + length - gram
    contents = _mix(size.astype(np.uint64))
    for offset in range(0, 2 * length - gram, gram):
        contents = _mix(contents) + hashes[np.minimum(first + offset, end)]
    return first, size, hashes[place[first]], _mix(contents)


def _pieces_of(length: int):
    """Cut all texts of a batch, many at once and in steps of bounded size."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [bytes(text.as_buffer()) for text in batch["text"]]
            digest = np.array([zlib.crc32(text) for text in texts], np.int64)
            starts = np.r_[0, np.cumsum([len(text) for text in texts])].astype(np.int64)
            data = np.frombuffer(b"".join(texts), np.uint8)
            long_enough = np.diff(starts) >= length
            edges = np.zeros(data.size + 1, np.int8)
            edges[starts[:-1][long_enough]] += 1
            edges[starts[1:][long_enough] - length + 1] -= 1
            inside = np.cumsum(edges, dtype=np.int8).astype(bool)
            for begin in range(0, data.size - length + 1, WINDOWS_AT_ONCE):
                end = min(begin + WINDOWS_AT_ONCE, data.size - length + 1)
                first, size, group, contents = cut(data[begin : end + length - 1], inside[begin:end], length)
                text = np.searchsorted(starts, first + begin, "right") - 1
                columns = {
                    "doc_id": batch["doc_id"].take(pa.array(text)),
                    "digest": digest[text],
                    "start": (first + begin - starts[text]).astype(np.int32),
                    "size": size.astype(np.int32),
                    "piece_group": group.view(np.int64),
                    "contents": contents.view(np.int64),
                }
                yield pa.RecordBatch.from_pydict({name: pa.array(c) if isinstance(c, np.ndarray) else c for name, c in columns.items()})

    return pieces


def sort_suffixes(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of ``pieces`` in order: their piece, their length, and the length of
    the prefix in common with the one before.

    Every round puts one more symbol in front of every piece's last inserted suffix. The
    place of the longer suffix follows from counting symbols in the transform, as the order
    of suffixes with the same first symbol is that of their remainders.
    """
    sizes = np.array([len(piece) for piece in pieces], np.int64)
    count, most = len(pieces), int(sizes.max(initial=0))
    columns = np.full((most + 1, count), END, np.uint8)
    for i, piece in enumerate(pieces):
        columns[: len(piece), i] = np.frombuffer(piece, np.uint8)[::-1]
    before = columns[0].copy()
    common = np.zeros(count, np.int16)
    at = np.arange(count)
    for done in range(1, most + 1):
        growing = np.flatnonzero(sizes >= done)
        grows = np.zeros(before.size, bool)
        grows[at[growing]] = True
        order = np.argsort(before, kind="stable")
        place = np.flatnonzero(grows[order])
        old = order[place]
        by_place = np.argsort(at[growing])
        growing = growing[by_place[np.searchsorted(at[growing], old, sorter=by_place)]]
        previous = np.where(place > 0, order[place - 1], -1)
        following = np.where(place + 1 < order.size, order[np.minimum(place + 1, order.size - 1)], -1)
        padded = np.append(common, common[:1])
        shared_before = _least_between(padded, previous, old, before)
        shared_after = _least_between(padded, old, following, before)

        new = count + place
        total = before.size + growing.size
        kept = np.ones(total, bool)
        kept[new] = False
        arrays = []
        for values, added in ((before, columns[done][growing]), (common, shared_before)):
            longer = np.empty(total, values.dtype)
            longer[kept], longer[new] = values, added
            arrays.append(longer)
        before, common = arrays
        has_next = new + 1 < total
        common[new[has_next] + 1] = shared_after[has_next]
        at[growing] = new
    return *_named_suffixes(before, sizes), common


def _named_suffixes(before: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece and length of every suffix, read from the finished transform.

    The empty suffixes stand first, in order of their pieces. From each of them the
    transform leads to the suffix that is one symbol longer.
    """
    longer = np.empty(before.size, np.int64)
    longer[np.argsort(before, kind="stable")] = np.arange(before.size) + sizes.size
    piece, size = np.empty(before.size, np.int64), np.empty(before.size, np.int64)
    pieces = place = np.arange(sizes.size)
    for length in range(int(sizes.max(initial=0)) + 1):
        piece[place], size[place] = pieces, length
        grows = sizes[pieces] > length
        pieces, place = pieces[grows], longer[place[grows]]
    return piece, size


def _least_between(common: np.ndarray, lower: np.ndarray, upper: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Prefix that two suffixes share once the same symbol stands in front of both, else 0."""
    alike = np.flatnonzero((lower >= 0) & (upper >= 0) & (before[lower] == before[upper]))
    alike = alike[np.argsort(upper[alike])]
    out = np.zeros(lower.size, common.dtype)
    if alike.size:
        ends = np.stack([lower[alike] + 1, upper[alike] + 1], axis=1).ravel()
        out[alike] = 1 + np.minimum.reduceat(common, ends)[::2]
    return out


def _compare(length: int):
    """The work on some whole groups: windows of pieces that also start earlier, as spans."""

    def compare(table: pa.Table) -> pa.Table:
        doc_id, digest, start = (table[name].to_numpy() for name in ("doc_id", "digest", "start"))
        text = np.unique(np.stack([doc_id, digest]), axis=1, return_inverse=True)[1].ravel()
        pieces = table["piece"].to_pylist()
        sizes = np.array([len(piece) for piece in pieces])
        piece, size, common = sort_suffixes(pieces)
        run = np.cumsum(common < length)
        whole = size >= length
        piece, offset, run = piece[whole], (sizes[piece] - size)[whole], run[whole]
        place = (text[piece].astype(np.int64) << 32) + start[piece] + offset
        runs = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
        first = np.repeat(np.minimum.reduceat(place, runs), np.diff(np.r_[runs, run.size]))
        repeat = place > first
        order = np.lexsort((offset[repeat], piece[repeat]))
        piece, offset = piece[repeat][order], offset[repeat][order]
        joined = (piece[1:] == piece[:-1]) & (offset[1:] == offset[:-1] + 1)
        begins, ends = np.r_[True, ~joined][: piece.size], np.r_[~joined, True][: piece.size]
        owner = piece[begins]
        begin, end = start[owner] + offset[begins], start[owner] + offset[ends] + length
        return pa.table({"doc_id": doc_id[owner], "digest": digest[owner], "begin": begin.astype(np.int32), "end": end.astype(np.int32)})

    return compare


def _texts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a ``digest`` that tells texts of the same id apart."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.crc32(text.cast("binary")).alias("digest"))


def _slices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted pieces of each text."""
    rows = []
    for batch in batches:
        for doc_id, digest, text, wanted in zip(*(batch[name] for name in ("doc_id", "digest", "text", "wanted"))):
            data, key = bytes(text.as_buffer()), {"doc_id": doc_id.as_py(), "digest": digest.as_py()}
            rows += [{**piece, **key, "piece": data[piece["start"] : piece["start"] + piece["size"] + length - 1]} for piece in wanted.as_py()]
            if len(rows) >= PIECES_AT_ONCE:
                yield pa.RecordBatch.from_pylist(rows, _SLICES)
                rows = []
    yield pa.RecordBatch.from_pylist(rows, _SLICES)


_SLICES = pa.schema(
    [("doc_id", pa.int64()), ("digest", pa.int64()), ("start", pa.int32()), ("size", pa.int32()), ("piece_group", pa.int64()), ("pieces", pa.int64()), ("piece", pa.binary())]
)


def repeated_spans(documents: DataFrame, length: int = 100) -> DataFrame:
    """Where texts of ``documents`` (``doc_id``, ``text``) repeat ``length`` bytes from earlier.

    Earlier means a smaller ``doc_id`` or an earlier start in the same text. Returns
    ``doc_id``, the CRC-32 of the text as ``digest``, and ``spans``: pairs of ``begin`` and
    ``end`` in bytes, which may overlap. Texts that repeat nothing are left out.
    """
    texts = _texts(documents)
    marks = texts.select("doc_id", "text").mapInArrow(_pieces_of(length), f"{PLACE}, piece_group long, contents long")
    # Stored on their own, so that the join may broadcast the groups or split a large one.
    shared = stored(marks.groupBy("piece_group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("piece_group"), "shared_groups")
    pieces = stored(marks.join(shared, "piece_group"), "repeated_pieces")

    place = F.struct("doc_id", "digest", "start")
    firsts = pieces.groupBy("piece_group", "contents").agg(F.min(F.struct("doc_id", "digest", "start", "size")).alias("first"))
    firsts = stored(firsts, "first_pieces")
    copies = pieces.join(firsts, ["piece_group", "contents"]).where(place > F.struct("first.doc_id", "first.digest", "first.start"))
    spans = copies.select("doc_id", "digest", F.col("start").alias("begin"), F.expr(f"start + size + {length - 1}").alias("end"))

    different = stored(firsts.groupBy("piece_group").agg(F.count(F.lit(1)).alias("pieces")).where("pieces > 1"), "groups_to_compare")
    wanted = firsts.join(different, "piece_group").select("first.*", "piece_group", "pieces")
    wanted = wanted.groupBy("doc_id", "digest").agg(F.collect_list(F.struct("start", "size", "piece_group", "pieces")).alias("wanted"))
    wanted = stored(wanted, "pieces_to_compare")
    slices = texts.join(wanted, ["doc_id", "digest"]).mapInArrow(lambda batches: _slices(batches, length), f"{PLACE}, piece_group long, pieces long, piece binary")
    slices = stored(slices, "compared_pieces")

    few = slices.where(F.col("pieces") <= MOST_PIECES)
    buckets = 1 + few.count() // PIECES_AT_ONCE
    sorted_apart = few.groupBy(F.pmod("piece_group", F.lit(buckets)).alias("bucket")).applyInArrow(_compare(length), "doc_id long, digest long, begin int, end int")
    by_window = _repeated_windows(slices.where(F.col("pieces") > MOST_PIECES), length)
    spans = spans.unionByName(sorted_apart).unionByName(by_window)
    return spans.groupBy("doc_id", "digest").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def _repeated_windows(slices: DataFrame, length: int) -> DataFrame:
    """Windows of the pieces in ``slices`` that also start earlier, one span each."""
    window = F.explode(F.expr(f"transform(sequence(0, size - 1), i -> struct(start + i as begin, substring(piece, i + 1, {length}) as bytes))"))
    windows = slices.select("doc_id", "digest", window.alias("window"))
    windows = windows.select("doc_id", "digest", "window.begin", row_key(F.col("window.bytes")).alias("key"))
    first = windows.groupBy("key").agg(F.min(F.struct("doc_id", "digest", "begin")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = windows.join(first, "key").where(F.struct("doc_id", "digest", "begin") > F.col("first"))
    return later.select("doc_id", "digest", "begin", (F.col("begin") + length).alias("end"))


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text, and how many separate runs of bytes went."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
            data, kept, end, runs = bytes(text.as_buffer()), [], 0, 0
            for span in sorted(spans or [], key=lambda s: s["begin"]):
                if span["begin"] > end or not runs:
                    kept.append(data[end : span["begin"]])
                    runs += 1
                end = max(end, span["end"])
            rows.append((b"".join([*kept, data[end:]]), runs))
        kept, runs = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(text.as_buffer()) for text in batch["text"]], pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_spans", "kept"],
        )


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Texts of ``documents`` (``doc_id``, ``text``) without what they repeat from earlier ones.

    Every byte goes that is covered by ``length`` bytes which also start earlier: in a
    document with a smaller ``doc_id``, or earlier in the same text. Matches are judged on the
    texts as they came and may overlap; none crosses from one document into the next.

    Returns ``doc_id``, ``n_bytes``, ``n_spans`` (separate runs that went) and ``kept``, the
    remaining UTF-8 bytes, which may start or end inside a character. A null text is empty.
    Equal rows count as one document and keep the same; different texts of one ``doc_id`` are
    ordered by their CRC-32. A null ``doc_id`` comes first.
    """
    spans = stored(repeated_spans(documents, length), "repeated_spans")
    texts = _texts(documents)
    same = texts["doc_id"].eqNullSafe(spans["doc_id"]) & (texts["digest"] == spans["digest"])
    return texts.join(spans, same, "left").select(texts["doc_id"], "text", "spans").mapInArrow(_without_spans, "doc_id long, n_bytes long, n_spans long, kept binary")


def run_repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """``remove_repeats`` of every document, with the rest of each text as a digest."""
    left = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.col("n_bytes") - F.length("kept")
    return left.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
