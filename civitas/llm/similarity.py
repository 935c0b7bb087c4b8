"""Near-duplicate documents: groups of texts whose word shingles have a Jaccard similarity of 0.8.

Two texts are linked when the sets of their 5-word shingles share at least 80 % of their
union; groups are the connected components. Links are searched as an exact prefix join:

1. Texts with equal sets are one node from here on.
2. Each set is sorted by estimated frequency, rare shingles first. Two linked sets share a
   shingle among their first fifth. A set whose first fifth holds frequent shingles gets a
   longer prefix and asks for as many more shared shingles in return: the length is the one
   with the least estimated cost of comparing.
3. Shingles of few texts yield all pairs of them. For a shingle of many texts, every text is
   first paired with the one in which the shingle comes earliest and with its neighbours in
   that order.
4. A small sketch of each set tells how many shingles two sets differ in at least. It rules
   out most candidates. The others are compared by their whole sets, first one pair a text,
   then those whose texts are still in different groups.
5. Texts of a shingle of many texts that are still in different groups are compared pair by
   pair by their sketches. If they are too many for that, they are measured against one text
   at the centre of the largest group. Two of them can only be linked if they share a rare
   shingle that the centre lacks, or if both lie almost wholly inside the centre. Either way
   no link is lost, while large groups never yield all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.storage import passing_tables, small_batches, stored, stored_compactly
from civitas.llm.text import WHITE_SPACE, lower_ascii, words_between

SHINGLE = 5
NEIGHBOURS = 8
LONGEST_EXTENSION = 8
COMPARING_COST = 50
COUNTED_AT_ONCE = 4_000_000
LEAST_LOCAL_COUNT = 4
MET_AT_ONCE = 4_000
POWERS = np.array([6364136223846793005, 1442695040888963407, 3202034522624059733, 3935559000370003845, 2862933555777941757], np.uint64)


def shared_shingles(left, right):
    """How many shingles two sets of these sizes must share to be linked."""
    return (4 * (left + right) + 8) // 9


def similar(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether two sets share at least 80 % of their union."""
    both = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * both >= 80 * (len(left) + len(right) - both)


def shingle_set(word_hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct shingles of a text; one for the whole text if it is shorter."""
    words = word_hashes.astype(np.int64).view(np.uint64)
    length = min(SHINGLE, len(words))
    if not length:
        return np.empty(0, np.int64)
    places = len(words) - length + 1
    mixed = np.full(places, length, np.uint64)
    for i in range(length):
        mixed = (mixed ^ words[i : i + places]) * POWERS[i]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def parity_sketch(found: np.ndarray) -> bytes:
    """Whether each slot holds an odd number of the set's shingles, as bits.

    There are at least as many slots as shingles, by a power of two.
    """
    slots = max(64, 1 << (len(found) - 1).bit_length())
    return np.packbits(np.bincount(found & (slots - 1), minlength=slots).astype(np.uint8) & 1).tobytes()


def folded(sketch: bytes, size: int) -> np.ndarray:
    """A sketch as it would be with only ``size`` bytes, in 64-bit numbers."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, size // 8), axis=0)


def may_link(left: np.ndarray, right: np.ndarray, n, m):
    """Whether sets of ``n`` and ``m`` shingles may be linked; each odd slot of the two sketches is a difference."""
    differences = np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)
    return differences <= n + m - 2 * shared_shingles(n, m)


def _hashed(documents: DataFrame, *kept: str) -> DataFrame:
    words = words_between(lower_ascii(F.col("text")), WHITE_SPACE)
    return documents.select("doc_id", *kept, F.transform(words, lambda w: F.xxhash64(w)).alias("words"))


def repeated_values(values: np.ndarray) -> pd.DataFrame:
    """Those of the ``values`` that occur at least ``LEAST_LOCAL_COUNT`` times, and how often; sorts them in place."""
    values.sort()
    last = LEAST_LOCAL_COUNT - 1
    often = np.unique(values[last:][values[last:] == values[: max(0, len(values) - last)]])
    return pd.DataFrame({"shingle": often, "n": np.searchsorted(values, often, "right") - np.searchsorted(values, often)})


def frequent_shingles(documents: DataFrame, most: int = 200_000) -> pd.Series:
    """Estimated counts of the most frequent shingles, by shingle.

    Counts are taken over a few million shingles at a time, of which only those that occur
    repeatedly are passed on. They decide the order of shingles alone, never the result, so
    at most ``most`` are kept.
    """

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One large array goes back to the system when the task ends; many small ones would stay with the worker.
        values = np.empty(2 * COUNTED_AT_ONCE, np.int64)
        seen: set[bytes] = set()
        size = 0
        for batch in batches:
            for words in batch["words"]:
                found = shingle_set(words)
                start = found[:8].tobytes()
                if start in seen:
                    continue
                seen.add(start)
                if size + len(found) > len(values):
                    values = np.concatenate([values[:size], np.empty(len(found), np.int64)])
                values[size : size + len(found)] = found
                size += len(found)
                if size >= COUNTED_AT_ONCE:
                    yield repeated_values(values[:size])
                    seen.clear()
                    size = 0
        yield repeated_values(values[:size])

    found = _hashed(documents).mapInPandas(counts, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return found.orderBy(F.desc("n"), "shingle").limit(most).toPandas().set_index("shingle")["n"].sort_index()


def rare_first(found: np.ndarray, frequency: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The places of shingles from the rarest to the most frequent, and their estimated counts."""
    known, counts = frequency.index.to_numpy(), frequency.to_numpy()
    others = np.zeros(len(found), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, found), len(known) - 1)
        others = np.where(known[at] == found, counts[at], 0)
    return np.lexsort((found, others)), others


def choose_prefix(found: np.ndarray, frequency: pd.Series) -> tuple[np.ndarray, int]:
    """The prefix of a set, rare shingles first, and how many shared ones it asks for."""
    size = len(found)
    order, others = rare_first(found, frequency)
    shortest = size - (4 * size + 4) // 5 + 1
    extensions = np.arange(1, max(1, min(LONGEST_EXTENSION, size // 10)) + 1)
    met = np.cumsum(others[order])[shortest + extensions - 2]
    asked = int(extensions[np.argmin(met * (1 + COMPARING_COST / extensions) + extensions)])
    return found[order[: shortest + asked - 1]], asked


def document_prefixes(documents: DataFrame, frequency: pd.Series) -> DataFrame:
    """``doc_id``, ``n`` (size of the set), ``digest`` and ``sketch`` of the set, ``prefix`` and ``asked``."""
    shared = documents.sparkSession.sparkContext.broadcast(frequency)

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib

        for batch in batches:
            rows = []
            for words in batch["words"]:
                found = shingle_set(words)
                prefix, asked = choose_prefix(found, shared.value) if len(found) else (found, 1)
                rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), parity_sketch(found), prefix, asked))
            out = pd.DataFrame(rows, columns=["n", "digest", "sketch", "prefix", "asked"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return _hashed(documents).mapInPandas(prefixes, "doc_id long, n long, digest binary, sketch binary, prefix array<long>, asked int")


def near_pairs(postings: DataFrame) -> DataFrame:
    """Pairs of nodes that share a prefix shingle and stand close together among its nodes.

    ``postings`` has ``shingle``, ``node``, ``n``, ``place`` and ``asked``. Within a shingle,
    nodes are sorted by place; each is paired with the few before it and with the first.
    Returns ``x``, ``y``, ``counts`` (the shingle counts towards those asked for), ``asked``
    and ``crowded``, the shingle if it has more nodes than were paired here.
    """
    names = ["shingle", "node", "n", "place", "asked"]

    def pair_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = np.empty((0, 5), np.int64)
        first, rank = None, 0
        for batch in batches:
            if not len(batch):
                continue
            rows = np.concatenate([before, batch[names].to_numpy(np.int64)])
            old, shingle = len(before), rows[:, 0]
            starts = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
            begin = np.repeat(starts, np.diff(np.r_[starts, len(rows)]))
            leaders, ranks = rows[begin], np.arange(len(rows)) - begin
            if first is not None:
                same = shingle == first[0]
                leaders[same], ranks[same] = first, ranks[same] + rank
            left, right = [], []
            for gap in range(1, NEIGHBOURS):
                later = np.flatnonzero(shingle[gap:] == shingle[:-gap]) + gap
                later = later[later >= old]
                left.append(rows[later - gap])
                right.append(rows[later])
            far = np.flatnonzero((ranks >= NEIGHBOURS) & (np.arange(len(rows)) >= old))
            a, b = np.concatenate([*left, leaders[far]]), np.concatenate([*right, rows[far]])
            crowded = np.zeros(len(a), bool)
            crowded[len(a) - len(far) :] = ranks[far] == NEIGHBOURS
            needed, asked = shared_shingles(a[:, 2], b[:, 2]), np.minimum(a[:, 4], b[:, 4])
            possible = np.minimum(a[:, 2], b[:, 2]) >= needed
            counts = possible & (a[:, 3] < a[:, 2] - needed + asked) & (b[:, 3] < b[:, 2] - needed + asked)
            counts &= a[:, 1] != b[:, 1]
            keep = counts | crowded
            yield pd.DataFrame(
                {
                    "x": np.minimum(a[:, 1], b[:, 1])[keep],
                    "y": np.maximum(a[:, 1], b[:, 1])[keep],
                    "counts": counts[keep],
                    "asked": asked[keep],
                    "crowded": pd.Series(a[:, 0][keep], dtype="Int64").where(crowded[keep]),
                }
            )
            tail = max(0, len(rows) - NEIGHBOURS + 1)
            first, before = leaders[-1].copy(), rows[tail:]
            rank = int(ranks[tail]) if shingle[tail] == shingle[-1] else 0

    ordered = postings.repartition("shingle").sortWithinPartitions("shingle", "place", "node")
    return ordered.mapInPandas(pair_up, "x long, y long, counts boolean, asked int, crowded long")


def maybe_among(ids: DataFrame, column: str, slots: int = 1 << 23):
    """A condition that holds for all ``ids`` and for few others, from a bitmap of fixed size.

    Ids are hashed to ``slots`` bits (1 MB in all), whatever their number. Filtering by it
    before a join keeps most rows that have no partner from being shuffled.
    """
    part = 1 << 15
    slot = F.pmod(F.xxhash64(column), F.lit(slots))
    parts = ids.select(slot.alias("slot")).groupBy(F.expr(f"slot div {part}").alias("part")).agg(F.bitmap_construct_agg(F.col("slot") % part).alias("bits"))
    bits = np.zeros((slots // part, part // 8), np.uint8)
    for row in parts.collect():
        bits[row["part"]] = np.frombuffer(bytes(row["bits"]), np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    @F.pandas_udf("boolean")
    def is_set(places: pd.Series) -> pd.Series:
        at = places.to_numpy(np.int64)
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return is_set(slot)


def shingle_sets(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """The shingle sets (``node``, ``found``) of the documents whose id is among ``nodes`` (``doc_id``)."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["doc_id"], "found": [shingle_set(words) for words in batch["words"]]})

    nodes = stored_compactly(nodes.distinct(), "measured_texts")
    chosen = documents.where(maybe_among(nodes, "doc_id")).join(nodes, "doc_id", "left_semi")
    return stored(_hashed(chosen).mapInPandas(sets, "node long, found array<long>"), "shingle_sets")


def possible_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs ``x``, ``y`` that ``sketches`` (``node``, ``n``, ``sketch``) don't rule out."""

    @F.pandas_udf("boolean")
    def possible(left: pd.Series, right: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
        found = []
        for a, b, size, other in zip(left, right, n, m):
            least = min(len(a), len(b))
            found.append(bool(may_link(folded(a, least), folded(b, least), size, other)))
        return pd.Series(found, dtype=bool)

    both = pairs.join(sketches.select(F.col("node").alias("x"), F.col("n").alias("n"), F.col("sketch").alias("left")), "x")
    both = both.join(sketches.select(F.col("node").alias("y"), F.col("n").alias("m"), F.col("sketch").alias("right")), "y")
    return both.where(possible("left", "right", "n", "m")).select("x", "y").distinct()


def with_hubs(pairs: DataFrame) -> DataFrame:
    """The pairs ``x``, ``y`` with ``hub``, the one in more pairs, ``node``, the other, and the hub's ``partners``."""
    partners = _ends(pairs).groupBy("doc_id").agg(F.count(F.lit(1)).alias("partners"))
    for end in ("x", "y"):
        pairs = pairs.join(partners.select(F.col("doc_id").alias(end), F.struct("partners", "doc_id").alias(f"{end}_end")), end)
    hub = F.greatest("x_end", "y_end")
    return pairs.select("x", "y", hub["doc_id"].alias("hub"), F.least("x_end", "y_end")["doc_id"].alias("node"), hub["partners"].alias("partners"))


def linked(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of the pairs ``hub``, ``node`` whose whole shingle sets are similar enough, as ``x``, ``y``.

    The sets of all partners of a hub are sent to where its own set is. Hubs with many
    partners are sent to several places, each for a part of them.
    """

    @F.pandas_udf("binary")
    def shingles(words: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(found).tobytes() for found in words], dtype=object)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, hubs = None, []
        for batch in batches:
            links = []
            for hub, part, node, found in zip(batch["hub"], batch["part"], batch["doc_id"], batch["found"]):
                if place != (hub, part):
                    place, hubs = (hub, part), []
                if node == hub:
                    hubs += [found] if found not in hubs else []
                elif any(similar(np.frombuffer(found, np.int64), np.frombuffer(other, np.int64)) for other in hubs):
                    links.append((min(hub, node), max(hub, node)))
            yield pd.DataFrame(links, columns=["x", "y"], dtype=np.int64)

    part = F.pmod(F.xxhash64("node"), F.expr(f"partners div {MET_AT_ONCE} + 1"))
    places = pairs.select("hub", part.alias("part"), F.explode(F.array("hub", "node")).alias("doc_id")).distinct()
    places = stored_compactly(places.groupBy("doc_id").agg(F.collect_list(F.struct("hub", "part")).alias("places")), "compared_texts")
    chosen = documents.where(maybe_among(places, "doc_id")).join(places, "doc_id")
    sets = _hashed(chosen, "places").select("doc_id", "places", shingles("words").alias("found"))
    sets = sets.select("doc_id", "found", F.inline("places")).repartition("hub", "part")
    return sets.sortWithinPartitions("hub", "part", F.col("doc_id") != F.col("hub")).mapInPandas(compare, "x long, y long").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``component``.

    Every round hangs each node's neighbours on its smallest neighbour, first those above the
    node, then those below, until nothing changes. Nodes that are smallest have no row.
    """
    edges = stored_compactly(links.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        digest = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = digest
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        upper = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = upper.groupBy("a").agg(F.min("b").alias("m"))
        lower = upper.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = stored_compactly(lower.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array(*pairs.columns)).alias("doc_id"))


def _enough(pairs: DataFrame) -> DataFrame:
    shared = pairs.groupBy("x", "y").agg(F.sum(F.col("counts").cast("int")).alias("shared"), F.min("asked").alias("asked"))
    return shared.where("shared >= asked").select("x", "y")


def crowded_members(nodes: DataFrame, crowded: DataFrame, groups: DataFrame) -> DataFrame:
    """The nodes of crowded shingles whose nodes are in several groups, with a centre to measure from.

    The centre belongs to the shingle's largest group, ``main``, and is the node of that group
    with the most crowded shingles, which is the one with the fewest changes of its own.
    Returns ``centre``, ``main``, ``node`` and the node's ``component``.
    """
    postings = nodes.select("node", F.explode("prefix").alias("shingle")).where(maybe_among(crowded, "shingle"))
    placed = postings.join(crowded, "shingle").join(groups, "node", "left")
    placed = stored_compactly(placed.select("shingle", "node", F.coalesce("component", "node").alias("component")), "crowded_postings")
    sizes = placed.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("shingle").agg(F.max(F.struct("size", "component")).alias("top"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    common = placed.groupBy("component", "node").agg(F.count(F.lit(1)).alias("size"))
    centres = common.groupBy(F.col("component").alias("main")).agg(F.expr("max_by(node, struct(size, -node))").alias("centre"))
    members = placed.join(largest.select("shingle", F.col("top.component").alias("main")), "shingle").select("main", "node", "component").distinct()
    return stored_compactly(members.join(centres, "main"), "crowded_members")


def pairs_by_sketch(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs of ``members`` with the same ``main``, in different groups, that may be linked: ``x``, ``y``."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("n")
        node, component, n = (group[name].to_numpy() for name in ("node", "component", "n"))
        found = group["sketch"].to_numpy()
        sizes, ends = np.array([len(sketch) for sketch in found]), np.searchsorted(n, 5 * n // 4, "right")
        left, right = [node[:0]], [node[:0]]
        for size in np.unique(sizes):
            begin, end = np.searchsorted(sizes, [size, 2 * size + 1])
            bits = np.stack([folded(sketch, size) for sketch in found[begin:end]])
            for i in range(begin, np.searchsorted(sizes, size, "right")):
                later = slice(i + 1, ends[i])
                possible = may_link(bits[i - begin], bits[i + 1 - begin : ends[i] - begin], n[i], n[later])
                met = node[later][possible & (component[later] != component[i])]
                left.append(np.repeat(node[i], len(met)))
                right.append(met)
        a, b = np.concatenate(left), np.concatenate(right)
        return pd.DataFrame({"x": np.minimum(a, b), "y": np.maximum(a, b)})

    return members.join(sketches, "node").groupBy("main").applyInPandas(compare, "x long, y long").where("x <> y").distinct()


def remaining_pairs(members: DataFrame, sets: DataFrame, frequency: pd.Series) -> DataFrame:
    """The pairs of ``members`` in different groups that may be linked: ``x``, ``y``.

    A set consists of shingles that its centre has too (``kept``) and of others (``added``).
    Linked sets share at least 80 % of either. So they share one of the first fifth of their
    added shingles, rare ones first, unless the centre has 80 % of both. In that case all that
    they don't share must fit into a ninth of their sizes.
    """
    shared = sets.sparkSession.sparkContext.broadcast(frequency)

    @F.pandas_udf("array<long>")
    def first_added(added: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([found[rare_first(found, shared.value)[0][:length]] for found, length in zip(added, lengths)], dtype=object)

    centres = sets.join(members.select(F.col("centre").alias("node")).distinct(), "node", "left_semi")
    centres = centres.groupBy(F.col("node").alias("centre")).agg(F.min("found").alias("base"))
    measured = members.join(sets, "node").join(centres, "centre")
    measured = measured.select("centre", "main", "node", "component", F.size("found").alias("n"), F.size("base").alias("m"), F.array_except("found", "base").alias("others"))
    measured = measured.withColumn("added", F.size("others")).withColumn("kept", F.expr("n - added")).withColumn("missing", F.expr("m - kept"))
    measured = stored(measured.withColumn("others", first_added("others", F.expr("n - (4 * n + 4) div 5 + 1"))), "measured_members")

    different = "a.centre = b.centre and a.component <> a.main and a.component <> b.component and (b.component = b.main or a.node < b.node)"
    needed = "(4 * (a.n + b.n) + 8) div 9"
    postings = measured.select("*", F.posexplode("others").alias("place", "shingle")).drop("others")
    reachable = f"least(a.kept, b.kept) + least(a.added - a.place, b.added - b.place) >= {needed}"
    sharing = postings.alias("a").join(postings.alias("b"), F.expr(f"a.shingle = b.shingle and {different} and {reachable}"))
    inside = measured.drop("others").where("5 * kept >= 4 * n")
    close = "9 * (a.added + b.added + abs(a.missing - b.missing)) <= a.n + b.n"
    covered = inside.alias("a").join(inside.alias("b"), F.expr(f"{different} and {close}"))
    pair = [F.expr("least(a.node, b.node) x"), F.expr("greatest(a.node, b.node) y")]
    return sharing.select(*pair).unionByName(covered.select(*pair)).distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """The group of near duplicates of each document (``doc_id``, ``text``).

    Returns a row a document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id that links lead to. Null and wordless texts have no shingles and are linked with
    nothing. Rows that repeat an id count as one document with several texts.
    """
    with passing_tables(documents.sparkSession), small_batches(documents.sparkSession):
        return stored(_groups(documents.select("doc_id", "text")), "near_duplicates", lasting=True)


def _groups(documents: DataFrame) -> DataFrame:
    frequency = frequent_shingles(documents)
    prefixes = stored(document_prefixes(documents, frequency).withColumn("row", F.monotonically_increasing_id()), "shingle_prefixes")
    same = prefixes.where("n > 0").groupBy("digest").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    same = stored_compactly(same.select("digest", F.col("first.doc_id").alias("node"), F.col("first.row").alias("row")), "distinct_sets")
    filled = prefixes.where("n > 0")
    repeated = stored_compactly(filled.select("row").join(same.select("row"), "row", "left_anti"), "repeated_sets")
    may_repeat = maybe_among(repeated, "row")
    nodes = filled.where(~may_repeat).unionByName(filled.where(may_repeat).join(repeated, "row", "left_anti"))
    nodes = nodes.select(F.col("doc_id").alias("node"), "n", "asked", "prefix")
    met = stored_compactly(near_pairs(nodes.select("node", "n", "asked", F.posexplode("prefix").alias("place", "shingle"))), "near_pairs")
    sketches = filled.select(F.col("doc_id").alias("node"), "n", "sketch")
    candidates = stored_compactly(possible_pairs(_enough(met.where("counts")), sketches), "candidates")
    nearest = with_hubs(candidates).groupBy("node").agg(F.max(F.struct("partners", "hub", "x", "y")).alias("pair")).select("node", "pair.*")
    nearest = stored_compactly(nearest, "compared_pairs")
    links = stored_compactly(linked(nearest, documents), "near_links")
    groups = components(links)
    rest = candidates
    for end in ("x", "y"):
        rest = rest.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group")), end, "left")
    rest = rest.where("coalesce(x_group, x) <> coalesce(y_group, y)").select("x", "y")
    crowded = stored_compactly(met.where("crowded is not null").select(F.col("crowded").alias("shingle")).distinct(), "crowded_shingles")
    if not crowded.isEmpty():
        members = crowded_members(nodes, crowded, groups)
        many = stored_compactly(members.groupBy("main").count().where(F.col("count") > MET_AT_ONCE).select("main"), "large_crowds")
        rest = rest.unionByName(pairs_by_sketch(members.join(many, "main", "left_anti"), sketches))
        if not many.isEmpty():
            members = members.join(many, "main", "left_semi")
            sets = shingle_sets(documents, _ends(members.select("node", "centre")))
            rest = rest.unionByName(possible_pairs(remaining_pairs(members, sets, frequency), sketches))
    rest = stored_compactly(rest.distinct().join(nearest, ["x", "y"], "left_anti"), "remaining_pairs")
    links = links.unionByName(linked(with_hubs(rest), documents))
    copies = filled.select("doc_id", "digest").join(same, "digest").where("doc_id <> node").select(F.col("doc_id").alias("x"), F.col("node").alias("y"))
    groups = components(links.unionByName(copies))
    found = prefixes.select("doc_id", F.col("n").alias("n_shingles")).join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """``near_duplicates`` of all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, with its columns as they came.

    The one with the smallest id stays. Different texts that share an id are documents of
    their own: they are grouped under negative numbers made from id and text, and so stay
    before others. Rows that are equal in id and text stay once, and so do rows without an id.
    """
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or doc_id is null")
    ids = stored(ids.select(F.col("doc_id").alias("repeated_id")), "repeated_ids")
    repeated = F.col("doc_id").eqNullSafe(F.col("repeated_id"))
    own_key = -1 - F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 62))
    again = docs.join(ids, repeated, "left_semi").dropDuplicates(["doc_id", "text"]).withColumn("near_duplicate_key", own_key)
    keyed = docs.join(ids, repeated, "left_anti").withColumn("near_duplicate_key", F.col("doc_id").cast("long")).unionByName(again)
    groups = near_duplicates(keyed.select(F.col("near_duplicate_key").alias("doc_id"), "text"))
    copies = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copy")), "copies")
    may_be_copy = maybe_among(copies.withColumnRenamed("copy", "near_duplicate_key"), "near_duplicate_key")
    others = keyed.where(may_be_copy).join(copies, F.col("near_duplicate_key") == F.col("copy"), "left_anti")
    return keyed.where(~may_be_copy).unionByName(others).drop("near_duplicate_key")
