"""Documents with similar sets of five-word shingles, linked exactly and grouped.

The join works on distinct sets, so copies cost nothing.  Shingles are ordered from rare to
frequent, and two sets that are similar enough must share one of the first shingles of each; only
those prefixes are shuffled.  What shares a prefix shingle is a candidate if lengths and positions
allow enough overlap, then if short sketches of the sets do (the suffix filter), and is then verified
once on the full sets, which only the sets of such pairs send.

A group of near copies never expands into all its pairs.  First, every set is compared with its
neighbours under a few random orders, which already connects such groups.  After that only pairs
whose two sets are still in different components are left to look at, and all of those are.

A sketch holds, for each of some thousand groups of shingles, whether the set has an odd number of
them.  Two sets differ in at least as many shingles as their sketches differ in bits, so a pair whose
sketches differ too much is refused inside the join, before it becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components
from linkrank.llm.storage import stored
from linkrank.llm.words import distinct, run_hashes, text_bytes, window_hashes
from linkrank.session import checkpoint_dir, shuffle_partitions, small_batches

SHINGLE_WORDS = 5
PERCENT = 80
# Shingle frequencies are counted in this many buckets: enough to tell common passages from others.
_FREQUENCY_BITS = 20
_ORDERS = 3
_SKETCH_BITS = 11  # the logarithm of a sketch's length
_SKETCH_LONGS = (1 << _SKETCH_BITS) // 64
# Pairs of ids (24 bytes each) that are handed to every task at most.
_BROADCAST_PAIRS = 500_000


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, an empty one has none."""
    words = run_hashes(text.lower())
    return distinct(window_hashes(words, min(SHINGLE_WORDS, max(len(words), 1))))


def least_overlap(a: np.ndarray | int, b: np.ndarray | int, percent: int = PERCENT) -> np.ndarray | int:
    """Shingles that sets of sizes a and b must share to reach the similarity."""
    return -(-percent * (a + b) // (100 + percent))


def _set_id(found: np.ndarray) -> int:
    """A signed 64-bit id of a set of shingle hashes."""
    return int(np.bitwise_xor.reduce(found * np.uint64(0xD6E8FEB86659FD93)) ^ found.sum(dtype=np.uint64)) - (1 << 63)


def _sketch(found: np.ndarray) -> np.ndarray:
    """The parity of each group of shingles, as 64-bit numbers."""
    groups = (found >> np.uint64(64 - _SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(groups, minlength=1 << _SKETCH_BITS).astype(np.uint8) & 1).view(np.int64)


def _bucket(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - _FREQUENCY_BITS)).astype(np.int64)


def shingle_frequencies(texts: DataFrame) -> np.ndarray:
    """How many documents hold a shingle of each frequency bucket, over the whole corpus (column ``body``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _FREQUENCY_BITS, np.int64)
        for batch in batches:
            found = [_bucket(shingles(t)) for t in text_bytes(batch.column(0))]
            if found:
                total += np.bincount(np.concatenate(found), minlength=len(total))
        # Counts of a slice of buckets travel as one value, so adding up costs a row for each slice.
        for part, counts in enumerate(np.split(total, 64)):
            yield pa.record_batch([pa.array([part]), pa.array([counts.astype("<u4").tobytes()])], names=["part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(c, "<u4").astype(np.uint64) for b in batches for c in b.column(1).to_pylist())
        yield pa.record_batch([pa.array([key[0].as_py()]), pa.array([total.tobytes()])], names=["part", "counts"])

    def add_all(table: pa.Table, key: tuple) -> pa.Table:
        return pa.Table.from_batches(add(key, iter(table.to_batches())))

    sums = (
        texts.select("body")
        .mapInArrow(count, "part long, counts binary")
        .groupBy("part")
        .applyInArrow(lambda key, table: add_all(table, key), "part long, counts binary")
        .collect()  # 64 slices of one fixed-size table
    )
    parts = {r["part"]: np.frombuffer(bytes(r["counts"]), np.uint64) for r in sums}
    return np.concatenate([parts[i] for i in range(64)]) if parts else np.zeros(1 << _FREQUENCY_BITS, np.uint64)


def prefixes(rows: DataFrame, frequencies: np.ndarray, percent: int = PERCENT) -> DataFrame:
    """(row_id, n, set_id, prefix, sketch) for every document; the prefix holds its rarest shingles in order."""
    table = rows.sparkSession.sparkContext.broadcast(frequencies)
    kind = rows.schema["row_id"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, out, sketches = [], [], [], []
            for text in text_bytes(batch.column(1)):
                found = shingles(text)
                n = len(found)
                order = np.lexsort((found, table.value[_bucket(found)]))[: n + percent * -n // 100 + 1] if n else []
                sizes.append(n)
                ids.append(_set_id(found) if n else None)
                out.append(found[order].tobytes() if n else None)
                sketches.append(_sketch(found) if n else None)
            columns = [
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(out, pa.binary()),
                pa.array(sketches, pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, names=["row_id", "n", "set_id", "prefix", "sketch"])

    return rows.select("row_id", "body").mapInArrow(
        build, f"row_id {kind}, n long, set_id long, prefix binary, sketch array<long>"
    )


def shared_prefixes(sets: DataFrame) -> DataFrame:
    """(shingle, set_id, n, place) for the prefix shingles that at least two different sets have.

    Shingles are shuffled and sorted, and each row is compared with its neighbours as they stream
    by, so not even the most frequent shingle is ever gathered in memory.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_index=True)
            batch = batch.take(pa.array(first))
            ids, sizes = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            parts = [np.frombuffer(p, np.int64) for p in batch.column(2).to_pylist()]
            if parts:
                length = np.array([len(p) for p in parts])
                place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                columns = [np.concatenate(parts), np.repeat(ids, length), np.repeat(sizes, length).astype(np.int32), place.astype(np.int32)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["shingle", "set_id", "n", "place"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_met = None, False  # the last row seen, which waits for its successor
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            key, ids = (batch.column(i).to_numpy() for i in (0, 1))
            new = np.append(True, (key[1:] != key[:-1]) | (ids[1:] != ids[:-1]))
            new[0] = True
            rows = batch.filter(pa.array(new))
            key = rows.column(0).to_numpy()
            same = key[1:] == key[:-1]
            met = np.append(same, False) | np.append(held_met, same)
            held, held_met = rows.slice(rows.num_rows - 1), bool(met[-1])
            yield rows.slice(0, rows.num_rows - 1).filter(pa.array(met[:-1]))
        if held is not None and held_met:
            yield held

    schema = "shingle long, set_id long, n int, place int"
    spread_out = sets.filter("n > 0").select("set_id", "n", "prefix").mapInArrow(spread, schema)
    together = spread_out.repartition(shuffle_partitions(sets.sparkSession), "shingle").sortWithinPartitions("shingle", "set_id")
    return together.mapInArrow(shared, schema)


def _may_reach(percent: int) -> str:
    """Length and positional filter for two prefix entries (a_n, a_place) and (b_n, b_place).

    At the first shingle that two similar sets share, what follows it must suffice for the overlap.
    """
    return (
        f"100 * least(a_n, b_n) >= {percent} * greatest(a_n, b_n) and "
        f"{100 + percent} * (1 + least(a_n - a_place, b_n - b_place) - 1) >= {percent} * (a_n + b_n)"
    )


def _sketches_allow(percent: int) -> str:
    """Whether the sketches of a and b differ in no more bits than similar sets differ in shingles."""
    bits = " + ".join(f"bit_count(a_sketch[{i}] ^ b_sketch[{i}])" for i in range(_SKETCH_LONGS))
    return f"{100 + percent}L * ({bits}) <= {100 - percent}L * (a_n + b_n)"


def neighbour_pairs(shared: DataFrame, sketches: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(a, b, turn): sets next to each other among those with a common prefix shingle, in a few random orders.

    ``turn`` is the first order in which they are neighbours.
    """
    out = None
    for i in range(_ORDERS):
        order = Window.partitionBy("shingle").orderBy(F.xxhash64("set_id", F.lit(i)))
        before = F.lag(F.struct("set_id", "n", "place")).over(order)
        rows = shared.withColumn("before", before).filter("before is not null").select(
            F.col("set_id").alias("a"), F.col("n").alias("a_n"), F.col("place").alias("a_place"),
            F.col("before.set_id").alias("b"), F.col("before.n").alias("b_n"), F.col("before.place").alias("b_place"),
            F.lit(i).alias("turn"),
        )
        out = rows if out is None else out.unionByName(rows)
    pairs = out.filter(_may_reach(percent)).groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    pairs = stored(pairs.agg(F.min("turn").alias("turn")))
    for end in "ab":
        own = sketches.select(F.col("set_id").alias(end), F.col("n").alias(f"{end}_n"), F.col("sketch").alias(f"{end}_sketch"))
        pairs = pairs.join(own, end)
    return pairs.filter(_sketches_allow(percent)).select("a", "b", "turn")


def rooted(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Sets (set_id, ...) with the root of their component; a set without links is its own."""
    return sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )


def separate_pairs(shared: DataFrame, sketches: DataFrame, roots: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(a, b): all pairs that share a prefix shingle, may be similar and are not yet in one component."""
    placed = rooted(shared, roots)
    mixed = placed.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    left = stored(placed.join(mixed.select("shingle"), "shingle"))
    left = left.join(sketches.select("set_id", "sketch"), "set_id")
    columns = ("set_id", "n", "place", "root", "sketch")
    a, b = (left.select(F.col("shingle").alias(f"{x}_shingle"), *[F.col(c).alias(f"{x}_{c}") for c in columns]) for x in "ab")
    alike = f"a_shingle = b_shingle and a_set_id < b_set_id and a_root != b_root and {_may_reach(percent)}"
    pairs = a.join(b, F.expr(f"{alike} and {_sketches_allow(percent)}"))
    return pairs.select(F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b")).distinct()


def full_sets(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, found): the shingle hashes of each wanted set, once.

    The wanted ids (column set_id) are first tested against a bit table of fixed size, so that only
    sets that may be wanted leave the task that computes them.
    """
    words = 1 << 18
    masks = wanted.groupBy(F.expr(f"pmod(set_id, {words})").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(shiftrightunsigned(set_id, 58) as int)))").alias("mask")
    )
    table = np.zeros(words, np.uint64)
    for row in masks.toLocalIterator():  # at most ``words`` rows
        table[row["word"]] = row["mask"] & 0xFFFFFFFFFFFFFFFF
    bits = rows.sparkSession.sparkContext.broadcast(table)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            ids, sets = [], []
            for text in text_bytes(batch.column(0)):
                found = shingles(text)
                key = _set_id(found) if len(found) else None
                if key is None or key in sent or not int(bits.value[key % words]) >> ((key & 0xFFFFFFFFFFFFFFFF) >> 58) & 1:
                    continue
                sent.add(key)
                ids.append(key)
                sets.append((found >> np.uint64(32)).astype("<u4").tobytes())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], names=["set_id", "found"])

    built = rows.select("body").mapInArrow(build, "set_id long, found binary")
    return built.join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"])


def verify(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for a, b in batch.column(2).to_pylist():
                x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
                good.append(len(np.intersect1d(x, y)) >= least_overlap(len(x), len(y), percent))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    # Few pairs travel to the sets; otherwise both sides are shuffled.
    few = pairs.count() <= _BROADCAST_PAIRS
    ends = _ends(pairs, "a", "b")
    both = sets.join(F.broadcast(ends) if few else ends, "set_id").groupBy("a", "b").agg(F.collect_list("found").alias("both"))
    return both.mapInArrow(check, "a long, b long")


def _ends(pairs: DataFrame, *columns: str) -> DataFrame:
    return pairs.select(*columns, F.explode(F.array("a", "b")).alias("set_id"))


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs whose ends are in different components."""
    for end in "ab":
        pairs = pairs.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), end, "left")
    return pairs.filter("coalesce(a_root, a) != coalesce(b_root, b)").select("a", "b")


def similar_pairs(rows: DataFrame, shared: DataFrame, sketches: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) between similar sets that connect all sets which similar pairs connect."""
    near = stored(neighbour_pairs(shared, sketches, percent))
    full = stored(full_sets(rows, _ends(near).distinct()))
    # Most groups hang together after the first order, so the others have few pairs left to compare.
    links = stored(verify(near.filter("turn = 0"), full, percent))
    others = stored(_apart(near.filter("turn > 0"), connected_components(links)))
    links = links.unionByName(stored(verify(others, full, percent)))
    rest = stored(separate_pairs(shared, sketches, connected_components(links), percent))
    if rest.isEmpty():
        return links
    return links.unionByName(stored(verify(rest, stored(full_sets(rows, _ends(rest).distinct())), percent)))


def group_similar(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT
) -> DataFrame:
    """One row per document: the id column, ``n_shingles`` and ``component_id``, the smallest id that
    links lead to.  Two documents are linked when the shingles they share are at least ``percent`` per
    cent of those either has.

    Null, empty and blank texts have no shingles and are linked with nothing; their component is their
    own id.  Repeated rows are linked like any equal texts.  Null ids never name a group that has
    another id.  Other columns are ignored; an empty table gives an empty table.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("body"))
    with small_batches(docs.sparkSession):
        sets = stored(prefixes(rows, shingle_frequencies(rows), percent))
    shared = stored(shared_prefixes(sets))
    met = shared.select("set_id").distinct()
    sketches = stored(sets.select("set_id", "n", "sketch").join(met, "set_id", "left_semi").dropDuplicates(["set_id"]))
    sets = stored(sets.drop("prefix", "sketch"))
    with small_batches(docs.sparkSession):
        links = similar_pairs(rows, shared, sketches, percent)
    roots = connected_components(links)

    least = sets.filter("n > 0").groupBy("set_id").agg(F.min("row_id").alias("least"))
    placed = rooted(least, roots)
    names = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    # A table of its own, so that the rows of a frequent text can be split in the last join.
    named = stored(placed.join(names, "root").select("set_id", "component_id"))
    joined = sets.select("row_id", "n", "set_id").filter("n > 0").join(named, "set_id").select("row_id", "n", "component_id")
    empty = sets.filter("n = 0").select("row_id", "n", F.col("row_id").alias("component_id"))
    return joined.unionByName(empty).select(F.col("row_id").alias(id_column), F.col("n").alias("n_shingles"), "component_id")


def drop_similar(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that name their group, so one of each group of similar texts; columns as they came."""
    dropped = group_similar(docs, id_column, text_column).filter(F.col(id_column) != F.col("component_id"))
    return docs.join(dropped.select(id_column).distinct(), id_column, "left_anti").select(docs.columns)
