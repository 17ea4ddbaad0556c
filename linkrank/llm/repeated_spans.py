"""Passages of SPAN bytes or more that an earlier document already holds, found and removed exactly.

Every string of SPAN bytes has an anchor: the least hash of the KEY-byte strings inside it.  Neighbouring
strings mostly share theirs; such a run of strings is a context.  Equal strings have the same anchor, so
only contexts with the same anchor can hold equal strings.  The steps:

1. A bit table, sized by the amount of text, marks the anchors that at least two documents have.
2. Each document hands on its contexts with those anchors.  A task sends each context once, for the
   smallest document id that it has seen there: in other documents the whole context repeats.  Where
   an anchor has different contexts, their bytes come along.
3. A task takes the contexts of a share of the anchors as a collection of short strings and sorts
   the SPAN-byte strings in them column by column, one symbol of each per round, with the common
   prefixes brought up to date.  Equal strings then lie together and the smallest document id among
   them decides.
4. The repeated spans of each document are merged and cut from its text.

Contexts travel as packed columns of many at a time, since they are far more than the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.column_sort import prefix_classes
from linkrank.llm.storage import settled, short_lived_shuffles
from linkrank.llm.words import mix, text_bytes
from linkrank.session import checkpoint_dir, shuffle_partitions, small_batches

SPAN = 50
KEY = 24
_STARTS = SPAN - KEY + 1  # KEY-byte strings in a string of SPAN bytes
# Bits of a table of anchors, as a power of two.  Texts have an anchor every 14 bytes, so with a bit for every
# 8 bytes of text at most a quarter of the table gets marked.  Above the largest size more anchors are marked.
_TABLE_BITS = (27, 30)
_BASE = 0x9E3779B97F4A7C15
_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
# The contexts of one partition are resolved in this many portions.
_PORTIONS = 8
_SORTED_TOGETHER = 1000
# What a task holds before it sends it: anchors, contexts with shared anchors, and bytes of their texts.
_ANCHORS_HELD = 1_000_000
_CONTEXTS_HELD = 400_000
_BYTES_HELD = 1 << 25


def span_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length``-byte string of a text, put together from strings of doubling length."""
    count = len(text) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    part, size, done, out = _BYTE_HASHES[text], 1, 0, None
    while size <= length:
        if length & size:
            piece = part[done : done + count]
            out = piece.copy() if out is None else out * np.uint64(pow(_BASE, size, 1 << 64)) + piece
            done += size
        if 2 * size <= length:
            part = part[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + part[size:]
        size *= 2
    return out


def _over_windows(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return choose(values[:-rest], values[rest:]) if rest else values


def contexts(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, context, first, reach) for every run of SPAN-byte strings with the same anchor.

    The context is a hash of all bytes of the run, which starts at ``first`` and has ``reach`` strings,
    _STARTS at most: longer runs, in texts that repeat themselves, are split.
    """
    if len(text) < SPAN:
        none = np.empty(0, np.int64)
        return none.view(np.uint64), none.view(np.uint64), none, none
    least = _over_windows(np.minimum, mix(span_hashes(text, KEY)), _STARTS)
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    reach = np.diff(first, append=len(least))
    if reach.max() > _STARTS:
        pieces = -(-reach // _STARTS)
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        end = np.repeat(first + reach, pieces)
        first = np.repeat(first, pieces) + within * _STARTS
        reach = np.minimum(end - first, _STARTS)
    spans = span_hashes(text, SPAN)
    return least[first], mix(mix(spans[first]) + spans[first + reach - 1] + reach.astype(np.uint64)), first, reach


def packed(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, compressed; bytes of the same weight lie together, as the high ones hardly vary."""
    planes = np.stack([c.view(np.uint8).reshape(-1, 8).T for c in columns])
    return _squeezed(planes.tobytes())


def unpacked(data: list[bytes], columns: int) -> np.ndarray:
    """The columns of several packed blocks, one below the other, as whole numbers."""
    parts = [np.frombuffer(_restored(d), np.uint8).reshape(columns, 8, -1).transpose(0, 2, 1) for d in data]
    found = np.concatenate(parts, axis=1) if parts else np.empty((columns, 0, 8), np.uint8)
    return np.ascontiguousarray(found).view(np.int64)[:, :, 0]


def _squeezed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _restored(data: bytes) -> bytes:
    size = int.from_bytes(data[:8], "little")
    return pa.decompress(data[8:], size, codec="zstd", asbytes=True) if size else b""


def table_bits(size: int) -> int:
    """The bits, as a power of two, of a table of anchors for ``size`` bytes of text."""
    least, most = _TABLE_BITS
    return min(most, max(least, (size // 8).bit_length()))


def shared_anchor_tables(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Two bit tables over the anchors of all rows (column ``body``).

    The first marks anchors that at least two rows have, the second those with different contexts.
    Each task sends an anchor with its context at most twice.  A full table marks more anchors than
    needed, which costs work in the next step and changes no result.
    """
    bits = table_bits(rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0)
    spread = min(12, max(6, (shuffle_partitions(rows.sparkSession) * 4).bit_length()))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send(held: list[np.ndarray]) -> pa.RecordBatch:
            # The first 36 bits of an anchor and 28 of its context, grouped by the first bits.
            found = np.concatenate(held, axis=1)
            short = np.sort(found[0] >> np.uint64(28) << np.uint64(28) | found[1] >> np.uint64(36))
            short = short[np.append([True, True], short[2:] != short[:-2])[: len(short)]]
            slices = np.split(short, np.searchsorted(short, np.arange(1, 1 << spread, dtype=np.uint64) << np.uint64(64 - spread)))
            columns = [pa.array(np.arange(1 << spread)), pa.array([packed(s) for s in slices])]
            return pa.record_batch(columns, names=["slice", "found"])

        held, size = [], 0
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                anchor, context, _, _ = contexts(np.frombuffer(text, np.uint8))
                # Of an anchor that a text repeats, one context is enough, unless they differ.
                once = np.unique(np.stack([anchor, context]), axis=1) if _repeats(anchor) else np.stack([anchor, context])
                held.append(once)
                size += once.shape[1]
                if size > _ANCHORS_HELD:
                    yield send(held)
                    held, size = [], 0
        if held:
            yield send(held)

    def mark(table: pa.Table) -> pa.Table:
        found = np.sort(unpacked(table.column(1).to_pylist(), 1)[0].view(np.uint64))
        anchor = found >> np.uint64(28)
        again = anchor[1:] == anchor[:-1]
        out = []
        for chosen in (again, again & (found[1:] != found[:-1])):
            part = np.zeros(1 << (bits - spread), np.uint8)
            part[(anchor[1:][chosen] >> np.uint64(36 - bits)) & np.uint64(len(part) - 1)] = 1
            out.append([np.packbits(part).tobytes()])
        return pa.table({"slice": table.column(0)[:1], "shared": out[0], "mixed": out[1]})

    marked = rows.select("body").mapInArrow(gather, "slice long, found binary").groupBy("slice")
    tables = np.zeros((2, 1 << spread, 1 << (bits - spread - 3)), np.uint8)
    with short_lived_shuffles(rows.sparkSession):
        found = marked.applyInArrow(mark, "slice long, shared binary, mixed binary").collect()  # of a bounded size
    for row in found:
        tables[0][row["slice"]] = np.frombuffer(bytes(row["shared"]), np.uint8)
        tables[1][row["slice"]] = np.frombuffer(bytes(row["mixed"]), np.uint8)
    return tables[0].ravel(), tables[1].ravel()


def _repeats(values: np.ndarray) -> bool:
    values = np.sort(values)
    return bool((values[1:] == values[:-1]).any())


def _marked(table: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    bits = len(table).bit_length() + 2  # the length is a power of two, in bytes
    index = (anchor >> np.uint64(64 - bits)).astype(np.int64)
    return (table[index >> 3] >> (7 - (index & 7)).astype(np.uint8)) & 1 == 1


def _joined(which: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of numbered texts, with those that touch or overlap in a text made one."""
    base = which.astype(np.int64) << 32  # spans of different texts never touch
    order = np.argsort(base + first, kind="stable")
    first, reached = (base + first)[order], np.maximum.accumulate((base + last)[order])
    begin = np.flatnonzero(np.append(True, first[1:] > reached[:-1])[: len(first)])
    end = np.append(begin[1:], len(first))[: len(begin)] - 1
    return first[begin] >> 32, first[begin] & 0xFFFFFFFF, reached[end] & 0xFFFFFFFF


def shared_contexts(rows: DataFrame, shared: np.ndarray, mixed: np.ndarray) -> DataFrame:
    """Contexts with shared anchors, from (doc, text_hash, body) rows.

    A section is a share of the anchors.  Its rows hold packed (context, doc, text_hash, first, reach,
    group) columns: ``alike`` for anchors with one context, ``various`` for others, in the order of the
    contexts; ``bodies`` has the bytes of each of the latter once.  Equal strings are in the same ``group``.
    ``known`` has (doc, text_hash, first, last) spans that repeat a smaller id of the same task.
    """
    tables = rows.sparkSession.sparkContext.broadcast((shared, mixed))
    sections = shuffle_partitions(rows.sparkSession) * _PORTIONS

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, mixed = tables.value

        def send(held: list[tuple]) -> pa.RecordBatch:
            texts = [h[0] for h in held]
            ids, marks = (np.array([h[i] for h in held], np.int64) for i in (1, 2))
            anchor, context, first, reach = (np.concatenate([h[3][i] for h in held]) for i in range(4))
            which = np.repeat(np.arange(len(held)), [len(h[3][0]) for h in held])
            section = (anchor % np.uint64(sections)).astype(np.int64)
            various = _marked(mixed, anchor)
            order = np.lexsort((ids[which], context, anchor, various, section))
            anchor, context, first, reach, which, section, various = (
                v[order] for v in (anchor, context, first, reach, which, section, various)
            )
            doc = ids[which]
            new = np.append(True, (anchor[1:] != anchor[:-1]) | (context[1:] != context[:-1]))
            gone = doc > doc[new][np.cumsum(new) - 1]
            text, begin, end = _joined(which[gone], first[gone], (first + reach + SPAN - 1)[gone])
            known = packed(ids[text], marks[text], begin, end)
            group = (anchor >> np.uint64(40) & np.uint64(0xFFFF)).astype(np.int64)
            columns = [c[~gone] for c in (context, doc, marks[which], first, reach, group)]
            section, various, new, which = section[~gone], various[~gone], new[~gone], which[~gone]
            out = []
            edges = np.flatnonzero(np.append(True, section[1:] != section[:-1]))
            for a, c in zip(edges.tolist(), [*edges[1:].tolist(), len(section)]):
                b = a + int(np.searchsorted(various[a:c], True))
                starts, counts = columns[3], columns[4]
                bodies = [texts[which[i]][starts[i] : starts[i] + counts[i] + SPAN - 1] for i in (np.flatnonzero(new[b:c]) + b).tolist()]
                alike, others = (packed(*[v[x:y] for v in columns]) for x, y in ((a, b), (b, c)))
                out.append((int(section[a]), alike, others, _squeezed(b"".join(bodies)), None))
            out.append((int(ids[0] % sections), None, None, None, known))
            return pa.record_batch([pa.array(c) for c in zip(*out)], schema=pa.schema(
                [("section", pa.int64()), *[(c, pa.binary()) for c in ("alike", "various", "bodies", "known")]]
            ))

        held, count, size = [], 0, 0
        for batch in batches:
            docs, hashes = (batch.column(i).to_pylist() for i in (0, 1))
            for doc, mark, text in zip(docs, hashes, text_bytes(batch.column(2))):
                found = contexts(np.frombuffer(text, np.uint8))
                hit = _marked(shared, found[0])
                if not hit.any():
                    continue
                held.append((text, doc, mark, [f[hit] for f in found]))
                count, size = count + int(hit.sum()), size + len(text)
                if count > _CONTEXTS_HELD or size > _BYTES_HELD:
                    yield send(held)
                    held, count, size = [], 0, 0
        if held:
            yield send(held)

    return rows.select("doc", "text_hash", "body").mapInArrow(
        find, "section long, alike binary, various binary, bodies binary, known binary"
    )


def _holders(group: np.ndarray, doc: np.ndarray, reach: np.ndarray, bodies: list[bytes]) -> np.ndarray:
    """For each SPAN-byte string of some contexts, one after the other, the smallest id that holds it."""
    holders = np.repeat(doc, reach)
    offsets = np.cumsum(reach) - reach
    # Equal strings are in the same group, so groups can be sorted a few at a time, within the processor's caches.
    edges = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    edges = edges[np.append(True, edges[1:] // _SORTED_TOGETHER != edges[:-1] // _SORTED_TOGETHER)]
    for first, last in zip(edges, [*edges[1:], len(group)]):
        strings, count = bodies[first:last], reach[first:last]
        text, length = np.frombuffer(b"".join(strings), np.uint8), count + SPAN - 1
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        same = prefix_classes(text, np.repeat(np.cumsum(length) - length, count) + within, SPAN)
        held = holders[offsets[first] : offsets[first] + len(same)]
        least = np.full(int(same.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, same, held)
        held[:] = least[same]
    return holders


def _spans_alike(data: list[bytes]) -> tuple[np.ndarray, ...]:
    """Spans of contexts that a smaller id has too; each is the only one of its anchor."""
    context, doc, mark, first, reach, _ = unpacked(data, 6)
    order = np.lexsort((doc, context))
    new = np.append(True, context[order][1:] != context[order][:-1])[: len(order)]
    gone = order[doc[order] > doc[order][new][np.cumsum(new) - 1]]
    return doc[gone], mark[gone], first[gone], (first + reach + SPAN - 1)[gone]


def _spans_various(data: list[bytes], texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Spans of the strings in these contexts that a smaller id has too."""
    bodies: list[bytes] = []
    carrier = []  # the occurrence that a body came with
    done = 0
    for block, text in zip(data, texts):
        context, _, _, _, reach, group = unpacked([block], 6)
        new = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (group[1:] != group[:-1]))[: len(context)])
        ends = np.cumsum(reach[new] + SPAN - 1).tolist()
        text = _restored(text)
        bodies += [text[a:b] for a, b in zip([0, *ends], ends)]
        carrier.append(new + done)
        done += len(context)
    context, doc, mark, first, reach, group = unpacked(data, 6)
    if not len(context):
        return doc, mark, first, first
    at = np.concatenate(carrier)
    order = np.lexsort((doc[at], context[at], group[at]))
    chosen = at[order]
    new = np.append(True, (context[chosen][1:] != context[chosen][:-1]) | (group[chosen][1:] != group[chosen][:-1]))
    order, chosen = order[new], chosen[new]  # each context with its smallest id
    holders = _holders(group[chosen], doc[chosen], reach[chosen], [bodies[i] for i in order.tolist()])
    offsets = np.cumsum(reach[chosen]) - reach[chosen]
    by_context = np.argsort(context[chosen], kind="stable")
    offset = offsets[by_context][np.searchsorted(context[chosen][by_context], context)]
    which = np.repeat(np.arange(len(doc)), reach)
    within = np.arange(reach.sum()) - np.repeat(np.cumsum(reach) - reach, reach)
    gone = holders[np.repeat(offset, reach) + within] < doc[which]
    # Runs of repeated strings of one occurrence become one span.
    begin = np.flatnonzero(gone & ~(np.append(False, gone[:-1]) & (within > 0)))
    end = np.flatnonzero(gone & ~np.append(gone[1:] & (within[1:] > 0), False))
    rows = which[begin]
    return doc[rows], mark[rows], first[rows] + within[begin], first[rows] + within[end] + SPAN


def repeated_spans(found: DataFrame) -> DataFrame:
    """(doc, text_hash, first, last) byte spans that a document with a smaller id also holds."""

    def spans(columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        doc, mark, first, last = columns
        return pa.record_batch(
            [pa.array(doc), pa.array(mark), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
            names=["doc", "text_hash", "first", "last"],
        )

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        section, held = None, []
        for batch in batches:
            for at, alike, various, bodies, known in zip(*[c.to_pylist() for c in batch.columns]):
                if known is not None:
                    yield spans(tuple(unpacked([known], 4)))
                    continue
                if at != section and held:
                    yield from settle(held)
                    held = []
                section = at
                held.append((alike, various, bodies))
        if held:
            yield from settle(held)

    def settle(held: list[tuple[bytes, bytes, bytes]]) -> Iterator[pa.RecordBatch]:
        alike, various, bodies = map(list, zip(*held))
        yield spans(_spans_alike(alike))
        yield spans(_spans_various(various, bodies))

    together = found.repartition(shuffle_partitions(found.sparkSession), "section").sortWithinPartitions("section")
    return together.mapInArrow(resolve, "doc long, text_hash long, first int, last int")


def merged_runs(spans: DataFrame) -> DataFrame:
    """(doc, text_hash, spans): the maximal runs that each text's spans add up to, in order."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(2)
            row = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy())
            row, first, last = _joined(row, *[found.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1)])
            runs = [pa.array(v.astype(np.int32)) for v in (first, last)]
            offsets = np.searchsorted(row, np.arange(len(found) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(runs, ["first", "last"]))
            yield pa.record_batch([batch.column(0), batch.column(1), lists], names=["doc", "text_hash", "spans"])

    together = spans.groupBy("doc", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return together.mapInArrow(merge, "doc long, text_hash long, spans array<struct<first int, last int>>")


def remove_repeated_spans(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carry: tuple[str, ...] = (), as_text: bool = False
) -> DataFrame:
    """Remove every byte of a SPAN-byte string that also starts in a document with a smaller id.

    Returns one row per document: the id column (a whole number), the ``carry`` columns, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the bytes that are left, in
    order; with ``as_text`` a string without the characters that a cut went through).  Texts are compared as UTF-8 bytes as they came; matches never cross documents.

    Null and short texts lose nothing, nor do rows with a null id, which also take nothing from others.
    Rows with the same id never remove anything from each other.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    ids = docs.select(F.col(id_column).cast("long").alias("doc")).where("doc is not null")
    unique = ids.groupBy("doc").count().where("count > 1").isEmpty()
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc"),
        # Tells texts with the same id apart.
        (F.lit(0).cast("long") if unique else F.shiftrightunsigned(F.xxhash64(text), 32)).alias("text_hash"),
        text.alias("body"),
        *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)],
    )
    known = rows.filter("doc is not null")
    with small_batches(docs.sparkSession):
        spans = repeated_spans(shared_contexts(known, *shared_anchor_tables(known)))
        merged = settled(merged_runs(spans))
    joined = rows.join(merged, ["doc", "text_hash"], "left")
    others = [f"c{i}" for i in range(len(carry))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, kept = [], [], [], []
            for text, found in zip(text_bytes(batch.column(1)), batch.column(2)):
                left, gone, count, at = [], 0, 0, 0
                if found.is_valid:
                    pairs = np.stack([found.values.field(i).to_numpy() for i in (0, 1)], 1)
                    for first, last in pairs.tolist():
                        left.append(text[at:first])
                        count, gone, at = count + 1, gone + last - first, last
                left.append(text[at:])
                sizes.append(len(text)), removed.append(gone), runs.append(count), kept.append(b"".join(left))
            if as_text:
                kept = [k.decode("utf-8", "ignore") for k in kept]
            made = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.string() if as_text else pa.binary())]
            yield pa.record_batch([batch.column(0), *batch.columns[3:], *made], names=["doc", *others, "n_bytes", "n_removed", "n_spans", "kept"])

    kinds = "".join(f"{c} {rows.schema[c].dataType.simpleString()}, " for c in others)
    out = joined.select("doc", "body", "spans", *others).mapInArrow(
        cut, f"doc long, {kinds}n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}"
    )
    return out.select(
        F.col("doc").alias(id_column), *[F.col(o).alias(c) for o, c in zip(others, carry)], "n_bytes", "n_removed", "n_spans", "kept"
    )
