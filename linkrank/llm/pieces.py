"""SentencePiece ids of whole texts and back, by a parallel scan over (max, +) matrices.

A BPE encoding is the only way to cut a text into pieces such that no merge would have crossed the
border between two neighbours.  So every cut is a path through the pieces that cover each character,
where a step weighs 0 if it is allowed and minus infinity if not, and the encoding is the best path.
With these two weights a matrix row is a set of states: one integer, (max, +) becomes (or, and).
The matrices of all characters are multiplied by doubling, for many words at once.

Pieces join no words, so words are encoded apart and kept in a table.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import text_bytes

SPACE = "▁"
_BORDER = 0x110000  # above every character
_CHARACTERS_AT_ONCE = 20_000
# Texts whose words are held as separate objects at a time; they take many times the texts' memory.
_TEXTS_AT_ONCE = 250
# Entries of the word table before it is emptied; about 250 bytes each.
_WORD_TABLE_SIZE = 700_000
_PAIR_BITS = 21


class PieceEncoder:
    """Encodes and decodes with one SentencePiece BPE model; ids equal those of its own library."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        rules, kind = model.normalizer_spec, proto.ModelProto.SentencePiece
        if (
            model.trainer_spec.model_type != proto.TrainerSpec.BPE
            or not model.trainer_spec.byte_fallback
            or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or not rules.add_dummy_prefix
            or any(p.type == kind.USER_DEFINED for p in model.pieces)
        ):
            raise ValueError(f"{path} is not a BPE model with byte fallback and unchanged text")
        self.names = [p.piece for p in model.pieces]
        self.cost = [-p.score for p in model.pieces]
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
        self.byte_ids = [self.ids_of_bytes(model, kind, b) for b in range(256)]
        self.unknown = len(self.names)
        self.output = [n.replace(SPACE, " ").encode() if p.type == kind.NORMAL else b"" for n, p in zip(self.names, model.pieces)]
        for b, i in enumerate(self.byte_ids):
            self.output[i] = bytes([b])
        self._grow_borders()
        self._build_trie()
        self.pairs = np.full(1 << _PAIR_BITS, -1, np.int64)
        self.words: dict[str, bytes] = {}
        self._build_pattern()

    @staticmethod
    def ids_of_bytes(model, kind, value: int) -> int:
        name = f"<0x{value:02X}>"
        return next(i for i, p in enumerate(model.pieces) if p.type == kind.BYTE and p.piece == name)

    def _merge(self, piece: str) -> tuple[list[str], list[str]] | None:
        """Merge a piece from its characters: what its first and its last part were in turn; None if it never forms."""
        parts, first, last = list(piece), [piece[0]], [piece[-1]]
        while len(parts) > 1:
            found = [(self.cost[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not found:
                return None
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if i == 0:
                first.append(parts[0])
            if i == len(parts) - 1:
                last.append(parts[-1])
        return first, last

    def _grow_borders(self) -> None:
        self.first: dict[int, list[tuple[str, float]]] = {}
        self.last: dict[int, list[tuple[str, float]]] = {}
        for piece, i in self.ids.items():
            grown = self._merge(piece)
            if grown:
                self.first[i], self.last[i] = ([(p, self.cost[self.ids[p]] if p in self.ids else 0.0) for p in g] for g in grown)

    def apart(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two pieces while both form.

        The cheapest merge comes first, of equal ones the leftmost.
        """
        a, b, i, j = self.last[left], self.first[right], 0, 0
        while True:
            grow_left = a[i + 1][1] if i + 1 < len(a) else float("inf")
            grow_right = b[j + 1][1] if j + 1 < len(b) else float("inf")
            across = self.ids.get(a[i][0] + b[j][0])
            if across is not None and self.cost[across] < grow_left and self.cost[across] <= grow_right:
                return False
            if grow_left == grow_right == float("inf"):
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def _build_trie(self) -> None:
        children: dict[tuple[int, int], int] = {}
        ends = {}
        for i in self.first:
            node = 0
            for c in self.names[i]:
                node = children.setdefault((node, ord(c)), len(children) + 1)
            ends[node] = i
        keys = np.array([n << 21 | c for n, c in children], np.int64)
        order = np.argsort(keys)
        self.keys, self.nodes = keys[order], np.array(list(children.values()))[order]
        self.roots = np.zeros(_BORDER, np.int64)  # by first character; 0 if no piece starts with it
        for (node, c), child in children.items():
            if node == 0:
                self.roots[c] = child
        self.piece_at = np.full(len(children) + 1, -1, np.int64)
        self.piece_at[list(ends)] = list(ends.values())
        self.longest = max(len(self.names[i]) for i in self.first)

    def _build_pattern(self) -> None:
        if any(SPACE in n.lstrip(SPACE) for n in self.ids):
            raise ValueError("the model has pieces that join words")
        stop = "" if any("\n" in n for n in self.ids) else "\n"
        runs = [i for i in self.first if not self.names[i].strip(SPACE)]
        widest = max(runs, key=lambda i: len(self.names[i]), default=None)
        whole = ""
        if widest is not None and all(self.apart(widest, i) for i in self.first if self.names[i][0] == SPACE):
            whole = f"{self.names[widest]}(?={SPACE})|"  # long runs of spaces, piece by piece
        line = "\n|" if stop else ""
        self.split = re.compile(f"{whole}{line}{SPACE}{{1,{len(self.names[widest]) if whole else ''}}}[^{SPACE}{stop}]*|[^{SPACE}{stop}]+").findall

    def _all_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``apart`` for arrays of pieces, through a table of recent answers."""
        key = left * (self.unknown + 1) + right
        slot = (key * 0x9E3779B1 >> 11) & ((1 << _PAIR_BITS) - 1)
        held = self.pairs[slot]
        out = (held & 1).astype(bool)
        new = np.flatnonzero(held >> 1 != key)
        if len(new):
            different, which = np.unique(key[new], return_inverse=True)
            u, v = np.divmod(different, self.unknown + 1)
            answer = np.array([self.unknown in p or self.apart(*p) for p in zip(u.tolist(), v.tolist())])
            out[new] = answer[which]
            self.pairs[slot[new]] = key[new] << 1 | out[new]
        return out

    def _encode_words(self, words: list[str]) -> list[bytes]:
        lengths = np.array([len(w) for w in words])
        starts = np.cumsum(lengths + 1) - lengths - 1
        code = np.full(int(lengths.sum()) + len(words), _BORDER, np.int64)
        n = len(code)
        offset = np.arange(n) - np.repeat(starts, lengths + 1)
        inside = offset < np.repeat(lengths, lengths + 1)
        code[inside] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)

        # Every piece in the text, shortest first; a character without a piece counts as an unknown one.
        at, found = np.flatnonzero(inside), []
        for size in range(self.longest):
            if size == 0:
                node = self.roots[code[at]]
                strange = at[self.piece_at[node] < 0]
                found.append((strange, np.full(len(strange), self.unknown)))
                at, node = at[node > 0], node[node > 0]
            else:
                key = node << 21 | code[at + size]
                place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                hit = self.keys[place] == key
                at, node = at[hit], self.nodes[place[hit]]
            name = self.piece_at[node]
            found.append((at[name >= 0], name[name >= 0]))
            if not len(at):
                break
        begin, name = (np.concatenate(f) for f in zip(*found))
        counts = [len(found[0][0]) + len(found[1][0]), *(len(f[0]) for f in found[2:])]
        size = np.repeat(np.arange(len(counts)), counts)
        sized = [slice(e - c, e) for c, e in zip(counts, np.cumsum(counts).tolist())]
        end = begin + size

        # The states of a character are the pieces that cover it; each gets a number there.
        number = np.zeros((len(counts), len(begin)), np.uint8 if len(counts) < 20 else np.int64)
        used = np.zeros(n, number.dtype)
        for s, some in enumerate(sized):
            for o in range(s + 1 if counts[s] else 0):
                c = begin[some] + o
                number[o, some] = held = used[c]
                used[c] = held + 1
        width = int(used.max())
        if width > 16 and len(words) > 1:  # wide words apart, so that the others keep short rows
            wide = np.maximum.reduceat(used, starts) > 16
            if not wide.all():
                out = np.empty(len(words), object)
                for part in (np.flatnonzero(wide), np.flatnonzero(~wide)):
                    out[part] = self._encode_words([words[i] for i in part])
                return out.tolist()
        kind = np.uint16 if width <= 16 else np.uint64 if width <= 64 else object
        bit = np.array([1 << i for i in range(width)], kind)

        # step[c]: for each state of the character before c, the set of states it may lead to.
        step = np.zeros((width, n), kind)
        for o in range(1, len(counts)):
            some = slice(sized[o].start, None)
            step[number[o - 1, some], begin[some] + o] |= bit[number[o, some]]
        last = number[size, np.arange(len(begin))]
        following = np.full(n + 1, -1, np.int32)
        pairs = []
        for some in sized:
            following[begin[some]] = np.arange(some.start, some.stop)
            right = following[end + 1]
            left = np.flatnonzero(right >= 0)
            pairs.append((left, right[left]))
            following[begin[some]] = -1
        allowed = self._all_apart(*(name[np.concatenate(p)] for p in zip(*pairs)))
        for (left, right), good in zip(pairs, np.split(allowed, np.cumsum([len(p[0]) for p in pairs])[:-1])):
            left, right = left[good], right[good]
            step[last[left], begin[right]] |= bit[number[0, right]]

        one = bit[0]

        def times(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
            out = np.zeros_like(rows)
            for k in range(width):
                out |= (rows >> (k if kind is object else kind(k)) & one) * matrix[k]
            return out

        # reached[c]: the states of c on an allowed path from the start of the word.
        reached = np.zeros(n, kind)
        first = offset[begin] == 0
        np.bitwise_or.at(reached, begin[first], bit[number[0, first]])
        d, longest = 1, int(lengths.max())
        while d < longest:
            c = np.flatnonzero(inside & (offset >= d) & (offset < 2 * d))
            reached[c] = times(reached[c - d], step[:, c])
            c = np.flatnonzero(inside & (offset >= 2 * d))
            step[:, c] = times(step[:, c - d], step[:, c])
            d *= 2

        # One piece ends the encoding of each beginning of a word; follow them back from the word's end.
        good = np.flatnonzero((reached[end] & bit[last]) != 0)
        ending = np.full(n, -1, np.int64)
        ending[end[good]] = good
        chosen = np.full(n, -1, np.int64)
        c = starts + lengths - 1
        while len(c):
            e = ending[c]
            chosen[begin[e]] = name[e]
            c = begin[e][offset[begin[e]] > 0] - 1
        where = np.flatnonzero(chosen >= 0)
        ids = chosen[where]
        cuts = np.searchsorted(where, np.append(starts, n)).tolist()
        data = ids.astype("<u4").tobytes()
        out = [data[4 * a : 4 * b] for a, b in zip(cuts, cuts[1:])]
        strange = np.flatnonzero(ids == self.unknown)
        for w in np.unique(np.searchsorted(starts, where[strange], "right") - 1).tolist():
            found: list[int] = []
            for p, i in zip(where[cuts[w] : cuts[w + 1]].tolist(), ids[cuts[w] : cuts[w + 1]].tolist()):
                found += [self.byte_ids[b] for b in chr(code[p]).encode()] if i == self.unknown else [i]
            out[w] = np.array(found, "<u4").tobytes()
        return out

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of UTF-8 texts as little-endian unsigned 32-bit integers."""
        split = [self.split(SPACE + t.decode().replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.words) > _WORD_TABLE_SIZE:
            self.words.clear()
        new = sorted(set().union(*split) - self.words.keys(), key=len)
        start = total = 0
        for i, word in enumerate(new, 1):
            total += len(word)
            if total >= _CHARACTERS_AT_ONCE or i == len(new):
                self.words.update(zip(new[start:i], self._encode_words(new[start:i])))
                start, total = i, 0
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 text of encoded ids."""
        return b"".join(map(self.output.__getitem__, np.frombuffer(ids, "<u4").tolist()))[1:]


def _few_at_a_time(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            yield batch.slice(start, _TEXTS_AT_ONCE)


@functools.cache
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a model file, kept between tasks."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the id column, ``tokens`` (little-endian unsigned 32-bit ids) and ``n_tokens``.

    A null or empty text has no ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_at_a_time(batches):
            found = piece_encoder(model_file).encode(text_bytes(batch.column(1)))
            yield pa.record_batch(
                [batch.column(0), pa.array(found, pa.binary()), pa.array([len(f) // 4 for f in found], pa.int64())],
                names=["row_id", "tokens", "n_tokens"],
            )

    rows = docs.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("body"))
    kind = rows.schema["row_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"row_id {kind}, tokens binary, n_tokens long").withColumnRenamed("row_id", id_column)


def decode_pieces(coded: DataFrame, model_file: str, tokens_column: str = "tokens") -> DataFrame:
    """The frame with a column ``text``, decoded from the ids in ``tokens_column``."""
    if "text" in coded.columns:
        raise ValueError("the frame already has a column text")
    at, schema = coded.columns.index(tokens_column), coded.withColumn("text", F.lit("")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_at_a_time(batches):
            texts = [piece_encoder(model_file).decode(t or b"") for t in batch.column(at).to_pylist()]
            yield pa.record_batch(
                [*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], names=[*batch.schema.names, "text"]
            )

    return coded.mapInArrow(decode, schema)
