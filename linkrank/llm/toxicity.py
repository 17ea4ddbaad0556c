"""Toxicity scores from two class-conditional Kneser-Ney models of the letters in words.

Each class, toxic and ordinary, has a model of four-letter sequences.  Rare sequences fall back
on continuation counts that both classes share and that cover every document, so a word unknown
to both classes is evidence for neither.  A text's score adds up the log ratios of its toxic words
and divides them by the square root of the number of words, the scale on which chance adds up.
Ordinary words do not speak against toxic ones: an insult stays one whatever stands around it.

Letters are folded to 32 symbols, so a model has at most 2**20 sequences and its table of log
ratios 4 MB, whatever the size of the corpus.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import text_bytes

ORDER = 4
_BITS = 5
_SIZE = 1 << (ORDER * _BITS)
_DISCOUNT = 0.75
_TEXTS_AT_ONCE = 500
# Words that a task holds, as separate objects of 100 bytes and more: those counted, and those whose log ratio is known.
_WORDS_COUNTED = 150_000
_WORDS_KNOWN = 300_000
# Words taken apart at once; each letter takes some 40 bytes meanwhile.
_WORDS_AT_ONCE = 20_000
# A word below this log ratio (20 to 1) is ordinary or within what few labelled texts cause by chance, and counts as neutral.
_LEAST_EVIDENCE = 3.0

_SYMBOLS = np.array(
    [c - 96 if 97 <= c <= 122 else 28 + c % 4 if chr(c).isalpha() else 27 for c in range(0x3000)], np.uint32
)
_SYMBOLS[0] = 0


def letters(word: bytes) -> str:
    """A word in lower case without the ASCII marks around it; empty for a word of marks only."""
    return word.decode("utf-8", "replace").lower().strip(string.punctuation + "\0")


def sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every ORDER-letter sequence of padded words, as 20-bit numbers, and the index of its word."""
    pad = "\0" * (ORDER - 1)
    code = np.frombuffer("".join([pad + w.replace("\0", "") + "\0" for w in words]).encode("utf-32-le"), np.uint32)
    code = _SYMBOLS[np.minimum(code, len(_SYMBOLS) - 1)]
    n = len(code) - ORDER + 1
    if n <= 0:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    key = np.zeros(n, np.uint32)
    for i in range(ORDER):
        key = (key << np.uint32(_BITS)) | code[i : i + n]
    length = np.array([len(w) - w.count("\0") + 1 for w in words])
    word = np.repeat(np.arange(len(words)), length + ORDER - 1)[:n]
    first = np.cumsum(length + ORDER - 1) - (length + ORDER - 1)
    inside = np.arange(n) - first[word] < length[word]
    return key[inside], word[inside]


def add_sequences(words: Counter | set, seen: np.ndarray, totals: np.ndarray | None = None) -> None:
    """Mark the sequences of some words in ``seen`` and add the words' counts to their ``totals``."""
    forms: dict[str, int] = Counter()
    for w in words:
        forms[letters(w)] += 1 if totals is None else words[w]
    forms.pop("", None)
    for some in batched(forms.items(), _WORDS_AT_ONCE):
        key, word = sequences([w for w, _ in some])
        seen[key] = True
        if totals is not None:
            totals += np.bincount(key, np.array([n for _, n in some], float)[word], _SIZE)


def count_sequences(rows: DataFrame) -> DataFrame:
    """Counts of every sequence in (label, body) rows: (gram, ordinary, toxic); label null counts as neither.

    Each task adds up its own rows first and hands on at most one row for each sequence.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, seen = np.zeros((2, _SIZE)), np.zeros(_SIZE, bool)
        words: tuple[Counter, Counter, set] = (Counter(), Counter(), set())

        def add_up() -> None:
            for i, found in enumerate(words):
                add_sequences(found, seen, totals[i] if i < 2 else None)
                found.clear()

        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                words[2 if label is None else label].update(text.split())
                if sum(map(len, words)) > _WORDS_COUNTED:
                    add_up()
        add_up()
        found = np.flatnonzero(seen)
        yield pa.record_batch(
            [pa.array(found), pa.array(totals[0][found]), pa.array(totals[1][found])],
            names=["gram", "ordinary", "toxic"],
        )

    each = rows.mapInArrow(count, "gram long, ordinary double, toxic double")
    return each.groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def _grouped(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each sequence: the total and the number of kinds that share its context (all but its last letter)."""
    by_context = counts.reshape(-1, 1 << _BITS)
    return by_context.sum(1, keepdims=True), (by_context > 0).sum(1, keepdims=True)


def log_ratios(ordinary: np.ndarray, toxic: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """log P(last letter | context, toxic) - log P(... | ordinary) for every possible sequence.

    ``seen`` marks the sequences found in any document; the shared lower orders count the
    different letters that precede a sequence, as Kneser-Ney smoothing asks.
    """

    def smoothed(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
        total, kinds = _grouped(counts)
        rows = counts.reshape(-1, 1 << _BITS)
        lower = np.broadcast_to(lower.reshape(1, -1, 1 << _BITS), (len(rows) * (1 << _BITS) // lower.size, lower.size >> _BITS, 1 << _BITS)).reshape(rows.shape)
        p = (np.maximum(rows - _DISCOUNT, 0) + _DISCOUNT * kinds * lower) / np.maximum(total, 1)
        return np.where(total > 0, p, lower).ravel()

    kinds, continued = seen.astype(np.float32), []
    for _ in range(ORDER - 1):  # longest first: in how many longer sequences does each one end?
        found = kinds.reshape(1 << _BITS, -1) > 0
        kinds = found.sum(0).astype(np.float32)
        continued.append(kinds)
    shared = np.full(1 << _BITS, 1 / (1 << _BITS), np.float32)
    for kinds in reversed(continued):
        shared = smoothed(kinds, shared)
    return np.log(smoothed(toxic.astype(np.float32), shared) / smoothed(ordinary.astype(np.float32), shared)).astype(
        np.float32
    )


@dataclass
class ToxicityModel:
    """Log ratios of letter sequences, and the logistic curve that turns a text's evidence into a score."""

    table: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def __getstate__(self) -> dict:
        return {"table": self.table, "slope": self.slope, "offset": self.offset}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)

    def evidence(self, texts: list[bytes]) -> np.ndarray:
        """The summed log ratio of each text's toxic words over the root of its length; 0 for a text without words."""
        # A few texts at a time: their words, as separate objects, take many times the texts' memory.
        parts = [self._evidence(texts[i : i + _TEXTS_AT_ONCE]) for i in range(0, len(texts), _TEXTS_AT_ONCE)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def _evidence(self, texts: list[bytes]) -> np.ndarray:
        known: dict[bytes, float] = self.__dict__.setdefault("_known", {})
        if len(known) > _WORDS_KNOWN:
            known.clear()
        split = [t.split() for t in texts]
        new = list(set().union(*split) - known.keys())
        if new:
            forms = [letters(w) for w in new]
            key, word = sequences(forms)
            value = np.bincount(word, self.table[key], len(new))
            value[value < _LEAST_EVIDENCE] = 0
            value[[not f for f in forms]] = np.nan
            known.update(zip(new, value.tolist()))
        out = np.zeros(len(texts))
        for i, words in enumerate(split):
            v = np.fromiter(map(known.__getitem__, words), float, len(words))
            v = v[~np.isnan(v)]
            out[i] = v.sum() / math.sqrt(len(v)) if len(v) else 0.0
        return out

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the logistic curve to the evidence in labelled texts (Newton's method with a weak pull to zero)."""
        if not len(evidence):
            return
        scale = max(float(np.std(evidence)), 1e-6)
        x = np.column_stack([evidence / scale, np.ones(len(evidence))])
        w = np.array([1.0, math.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1))])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (p - toxic) + 0.01 * w)
            w = w - np.clip(step, -2, 2)
        self.slope, self.offset = max(float(w[0]), 1e-3) / scale, float(w[1])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    most_labelled: int = 100_000,
    most_calibrating: int = 3_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train on ``labels`` (id column, toxic 0 or 1) joined to the texts of ``docs``.

    ``most_labelled`` bounds the labelled rows used of each class and ``most_calibrating`` those that
    also fit the curve; both take the rows with the smallest hash of their id.  The shared counts
    cover all documents.  An id with several labels is toxic if any of them says so.  Without any
    labelled text every score is one half.
    """
    one = (
        labels.filter(F.col(id_column).isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy(F.col(id_column).alias("row_id"))
        .agg(F.max("toxic").cast("int").alias("label"))
        .withColumn("_order", F.xxhash64(F.col("row_id").cast("string")))
    )
    used = None
    for label in (0, 1):
        part = one.filter(F.col("label") == label).orderBy("_order", "row_id").limit(most_labelled)
        used = part if used is None else used.unionByName(part)
    used = used.select("row_id", "label", "_order").persist()  # at most twice ``most_labelled`` rows
    texts = docs.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("body"))
    counted = count_sequences(texts.join(F.broadcast(used.drop("_order")), "row_id", "left").select("label", "body"))
    found = counted.toPandas()  # at most 2**20 rows
    ordinary, toxic, seen = np.zeros(_SIZE), np.zeros(_SIZE), np.zeros(_SIZE, bool)
    at = found["gram"].to_numpy(np.int64)
    ordinary[at], toxic[at], seen[at] = found["ordinary"], found["toxic"], True
    model = ToxicityModel(log_ratios(ordinary, toxic, seen))

    some = None
    for label in (0, 1):
        part = used.filter(F.col("label") == label).orderBy("_order", "row_id").limit(most_calibrating)
        some = part if some is None else some.unionByName(part)
    sample = texts.join(F.broadcast(some.drop("_order")), "row_id")
    scored = toxic_evidence(sample, model, "label int").toPandas()  # at most twice ``most_calibrating`` rows
    used.unpersist()
    model.calibrate(scored["evidence"].to_numpy(float), scored["label"].to_numpy(float))
    return model


def toxic_evidence(rows: DataFrame, model: ToxicityModel, first: str) -> DataFrame:
    """(first, evidence) for every row of a frame with the column that ``first`` declares and ``body``."""
    name = first.split()[0]
    handle = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = handle.value.evidence(text_bytes(batch.column(1)))
            yield pa.record_batch([batch.column(0), pa.array(found)], names=[name, "evidence"])

    return rows.select(name, "body").mapInArrow(score, f"{first}, evidence double")


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: the id column, ``score`` (0 to 1, higher is likelier toxic) and ``predicted``
    (1 from a score of 0.5).  Null and empty texts get the score of a text without evidence."""
    rows = docs.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("body"))
    found = toxic_evidence(rows, model, f"row_id {rows.schema['row_id'].dataType.simpleString()}")
    score = 1 / (1 + F.exp(-(F.lit(model.slope) * F.col("evidence") + F.lit(model.offset))))
    return found.select(F.col("row_id").alias(id_column), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The documents that the model does not call toxic, with the columns they came with."""
    schema, at = docs.schema, docs.columns.index(text_column)
    handle = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = handle.value
            clean = m.slope * m.evidence(text_bytes(batch.column(at))) + m.offset < 0
            yield batch.filter(pa.array(clean))

    return docs.mapInArrow(keep, schema)
