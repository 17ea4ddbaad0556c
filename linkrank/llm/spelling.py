"""Spelling variants: words of a corpus that differ from a far more frequent word by one letter.

Near words are found by composing finite-state machines.  The words form a minimised acceptor; a
transducer that replaces or inserts one letter links it to a second copy of itself.  The composed
machine accepts exactly the pairs of near words, and its paths are enumerated.

The work is divided by initial state.  Two near words agree in the first half of the shorter one or
in the last.  A task therefore starts in the state that one half leads to, with the words that share
it; for shared endings the words are read backwards.  No word meets others that it shares no half with.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.storage import settled
from linkrank.llm.words import text_bytes

# A word: the longest possible run of basic Latin letters and of the upper half of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
SHORTEST, FEWEST = 6, 5
# A variant's form is at least this many times as frequent.
TIMES = 5
# Different words that a task counts before it hands them on.
TABLE_SIZE = 500_000


def count_words(docs: DataFrame, text_column: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """(word, n): occurrences of every word with at least ``shortest`` letters in whole texts.

    Only A-Z are lower-cased.  Null texts have no words, repeated rows count each time, and columns
    that are not named are ignored.
    """
    words = re.compile(f"[{LETTERS}]{{{shortest},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def handed_on() -> pa.RecordBatch:
            part = pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])
            found.clear()
            return part

        for batch in batches:
            for text in text_bytes(batch.column(0)):
                found.update(words(text.lower().decode("utf-8", "replace")))
                if len(found) > TABLE_SIZE:
                    yield handed_on()
        yield handed_on()

    return docs.select(F.col(text_column).alias("body")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """A minimised acceptor for words; states that accept the same endings are one.

    A state is a number; its arcs are (letter -> (next state, words accepted by way of smaller letters)).
    Adding up the second part along a path gives the place of its word in the sorted list of words.
    """

    def __init__(self) -> None:
        self.arcs: list[dict[str, tuple[int, int]]] = [{}]  # state 0 ends a word
        self.sizes = [1]
        self._known: dict[tuple, int] = {}

    def _close(self, arcs: list[tuple[str, int]]) -> int:
        key = tuple(arcs)
        if key not in self._known:
            before, table = 0, {}
            for letter, state in arcs:
                table[letter] = (state, before)
                before += self.sizes[state]
            self._known[key] = len(self.arcs)
            self.arcs.append(table)
            self.sizes.append(before)
        return self._known[key]

    def add(self, words: list[str]) -> int | None:
        """The initial state for a sorted list of different words of one length (None if there are none)."""
        if not words:
            return None
        length = len(words[0])
        open_arcs: list[list[tuple[str, int]]] = [[] for _ in range(length + 1)]
        last = words[0]
        for word in [*words[1:], None]:
            same = next((i for i in range(length) if word[i] != last[i]), length) if word is not None else 0
            state = 0
            for i in range(length - 1, same - 1, -1):
                open_arcs[i].append((last[i], state))
                if i > same or word is None:
                    state = self._close(open_arcs[i])
                    open_arcs[i] = []
            last = word
        return state


def _agreeing(arcs: list[dict], p: int, i: int, q: int, j: int, unlike: str | None = None) -> Iterator[tuple[int, int]]:
    """Places of the words that go on alike from states p and q, the first letter other than ``unlike``."""
    todo = [(p, i, q, j)]
    while todo:
        p, i, q, j = todo.pop()
        if not p and not q:
            yield i, j
        few, many = (arcs[p], arcs[q]) if len(arcs[p]) <= len(arcs[q]) else (arcs[q], arcs[p])
        for letter in few:
            if letter in many and letter != unlike:
                (p2, di), (q2, dj) = arcs[p][letter], arcs[q][letter]
                todo.append((p2, i + di, q2, j + dj))
        unlike = None


def near_pairs(words: list[str], longer: list[str]) -> Iterator[tuple[str, str]]:
    """Pairs of ``words`` that differ in one letter, and pairs of one of them and one of ``longer`` with a letter more.

    Both lists are sorted and hold different words, of one length and of that length plus one.
    """
    machine = Acceptor()
    start, start_longer = machine.add(words), machine.add(longer)
    arcs = machine.arcs
    todo = [(start, 0)] if start is not None and len(words) > 1 else []
    while todo:  # both tapes have read the same letters and now differ in one
        p, i = todo.pop()
        out = list(arcs[p].items())
        for k, (_, (p1, di)) in enumerate(out):
            if machine.sizes[p1] > 1:
                todo.append((p1, i + di))
            for _, (p2, dj) in out[k + 1 :]:
                for a, b in _agreeing(arcs, p1, i + di, p2, i + dj):
                    yield words[a], words[b]
    both = [(start, 0, start_longer, 0)] if start is not None and start_longer is not None else []
    while both:  # the second tape reads one letter that the first lacks
        p, i, q, j = both.pop()
        for letter, (q1, dj) in arcs[q].items():
            for a, b in _agreeing(arcs, p, i, q1, j + dj, unlike=letter):
                yield words[a], longer[b]
            if letter in arcs[p]:
                p1, di = arcs[p][letter]
                both.append((p1, i + di, q1, j + dj))


def _near_in_group(length: int, backwards: bool, counts: dict[str, int]) -> Iterator[tuple[str, int, str, int]]:
    """Near pairs among words that share a half; those that also share the first half belong to its own group."""
    turn = slice(None, None, -1 if backwards else 1)
    half = length // 2
    shared = length - half if backwards else half
    read = sorted(w[turn] for w in counts)
    lists = [[w for w in read if len(w) == n] for n in (length, length + 1)]
    head = read[0][:shared]
    for a, b in near_pairs(*[[w[shared:] for w in part] for part in lists]):
        a, b = (head + a)[turn], (head + b)[turn]
        if not backwards or a[:half] != b[:half]:
            yield a, counts[a], b, counts[b]


def near_words(words: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Pairs (a, a_n, b, b_n) of ``words`` (word, n) that differ by one replaced, inserted or deleted letter, once each."""
    length = F.length("word")
    halves = []
    for n in (length, length - 1):
        half = F.floor(n / 2).cast("int")
        halves.append(F.struct(n.alias("length"), F.lit(False).alias("backwards"), F.substring("word", F.lit(1), half).alias("half")))
        halves.append(F.struct(n.alias("length"), F.lit(True).alias("backwards"), F.right("word", n - half).alias("half")))
    keyed = words.select("word", "n", F.explode(F.array(*halves)).alias("key")).filter(F.col("key.length") >= max(shortest, 1))
    keyed = keyed.select("key.length", "key.backwards", "key.half", "word", "n")

    def enumerate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in _slices(p for key, counts in _groups(batches) if len(counts) > 1 for p in _near_in_group(*key[:2], counts)):
            columns = [pa.array(c, t) for c, t in zip(zip(*pairs), [pa.string(), pa.int64()] * 2)]
            yield pa.record_batch(columns, names=["a", "a_n", "b", "b_n"])

    keys = ["length", "backwards", "half"]
    grouped = keyed.repartition(*keys).sortWithinPartitions(*keys)
    return grouped.mapInArrow(enumerate_pairs, "a string, a_n long, b string, b_n long")


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, dict[str, int]]]:
    """The words of each key in turn, from rows sorted by key."""
    key, counts = None, {}
    for batch in batches:
        for *now, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            if now != key:
                if counts:
                    yield key, counts
                key, counts = now, {}
            counts[word] = n
    if counts:
        yield key, counts


def _slices(rows: Iterable[tuple], size: int = 10_000) -> Iterator[list[tuple]]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield part
            part = []
    if part:
        yield part


def group_variants(words: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST, times: int = TIMES) -> DataFrame:
    """Trace every word back to the word it is probably a variant of.

    ``words`` has a row for each different word and its count ``n``.  Words that are null, too short or
    too rare are left out.  Returns word, n, ``n_near`` (near words), ``form`` and ``form_n`` (the most
    frequent near word, the first of equally frequent ones, if it is ``times`` as frequent as the word;
    else null), and ``root`` (where forms lead to in the end; the word itself if it has none).
    """
    words = settled(words.filter((F.length("word") >= shortest) & (F.col("n") >= fewest)).select("word", "n"))
    pairs = near_words(words, shortest)
    there = pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("near")).alias("other"))
    back = pairs.select(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("n"), F.col("a").alias("near")).alias("other"))
    best = there.unionByName(back).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("other").alias("best"))
    chosen = -F.col("best.n") >= times * F.col("n")
    found = settled(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, -F.col("best.n")).alias("form_n"),
        )
    )
    # Each step doubles how far a word has been followed.  Counts grow along forms, so there are no circles.
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = settled(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not roots.filter("moved").take(1):
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))
