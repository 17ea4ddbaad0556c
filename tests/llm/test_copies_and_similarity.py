"""Exact copies, similar texts and repeated passages against plain statements of their rules."""

import hashlib
import random
import re

import pytest

from linkrank.llm import repeated_spans, similar_texts
from linkrank.llm.components import connected_components
from linkrank.llm.exact_copies import drop_exact_copies, mark_exact_copies
from linkrank.llm.repeated_spans import remove_repeated_spans, shared_anchor_tables, shared_contexts, table_bits, unpacked
from linkrank.llm.similar_texts import drop_similar, group_similar

from .texts import documents, empty, prose

SPACE = r"[\x20\x09-\x0D]+"


def key(row):
    return tuple((v is None, v) for v in row)


def pairs(df):
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


def test_exact_copies(spark):
    docs = documents(spark)
    got = mark_exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    rows = [(i, re.sub(SPACE, " ", t or "")) for i, t in pairs(docs)]
    expected = []
    for i, text in rows:
        ids = [j for j, other in rows if other == text]
        least = min((j for j in ids if j is not None), default=None)
        expected.append((i, least, len(ids), i == least, hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)


def test_a_full_filter_changes_nothing(spark):
    docs = documents(spark)
    few, many = (mark_exact_copies(docs, filter_words=n).collect() for n in (1, 1 << 21))
    assert sorted(few, key=key) == sorted(many, key=key)


def test_dropped_copies_leave_one_row_with_all_columns(spark):
    docs = documents(spark)
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    texts = [re.sub(SPACE, " ", t or "") for _, t in pairs(left)]
    assert sorted(texts) == sorted({re.sub(SPACE, " ", t or "") for _, t in pairs(docs)})


def sets_of(rows):
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        yield i, {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_similar_groups(spark):
    docs = documents(spark)
    sets = list(sets_of(pairs(docs)))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    expected = [
        (i, len(s), min((sets[k][0] for k in range(len(sets)) if group[k] == group[n] and sets[k][0] is not None), default=None))
        for n, (i, s) in enumerate(sets)
    ]
    got = [tuple(r) for r in group_similar(docs).collect()]
    assert sorted(got, key=key) == sorted(expected, key=key)
    left = {i for i, _ in pairs(drop_similar(docs))}
    assert 1 in left and not {2, 3, 9} & left


def test_similar_groups_among_texts_near_the_limit(spark):
    """Sixty made-up versions of one text, whose similarities lie on both sides of the limit."""
    r = random.Random(7)
    base = prose(8, 400).split()
    rows = []
    for i in range(60):
        words = list(base)
        for at in r.sample(range(len(words)), r.choice([2, 5, 8, 9, 10])):
            words[at] = f"other{r.randrange(1000)}"
        rows.append((i, " ".join(words)))
    sets = [s for _, s in sets_of(rows)]
    group = list(range(len(rows)))
    linked = 0
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                linked += 1
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 0 < linked < 60 * 59 // 2 and len(set(group)) > 1
    got = group_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [g.component_id for g in sorted(got)] == group


def test_components_of_a_chain_and_a_star(spark):
    links = [(i * 7919 % 1009, (i + 1) * 7919 % 1009) for i in range(200)] + [(5000, 5000 + i) for i in range(1, 50)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r.node: r.root for r in got}
    assert len({roots[i * 7919 % 1009] for i in range(201)}) == 1
    assert len({roots[5000 + i] for i in range(50)}) == 1 and len(set(roots.values())) == 2


def test_repeated_passages(spark):
    docs = documents(spark)
    rows = [(i, (t or "").encode()) for i, t in pairs(docs)]
    first = {}
    for i, text in rows:
        for k in range(len(text) - 49):
            if i is not None:
                first[text[k : k + 50]] = min(i, first.get(text[k : k + 50], i))
    expected = []
    for i, text in rows:
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if i is not None and first[text[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        left = bytes(c for c, g in zip(text, gone) if not g)
        expected.append((i, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), left))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_spans(docs).collect()]
    assert sorted(got, key=key) == sorted(expected, key=key)
    as_text = {r.doc_id: r.kept for r in remove_repeated_spans(docs, as_text=True).collect()}
    assert as_text[12] == "x"


def test_empty_tables(spark):
    for apply in (mark_exact_copies, drop_exact_copies, group_similar, remove_repeated_spans):
        assert apply(empty(spark)).count() == 0


def test_anchor_tables_grow_with_the_texts():
    assert table_bits(0) == table_bits(10**8)
    assert all(8 << table_bits(gigabytes * 10**9) >= gigabytes * 10**9 for gigabytes in range(1, 9))


def test_a_common_passage_is_sent_once_per_task(spark):
    """Three hundred made-up documents that all hold the same passage."""
    passage = prose(3, 200)
    docs = spark.createDataFrame([(i, 0, f"{i} {passage}") for i in range(300)], "doc long, text_hash long, body string").coalesce(1)
    sent = shared_contexts(docs, *shared_anchor_tables(docs)).collect()
    contexts = sum(unpacked([bytes(b)], 6).shape[1] for r in sent for b in (r.alike, r.various) if b is not None)
    # About 110 of the passage itself, and one per document where its own number stands before it.
    assert 0 < contexts < 1000


@pytest.mark.parametrize("module, run", [(similar_texts, "group_similar"), (repeated_spans, "remove_repeated_spans")])
def test_tasks_get_few_texts_at_once(spark, monkeypatch, module, run):
    """A batch of ten thousand texts, held several times over, took too much of an executor's memory."""
    key, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    name = "verify" if module is similar_texts else "shared_contexts"
    real, before = getattr(module, name), spark.conf.get(key)
    monkeypatch.setattr(module, name, lambda *args: (seen.append(int(spark.conf.get(key))), real(*args))[1])
    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (2, f"{text} more")], "doc_id long, text string")
    assert getattr(module, run)(docs).count() == 2
    assert seen and max(seen) <= 1000 and spark.conf.get(key) == before
