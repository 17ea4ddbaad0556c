"""Near words and their forms against a comparison of all pairs."""

import random
import re
from collections import Counter

from linkrank.llm.spelling import count_words, group_variants, near_pairs

from .texts import documents, empty


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def groups(counts):
    form, links = {}, {}
    for w, n in counts.items():
        links[w] = [o for o in counts if near(w, o)]
        best = min(links[w], key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        yield w, n, len(links[w]), form[w], counts.get(form[w]), root


def grouped(words):
    return sorted(tuple(r) for r in group_variants(words).select("word", "n", "n_near", "form", "form_n", "root").collect())


def test_groups_of_random_words(spark):
    r = random.Random(4)
    counts = {"".join(r.choice("aab") for _ in range(r.randint(5, 8))): r.choice([1, 5, 5, 30, 200, 1200]) for _ in range(400)}
    counts |= {"x" * 3000: 900, "x" * 2999: 5, "x" * 1400 + "y" + "x" * 1599: 6, "éclairs": 5, "eclairs": 100, "eclair": 600, "𝒳bcdef": 7, "abcdef": 50}
    words = spark.createDataFrame([(w, n, "made up") for w, n in counts.items()] + [(None, 9, "")], "word string, n long, half string")
    assert grouped(words) == sorted(groups({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}))


def test_pairs_of_short_lists():
    assert list(near_pairs([], [])) == [] == list(near_pairs(["ab"], []))
    assert sorted(near_pairs(["aa", "ab", "bb"], ["aab", "abb"])) == [("aa", "aab"), ("aa", "ab"), ("ab", "aab"), ("ab", "abb"), ("ab", "bb"), ("bb", "abb")]
    assert sorted(near_pairs([""], ["a", "b"])) == [("", "a"), ("", "b")]


def test_word_counts(spark):
    docs = documents(spark)
    expected = Counter()
    for r in docs.collect():
        expected.update(w for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) if len(w) >= 6)
    assert {r.word: r.n for r in count_words(docs).collect()} == expected


def test_empty_table(spark):
    assert group_variants(count_words(empty(spark))).count() == 0
