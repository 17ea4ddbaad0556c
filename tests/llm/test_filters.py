"""URL, page, quality and toxicity filters: rules checked by hand, models by held-out texts."""

import re
import tracemalloc

import numpy as np

from linkrank.llm import jobs
from linkrank.llm.html_text import extract_text, fit_block_tree
from linkrank.llm.quality import base_counts, judge_quality, log_ratios
from linkrank.llm.toxicity import add_sequences, drop_toxic, fit, score_toxicity
from linkrank.llm.urls import fit_url_model, judge_urls, labelled_urls

from .texts import documents, empty, prose


def test_url_rules_and_model(spark):
    urls = {
        1: "http://a.example.net/en/1?x=http://b.org/", 2: "HTTPS://WWW.Example.COM/de/9#top", 3: "http://news.example.com/fr/2",
        4: "http://online-casino.example.com/en/4", 5: None, 6: "no address", 7: "ftp://shop.net/", 8: "http://notexample.net/en/",
        9: "http://x.org/fr/1\n2", 10: "http://a.net",
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in urls.items()], "page_id long, url string, host string")
    model = fit_url_model(labelled_urls(spark))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, model, jobs.URL_RULES).collect()}
    assert got[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[2] == ("www.example.com", "/de/9", "example.com/de/", "block")
    assert got[3] == ("news.example.com", "/fr/2", None, "allow")
    assert got[4][2:] == (None, "block")
    assert got[5] == got[6] == ("", "", None, "allow")
    assert got[7][2:] == got[8][2:] == ("net/", "block")
    assert got[9] == ("x.org", "/fr/1\n2", "org/fr/", "allow")
    assert got[10][:3] == ("a.net", "", None)
    assert judge_urls(pages.limit(0), model).count() == 0


def test_url_model_on_names_it_has_not_seen(spark):
    bad = ["casino-palace", "super-pills", "adult-chat", "bets-now", "spam-blast", "ads-click"]
    good = ["teachers", "weather-map", "old-letters", "northern-news", "physics", "bakery-street"]
    rows = [(i, f"https://{h}.example.com/en/{i}") for i, h in enumerate(bad + good)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), fit_url_model(labelled_urls(spark)))
    assert {r.page_id for r in got.collect() if r.verdict == "block"} == set(range(len(bad)))


# Made-up pages: the text to find, and what surrounds it.
PAGES = {
    1: "<nav><a href=a>Home</a></nav><div class='ad'>Buy now</div><article><h1>A &amp; B</h1><p>First<br>line<p>Second <b>line"
    "</article><footer>&copy; us</footer>",
    2: "<article><p>Text</p><div id=comments><p>I do not agree with a word of this</p></div></article>",
    3: "<script>var a='<p>no</p>'</script><p>",
    4: None,
    5: "",
    6: "<main><p>caf&eacute;\n\n &#x41;<!-- <p>gone</p> --></p><form>Your name</form></main>",
}


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(i, None, h) for i, h in PAGES.items()], "page_id long, url string, html string")
    tree = fit_block_tree(spark)
    got = {r.page_id: (r.text, r.n_chars) for r in extract_text(pages, tree).collect()}
    texts = {1: "A & B First line Second line", 2: "Text", 3: "", 4: "", 5: "", 6: "café A"}
    assert got == {i: (t, len(t)) for i, t in texts.items()}


def test_quality_counts(spark):
    text = "# one two\nsame line\nsame line\n \n" + "a b c d e f " * 2 + "é<|"
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    assert base_counts(text.encode()) == (len(words), sum(map(len, words)), 3, 1, 12)
    assert base_counts(b"") == (0, 0, 0, 0, 0)


def test_quality_keeps_texts_like_the_trusted_ones(spark):
    good = [(i, prose(i, 200)) for i in range(40)]
    junk = [(i, " ".join(w + "%%%" for w in prose(i, 200).split())) for i in range(40, 60)]
    docs = spark.createDataFrame(good + junk + [(99, None)], "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(20)], "doc_id long")
    got = {r.doc_id for r in judge_quality(docs, log_ratios(docs, trusted)).collect() if r.kept}
    assert got == set(range(40))
    assert judge_quality(empty(spark), log_ratios(empty(spark), trusted)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    # "grumblefoot" and "snotwit" are made-up insults; their endings vary.
    def rude(i):
        words = prose(i, 60).split()
        words[i % 50] = ["grumblefoot", "snotwit"][i % 2] + ["", "s", "ish"][i % 3]
        return " ".join(words)

    rows = [(i, rude(i) if i % 4 == 0 else prose(i, 60)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1)], "doc_id long, toxic int")
    model = fit(docs, labels)
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert {i for i in range(300, 400) if got[i].predicted} == set(range(300, 400, 4))
    assert all(0 <= r.score <= 1 for r in got.values()) and got[1000].predicted == 0
    assert drop_toxic(docs, model).count() == 301
    assert fit(empty(spark), labels.limit(0)).evidence([b"any text"]).tolist() == [0.0]


def test_many_words_are_counted_in_little_memory():
    words = {b"madeupword%d" % i for i in range(150_000)}
    seen = np.zeros(1 << 20, bool)
    tracemalloc.start()
    add_sequences(words, seen)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert seen.any() and peak < 60e6


def test_insults_count_among_words_typical_of_ordinary_texts(spark):
    # "grumblefoot" is a made-up insult; "zephyrquill" stands in ordinary texts only.
    rows = [(i, prose(i, 60) + (" grumblefoot" if i % 4 == 0 else " zephyrquill")) for i in range(300)]
    both = [(i, prose(i, 60) + " grumblefoots grumblefooted" + " zephyrquill" * 4) for i in range(300, 320)]
    docs = spark.createDataFrame(rows + both, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = {r.doc_id for r in score_toxicity(docs, fit(docs, labels)).collect() if r.predicted}
    assert got == {*range(0, 300, 4), *range(300, 320)}


def texts_of(spark, pages):
    rows = spark.createDataFrame([(i, None, h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in extract_text(rows, fit_block_tree(spark)).orderBy("page_id").collect()]


def test_names_of_wrappers_do_not_hide_the_article(spark):
    # Made-up pages.
    text = "<p>The river rose by two metres during the night and the bridge was closed</p>"
    menu, talk = "<div class='nav-menu'><p>Home and news</p></div>", "<div id='comments-area'><article><p>I do not agree with a word</p></article></div>"
    pages = [
        f"<div class='layout has-sidebar'>{menu}<article>{text}</article></div>",
        f"<main class='no-sidebar'>{text}{talk}</main>",
        f"<article class='post comments-open'>{text}</article>{talk}",
        f"<div class='sidebar'><article class='comments'>{text}</article></div>{talk}",
        f"<div class='promo'><article><p>Buy one and get two</p></article></div><div id=menu><main>{text}</main></div>",
    ]
    assert texts_of(spark, pages) == [text[3:-4]] * len(pages)


def test_text_after_elements_without_end_tags_stays(spark):
    # Made-up pages.
    text = "<p>The river rose by two metres during the night and the bridge was closed</p>"
    pages = [
        f"<article><svg viewBox='0 0 9 9' />{text}</article>",
        f"<article><datalist id=towns><option>Rome<option><b>Oslo</b></datalist>{text}</article>",
    ]
    assert texts_of(spark, pages) == [text[3:-4]] * len(pages)
