"""Small made-up documents with odd rows: nulls, blanks, repeats, a long text, clashing column names."""

import random

WORDS = "river stone light paper garden window market copper summer engine letter harbour violet thunder maple".split()


def prose(seed, words):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "s", "ed", ","]) for _ in range(words))


def documents(spark):
    long = prose(1, 6000)
    base = prose(2, 300)
    near = base.replace("river", "lake", 1)
    rows = [
        (1, base), (2, base.replace(" ", "  ", 5)), (3, near), (4, None), (5, ""), (6, " \n\t"), (7, long),
        (8, "Two words"), (9, "two WORDS"), (10, prose(3, 40) + " " + long[500:900] + " " + prose(4, 40)),
        (11, "é" * 60 + " ß"), (12, "x" + "é" * 60), (7, long), (None, prose(5, 30)), (13, "a" * 200), (14, "ba" + "a" * 70),
    ]
    extra = [(i, t, "made up", i, "n", 0) for i, t in rows]
    return spark.createDataFrame(extra, "doc_id long, text string, source string, row_id long, body string, n int")


def empty(spark):
    return documents(spark).limit(0)
