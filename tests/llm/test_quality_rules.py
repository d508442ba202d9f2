"""Quality rules against counts made word by word. All texts are made up."""

import random
import re

from spillway.llm.quality_rules import document_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words, places = WORD.findall(text), {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def prose(rng, n):
    return " ".join(rng.choice(["the", "of", "and", "to", "in"]) if rng.random() < 0.4 else "".join(rng.choices("aeinorst", k=6)) for _ in range(n)) + "."


def test_counts_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\x0b", "a b c d e a b c d e", "a " * 40, "x\nx \nx\n\n\n", "é# <b>*$%&| \U0001f600", "1 2 3 4 5 6 1 2 3 4 5"]
    texts += [" ".join(rng.choices("abc", k=rng.randint(0, 60))).replace("b a", "b\na") for _ in range(200)] + [prose(rng, 30_000)]
    df = spark.createDataFrame([(i, t, None if i % 3 else "en", i) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_words int")
    got = {r.doc_id: r for r in document_rules(df).collect()}
    for i, text in enumerate(texts):
        want = counts(text)
        assert tuple(got[i])[1:6] == want, text
        assert got[i].base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])


def test_text_unlike_its_language_is_left_out(spark):
    rng = random.Random(4)
    usual = [prose(rng, 120) for _ in range(60)]
    unlike = [prose(rng, 120).upper(), " | ".join(prose(rng, 1) for _ in range(120)), " ".join("".join(rng.choices("0123456789", k=5)) for _ in range(120))]
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate(usual + unlike + ["SHORT TEXTS ARE NOT COMPARED " + prose(rng, 8).upper()])], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in document_rules(df).where("kept").collect()}
    assert kept == {*range(60), 63}


def test_no_rows(spark):
    assert document_rules(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []
