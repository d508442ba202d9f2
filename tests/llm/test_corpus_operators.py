"""Corpus operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import io
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from spillway.llm import decontaminate, line_dedup, mixing, neighbours, similarity, substrings, toxicity, warc

DOCS = "doc_id long, text string, source string, n_lines string"


def made_up_texts(seed: int = 5) -> list[tuple]:
    """Texts with copies, near copies, shared lines, and odd rows; the last column's name clashes on purpose."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    line = " ".join(rng.choices(words, k=12))
    base = rng.choices(words, k=120)
    rows = []
    for i in range(60):
        text = rng.choices(words, k=rng.randint(1, 200))
        if i % 3 == 0:
            text = list(base)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = rng.choice(words)
        text = " ".join(text)
        rows.append((i, text + (f"\n {line.upper() if i % 2 else line}\t\n" if i % 4 else ""), f"s{i % 3}", "x"))
    return [*rows, (60, None, None, None), (61, "", "s0", None), (62, " \n ", "s1", None), (63, "one", "s0", None), (64, "one", "s0", None)]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), DOCS).repartition(3)


def test_lines_shared_by_many_stay_in_the_last_document(docs):
    rows, holders = made_up_texts(), defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[lower(line).strip(" \t\n\x0b\x0c\r")].add(i)
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert len(got) == len(rows)
    for i, text, source, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := lower(x).strip(" \t\n\x0b\x0c\r")) < 40 or len(holders[k]) < 5 or max(holders[k]) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped, got[i].source) == ("\n".join(kept), len(lines), len(lines) - len(kept), source)


def test_documents_link_exactly_where_their_shingles_are_alike(docs):
    sets = {}
    for i, text, *_ in made_up_texts():
        words = lower(text).split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_documents(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(sets)


def test_benchmark_windows_are_found_word_by_word(spark, docs):
    texts = {i: t for i, t, *_ in made_up_texts()}
    items = [(1, " ".join(texts[3].split()[20:45])), (2, texts[5].split()[0].upper()), (3, None), (4, "nowhere to be found"), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows = defaultdict(set)
    for i, text in items:
        words = pattern.findall(lower(text))
        for j in range(len(words) - min(10, len(words)) + 1 if words else 0):
            windows[tuple(words[j : j + 10])].add(i)
    for row in decontaminate.contamination(docs, benchmark).collect():
        words = pattern.findall(lower(texts[row.doc_id]))
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for j in range(len(words) - size + 1):
                if own := windows.get(tuple(words[j : j + size])):
                    found |= own
                    hit |= set(range(j, j + size))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(map(str, found)))


@pytest.mark.parametrize("seed", range(40))
def test_repeated_spans_cover_what_brute_force_covers(seed):
    rng = random.Random(seed)
    length = rng.choice((3, 5, 9))
    texts = [bytes(rng.choices(b"ab" if seed % 2 else b"abcd", k=rng.randint(0, 60))) for _ in range(rng.randint(1, 6))]
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text, spans in zip(texts, substrings.repeated_spans(texts, length), strict=True):
        expected = {j for i in range(len(text) - length + 1) if counts[text[i : i + length]] > 1 for j in range(i, i + length)}
        assert {j for a, b in spans for j in range(a, b)} == expected


def test_a_passage_in_ever_new_surroundings_is_never_compared_in_one_piece(spark, monkeypatch):
    rng = random.Random(3)
    made_up = lambda n: "".join(rng.choices("abcdefgh", k=n))
    licence, length, compare = made_up(70), 40, substrings.repeated_spans

    def bounded(texts, length):
        if sum(map(len, texts)) > 8000:
            raise MemoryError("too many passages in one comparison")
        return compare(texts, length)

    monkeypatch.setattr(substrings, "BATCH", 3000)
    monkeypatch.setattr(substrings, "repeated_spans", bounded)
    texts = [made_up(rng.randint(0, 60)) + licence + made_up(rng.randint(0, 60)) for _ in range(300)]
    texts += [made_up(50) + t for t in texts[:20]] + [texts[0], "-" * 5000, made_up(90), "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: bytes(r.kept).decode() for r in substrings.drop_repeated_strings(rows, length, 16).collect()}
    counts = Counter(t[i : i + length] for t in texts if t for i in range(len(t) - length + 1))
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        gone = {j for a in range(len(text) - length + 1) if counts[text[a : a + length]] > 1 for j in range(a, a + length)}
        assert got[i] == "".join(c for j, c in enumerate(text) if j not in gone)


def test_mix_reads_every_document_and_keeps_to_the_repeat_limit(docs):
    rows = mixing.mixed(docs, max_repeats=2.0, block_tokens=50).collect()
    counts = Counter(r.doc_id for r in rows)
    assert {i for i, t, *_ in made_up_texts() if (t or "").split()} <= set(counts)
    assert max(counts.values()) <= 2
    assert all(0 <= r.mix_order <= 1 and r.n_lines in ("x", None) for r in rows)


def test_temperature_meets_a_target_entropy():
    tokens = [1000, 100, 10]
    exponent = mixing.temperature(tokens, max_repeats=1e9, target_entropy=0.9)
    assert mixing.entropy(mixing.weights(tokens, exponent)) == pytest.approx(0.9, abs=1e-6)


def test_archive_round_trip_and_damage():
    blocks = [b"", b"<p>x</p>" * 1000, "é".encode()]
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:page:1>", "WARC-Date": "1970-01-01T00:00:00Z"}
    records = [warc.record({**headers, "WARC-Payload-Digest": f"sha1:{warc.digest(b)}"}, b) for b in blocks]
    file = io.BytesIO()
    warc.write_archive(file, b"", iter(records))
    assert [b for _, b in warc.read_archive(io.BytesIO(file.getvalue()))] == blocks
    with pytest.raises(warc.ArchiveError):
        list(warc.read_archive(io.BytesIO(file.getvalue()[:-3])))
    with pytest.raises(warc.ArchiveError):
        warc.parse(records[1].replace(b"<p>x", b"<p>y", 1))


def test_pages_with_equal_payloads_become_revisits(spark):
    pages = spark.createDataFrame([(1, "u", "a"), (2, None, "a"), (3, "u", None), (4, "u", "")], "page_id long, url string, html string")
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_pages(warc.write_pages(pages)).collect()}
    assert got == {1: ("revisit", 2, 1), 2: ("response", None, 1), 3: ("revisit", 4, 0), 4: ("response", None, 0)}


def test_neighbours_of_few_vectors_are_exact(spark):
    x = np.random.default_rng(1).standard_normal((100, 8)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, x[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    known = {i: np.array(v) for i, v in rows if i < 100 or i == 103}
    expected = {q: sorted((i for i in known if i != q), key=lambda i: (-(known[i] * known[q]).sum(), i))[:5] for q in range(0, 100, 20)}
    assert got == expected


def test_each_query_is_answered_from_vectors_of_its_own_length(spark):
    x = np.random.default_rng(4).standard_normal((50, 8)).round(3)
    known = {i: v[: 5 if i % 5 == 0 else 8] for i, v in enumerate(x)}
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in known.items()], "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(vectors, vectors.where("vec_id < 10"), k=4).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    alike = {q: [i for i in known if i != q and len(known[i]) == len(known[q])] for q in range(10)}
    assert got == {q: sorted(own, key=lambda i: (-(known[i] * known[q]).sum(), i))[:4] for q, own in alike.items()}


def test_toxic_words_are_learned_by_compression():
    """The insults are made up for this test."""
    rng = random.Random(2)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(500)]
    texts, labels = [], []
    for i in range(600):
        own = rng.choices(words, k=40)
        if i % 4 == 0:
            own[3] = own[20] = rng.choice(["zugglebump", "wimblefrock"])
        texts.append(" ".join(own).encode())
        labels.append(int(i % 4 == 0))
    model = toxicity.fit(texts[:400], labels[:400])
    evidence = toxicity.Evidence(model)
    scores = toxicity.logistic.probability(model.weights, np.array([evidence.strongest(t) for t in texts[400:]]))
    assert ((scores >= 0.7) == np.array(labels[400:], bool)).mean() > 0.95


def test_neighbour_search_finds_nine_tenths_of_the_nearest(spark):
    """Random directions, the hardest case, over several blocks; lengths differ, and a third of the rows are one vector."""
    rng = np.random.default_rng(9)
    x = rng.standard_normal((12_000, 32)) * rng.uniform(0.8, 1.2, (12_000, 1))
    x[::3] = x[0]
    vectors = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(x)), "embedding": list(x)}))
    got = defaultdict(list)
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 200 = 1")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    found = 0
    for q, near in got.items():
        scores = (x * x[q]).sum(axis=1)
        assert all(abs(scores[i] - s) < 1e-12 * 32 for i, s in near) and q not in dict(near)
        assert near == sorted(near, key=lambda v: (-v[1], v[0]))
        scores[q] = -np.inf
        found += len({i for i, _ in near} & set(np.lexsort((np.arange(len(x)), -scores))[:20].tolist()))
    assert len(got) == 60 and found >= 0.9 * 20 * len(got)
