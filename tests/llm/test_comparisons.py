"""Source divergence, resampling toward a target, and near vectors, against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from reelflow.llm import divergence, embeddings, resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = ["Alpha", "beta", "GAMMA", "straße", "日本", "Ärger", "x1y", "the", "of", "zeta"]


def invented(seed: int, n: int) -> str:
    """Invented text: lines of a few words, some of them repeated."""
    rng = random.Random(seed)
    return "".join(rng.choices(WORDS, [9 - i * 0.8 for i in range(10)])[0] + rng.choice("   \n,-") for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, invented(i % 50, 5 + i % 40), ["en", "de", None][i % 3], ["web", "books", "news", None, ""][i % 5], "mine") for i in range(120)]
    rows += [(200, None, "en", "web", ""), (201, "", "fr", "solo", ""), (202, "123 \n\n --", "fr", "pair", ""), (203, "the\n" * 3000 + "x" * 40_000, "de", "web", "")]
    rows += [rows[0], (None, invented(3, 30), "en", "web", "")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, rank string").repartition(4).cache()


def test_sources_are_compared_exactly(docs):
    found = {tuple(r) for r in divergence.source_divergence(docs, least_docs=20, top_terms=3).collect()}
    groups, spread = defaultdict(Counter), defaultdict(Counter)
    for r in docs.collect():
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (r.text or "").translate(LOWER))
        groups[r.lang or "", r.source or ""].update(terms)
        spread[r.lang or ""].update(set(terms))
    want = set()
    for lang, source in groups:
        kept = [t for t, n in spread[lang].items() if n >= 20]

        def shares(*counts: Counter) -> dict:
            total = sum(c[t] for c in counts for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (sum(c[t] for c in counts) + 5) // total for t in kept}

        own, usual = shares(groups[lang, source]), shares(*[c for g, c in groups.items() if g[0] == lang])
        others = {g[1]: shares(c) for g, c in groups.items() if g[0] == lang and g[1] != source}
        parts = {
            "pair": [(-sum(abs(own[t] - p[t]) for t in kept), name.encode()) for name, p in others.items()],
            "term": [(usual[t] - own[t], t.encode()) for t in kept if groups[lang, source][t] and own[t] > usual[t]],
        }
        for part, items in parts.items():
            ranked = sorted(items)[: 3 if part == "term" else None]
            want |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)}
    assert found == want and {r[0] for r in want} == {"en", "de", "", "fr"}


def test_arrays_are_priced_both_ways():
    rng = np.random.default_rng(1)
    for sizes in ((0, 5), (7, 0), (3, 200), (200, 3), (50, 50)):
        (ids_a, n_a), (ids_b, n_b) = sides = [(np.sort(rng.choice(300, k, False)), rng.integers(1, 10**12, k)) for k in sizes]
        totals = [int(n.sum()) + 5 * 300 for _, n in sides]
        shares = [{t: 1 + 10**9 * (int(dict(zip(ids, n)).get(t, 0)) + 5) // total for t in range(300)} for (ids, n), total in zip(sides, totals)]
        union = set(ids_a.tolist()) | set(ids_b.tolist())
        want = sum(abs(shares[0][t] - shares[1][t]) for t in union), len(union)
        assert divergence.price(ids_a, n_a, totals[0], ids_b, n_b, totals[1]) == want


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_toward_a_target(spark, docs, longest):
    target = spark.createDataFrame([("the Zeta\nof of",), (None,), ("straße 日本",)], "text string")
    found = Counter(tuple(r) for r in resampling.resample(docs, target, percent=30, longest=longest).collect())

    def features(text: str | None) -> tuple[int, list[int]]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    rows = [(r.doc_id, *features(r.text)) for r in docs.collect()]
    corpus, wanted = Counter(b for r in rows for b in r[2]), Counter(b for r in target.collect() for b in features(r.text)[1])
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t)))
    scored = []
    for doc_id, n_words, buckets in rows:
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, n_words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    quota = 30 * len(able) // 100
    want = [(*r, i + 1) for i, r in enumerate(able[:quota])] + [(*r, None) for r in able[quota:]] + [(*r, None) for r in scored if r[1] < 20]
    assert quota > 10 and found == Counter(want)


def near_by_all_pairs(rows: list[tuple]) -> Counter:
    usable = lambda v: v is not None and None not in v and np.isfinite(v).all() and np.any(v)
    whole = {i: np.pad(np.array(v, float), (0, 8 - len(v))) for i, (_, v) in enumerate(rows) if usable(v)}
    links = {i: {j for j, w in whole.items() if j != i and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.9} for i, v in whole.items()}
    out = []
    for i, (vec_id, _) in enumerate(rows):
        reached, open_ = {i}, [i]
        while open_:
            new = links.get(open_.pop(), set()) - reached
            reached |= new
            open_ += new
        least = min(rows[j][0] for j in reached)
        out.append((vec_id, len(links.get(i, ())), least, vec_id == least))
    return Counter(out)


@pytest.mark.parametrize("cells", [1, 9, None])
def test_near_vectors_match_all_pairs(spark, cells):
    """A large group of near copies, loose groups that chain into each other, and vectors that link with nothing."""
    rng = np.random.default_rng(3)
    near = rng.normal(size=8) + 0.05 * rng.normal(size=(300, 8))
    loose = np.repeat(rng.normal(size=(60, 8)), 5, axis=0) + 0.35 * rng.normal(size=(300, 8))
    rows = [(int(i), v.astype("f4").tolist()) for i, v in enumerate(np.concatenate([near, loose, near[:20] * 3, near[:20]]))]
    odd = [None, [0.0] * 8, [1.0, None], [math.nan] * 8, [math.inf, 1.0], [], [0.5, 0.5], [2.0, 2.0, 0.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [rows[5]]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").selectExpr("*", "'mine' as component_id").repartition(3)
    assert Counter(map(tuple, embeddings.near_vectors(df, cells=cells).collect())) == near_by_all_pairs(rows)


def test_pivots_keep_groups_apart(spark):
    """Groups at right angles: tight ones need no comparison, and no loose vector visits another group's cell."""
    pivots = np.eye(4)
    assert len(embeddings.choose_pivots(np.repeat(pivots, 5, axis=0), 10, math.acos(0.95))) == 4
    rng = np.random.default_rng(4)
    rows = [(i, (pivots[i % 4] + (0.01 if i % 4 < 2 else 0.1) * rng.normal(size=4)).tolist(), 1, i) for i in range(400)]
    classes = spark.createDataFrame(rows, "class bigint, embedding array<double>, copies bigint, least bigint")
    placed = embeddings.Layout(pivots, 0.95).survey(classes).settle(classes).collect()
    assert all(r.home is None and r.links == 99 for r in placed if r["class"] % 4 < 2)
    assert any(r.home is not None for r in placed) and not any(r.visits for r in placed)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert divergence.source_divergence(none).count() == 0 and resampling.resample(none, none).count() == 0
    assert resampling.resample(docs, none).count() == docs.count()
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert embeddings.near_vectors(vectors).count() == 0
