"""Corpus operators on small texts, against plain Python versions of what they promise."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from reelflow.llm import classes, copies, language, lines, packing, passages, quality, separators, simhash

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id bigint, text string, N_LINES string, sequence_id string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeghilmnorstu", k=rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Invented texts: common lines, copies, a shared passage, a very long one, repeats, empty and NULL."""
    passage, out = " ".join(words(1000, 60)), {}
    for i in range(30):
        out[i] = " ".join(words(i, 120)) + ("\n Common LINE\t" if i < 12 else "\nrare line" if i < 21 else "")
    out[30], out[31] = out[3].upper(), out[3]
    out[32] = " ".join(words(500, 30)) + " " + passage + " " + " ".join(words(501, 30))
    out[33] = " ".join(words(502, 40)) + " " + passage + " " + " ".join(words(503, 5))
    out[34], out[35], out[36], out[37] = None, "", " \n\n ", "x" * 50_000
    out[38] = " ".join(words(504, 9000))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "x") for i, t in texts.items()], SCHEMA).repartition(3).cache()


def test_common_lines_go_and_come_back(spark, docs, texts, tmp_path):
    index = lines.LineIndex(spark, str(tmp_path / "index"), limit=10).insert(docs)
    found = {r.doc_id: r for r in index.drop_lines(docs).collect()}
    count = Counter(k for t in texts.values() for k in {x.strip().lower() for x in (t or "").split("\n")} if k)
    for i, text in texts.items():
        kept = [x for x in (text or "").split("\n") if count[x.strip().lower()] < 10]
        assert (found[i].text, found[i].n_lines) == ("\n".join(kept), len((text or "").split("\n")))
    dropped = lambda: index.drop_lines(docs).agg({"n_dropped": "sum"}).first()[0]
    assert dropped() == 14
    index.delete(docs.where("doc_id < 5"))
    assert dropped() == 0 and {r.refs for r in index.counts().where("refs > 3").collect()} == {9}


def test_cuckoo_filter_deletes_and_grows():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(3000)]
    held = lines.update_filters([], keys[:2000], [])
    assert np.any([f.contains(keys[:2000]) for f in held], axis=0).all()
    held = lines.update_filters(held, [], keys[:1000])
    assert np.any([f.contains(keys[1000:2000]) for f in held], axis=0).all()
    assert np.any([f.contains(keys[:1000]) for f in held], axis=0).mean() < 0.05


def test_lines_stay_known_when_others_leave(spark, tmp_path):
    """A small insert, then a large one, so that shards have several filters when lines leave."""
    rows = [(i, "\n".join(f"line {i} {n}" for n in range(size))) for i, size in enumerate((1000, 4000, 4000))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    index = lines.LineIndex(spark, str(tmp_path / "index"), limit=1).insert(docs.where("doc_id = 0")).insert(docs.where("doc_id > 0"))
    index.delete(docs.where("doc_id = 1"))
    assert {r.doc_id: r.n_dropped for r in index.drop_lines(docs).collect()} == {0: 1000, 1: 0, 2: 4000}


def test_near_copies_match_all_pairs(docs):
    found = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: r.fingerprint & (2**64 - 1) for r in found}
    groups = {i: {i} for i in prints}
    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= 4 and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[j]:
                    groups[k] = groups[i]
    assert {r.doc_id: r.component_id for r in found} == {i: min(g) for i, g in groups.items()}


def test_trie_join_links_all_near_values():
    rng = np.random.default_rng(5)
    values = rng.integers(0, 2**64, 300, dtype=np.uint64)
    near = values[:150] ^ np.uint64(1 << 3) ^ np.uint64(1 << 40)
    values = np.unique(np.concatenate([values, near]))
    labels = simhash.trie_links(values, 0, np.array([4] * 65))
    for i, v in enumerate(values):
        assert (labels[np.bitwise_count(values ^ v) <= 4] == labels[i]).all()


def test_shared_passages(docs):
    found = {(r.doc_id, tuple(r.keep_doc_ids)) for r in passages.repeated_passages(docs).collect()}
    assert found == {(30, (3,)), (31, (3,)), (33, (32,))}
    cut = {r.doc_id: r.text for r in passages.cut_repeated_passages(docs).collect()}
    assert cut[32].split()[30:90] == words(1000, 60) and len(cut[33].split()) < 86


def test_copied_passages_go_to_their_last_word(spark):
    """Invented texts: 40 passages, each whole in two documents, and its middle alone in one before them."""
    rows, left = [], {}
    for i in range(40):
        passage, before, after = words(100 + i, 50 + i), words(200 + i, 35), words(300 + i, 35)
        rows.append((i, " ".join(words(400 + i, 30) + passage[12:-12] + words(500 + i, 30))))
        rows.append((100 + i, " ".join(words(600 + i, 30) + passage + words(700 + i, 30))))
        rows.append((200 + i, " ".join(before + passage + after)))
        left[200 + i] = before + after
    cut = passages.cut_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).where("doc_id >= 200").collect()
    assert {r.doc_id: r.text.split() for r in cut} == left


def test_passage_repeated_in_a_document_goes_everywhere(spark):
    """An invented notice that one text holds once and another three times."""
    notice, own = words(60, 60), [words(61 + i, 80) for i in range(5)]
    rows = [(1, " ".join(own[0] + notice)), (2, " ".join(own[1] + notice + own[2] + notice + own[3] + notice + own[4]))]
    cut = {r.doc_id: r.text.split() for r in passages.cut_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert cut == {1: own[0] + notice, 2: sum(own[1:], [])}


def test_rows_that_share_an_id_are_judged_on_their_own_text(spark):
    """Invented texts: two rows with one doc_id, of which one copies another document."""
    passage, clean = words(70, 60), " ".join(words(71, 40))
    rows = [(1, " ".join(words(72, 50) + passage)), (2, " ".join(words(73, 50) + passage)), (2, clean)]
    cut = passages.cut_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.text.strip() for r in cut) == sorted([rows[0][1], " ".join(words(73, 50)), clean])
    near = spark.createDataFrame([rows[0], (2, rows[0][1]), (2, clean)], "doc_id bigint, text string")
    assert sorted(map(tuple, simhash.keep_one_per_group(near).collect())) == [rows[0], (2, clean)]


def test_edited_passages_meet_beside_other_texts(spark):
    """Families of passages that differ in one word, among others with the same opening: every similar pair is found."""

    def anchor(five: list[str]) -> int:
        return passages._windows(np.frombuffer(b"".join(map(xxhash.xxh64_digest, five)), np.uint64), 5)[0]

    openings = sorted((words(seed, 5) for seed in range(3000, 6000)), key=anchor)
    rows = []
    for block in range(8):
        common = openings[block] + words(2000 + block, 7)
        for family in range(4):
            for member in range(3):
                n = len(rows)
                text = words(7000 + n, 30) + common + words(2100 + 10 * block + family, 7) + words(8000 + n, 41)
                rows.append((n, " ".join(text)))
    bands, found = passages.bands_for(0.8, 0.95), []
    for doc_id, text in rows:
        starts, _, _, keys = passages.paragraphs(text.encode(), bands)
        own = [text.split()[s : s + passages.LENGTH] for s in starts]
        found += [(doc_id, int(s), set(k.tolist()), {tuple(w[i : i + 5]) for i in range(16)}) for s, k, w in zip(starts, keys, own, strict=True)]
    similar = {
        (b[0], b[1]) for a in found for b in found
        if a[0] < b[0] and a[2] & b[2] and len(a[3] & b[3]) >= 0.8 * len(a[3] | b[3])
    }
    assert similar
    spans = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    covered = {(r.doc_id, at) for r in spans for at in range(r.start, r.end)}
    assert similar <= covered


def test_exact_copies(spark, docs, texts, tmp_path):
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[(t or "").lower()].append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in copies.equal_documents(spark, str(tmp_path)).collect()} == want


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    tokenizer, rows = Tokenizer.from_file(path), packing.pack(docs, path).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.start, np.frombuffer(r.tokens, "<u4").tolist()))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        assert sum((t for _, t in sorted(by_doc[i])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in by_sequence.values():
        ends = [o + n for o, n in sorted(parts)]
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] & (ends[-1] - 1) == 0


def test_special_tokens_only_on_request():
    from tokenizers import Tokenizer

    from reelflow.llm.tokens import byte_bpe

    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    tokenizer, bpe = Tokenizer.from_file(path), byte_bpe(path)
    for text in ("a <|endoftext|> b", "<|endoftext|>", "<|endoftext|><|endoftext", " <|endoftext|>\n"):
        assert bpe.encode(text, special=True).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert 50256 not in bpe.encode(text).tolist()


def test_languages(spark):
    made = [(i, " ".join(words(i, 40)) if i % 2 else " ".join(w.translate(str.maketrans("aeiou", "äöüßy")) for w in words(i, 40)), "ab"[i % 2]) for i in range(60)]
    rows = spark.createDataFrame([*made, (90, None, "a"), (91, "12 !", None), (92, "² ½ Ⅷ", None)], "doc_id bigint, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(rows, rows.where("doc_id < 40")).collect()}
    assert all(found[i][0] == "ab"[i % 2] for i in range(40, 60)) and found[90] == found[91] == found[92] == ("und", 0.0)
    assert language.identify(rows, rows.limit(0)).where("lang_pred <> 'und'").count() == 0


def test_quality_rules(spark):
    assert quality.measure("a b c a b c ##\n\nx\nx".encode())[:5] == (9, 10, 2, 1, 6)
    assert quality.most_rejected(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100), abs=1e-6)
    bad = lambda i: " ".join(f"{w}!!" for w in words(i, 60))
    docs = spark.createDataFrame([(i, bad(i) if i % 4 == 0 else " ".join(words(i, 60)), "en") for i in range(1200)], "doc_id bigint, text string, lang string")
    labels = docs.selectExpr("doc_id", "if(doc_id % 4 = 0, 0, 1) as quality")
    judged = quality.judge_quality(docs, labels)
    assert judged.where("kept <> (doc_id % 4 <> 0)").count() == 0
    assert quality.judge_quality(docs, labels.limit(0)).where("not kept").count() == 0


def test_class_model_beats_word_frequency(spark):
    made = [(i, " ".join(f"{'xy'[i % 2]}{w}{'qz'[i % 2]}" for w in words(i % 9, 50))) for i in range(60)] + [(99, None)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string")
    rows = classes.score(docs, docs.where("doc_id < 40")).where("doc_id between 40 and 59").collect()
    assert len(rows) == 20 and all(r.score > r.base_score for r in rows)
    assert classes.score(docs, docs.limit(0)).where("n_known > 0").count() == 0


def test_documents_in_flat_token_files(spark, tmp_path):
    tokens = [5, 6, 9, 9, 7, 7, 7, 7, 7, 9, 8]
    np.array(tokens, "<u2").tofile(tmp_path / "a.bin")
    files = spark.createDataFrame([(str(tmp_path / "a.bin"), 22), (None, 4), (str(tmp_path / "none"), 0)], "path string, length bigint")
    for block in (1, 3, 100):
        found = sorted((r.start, r.n_tokens, r.ended) for r in separators.count_tokens(files, 9, block_tokens=block).collect())
        assert found == [(0, 2, True), (3, 0, True), (4, 5, True), (10, 1, False)]


def test_every_word_has_a_class_of_its_own_choosing(spark):
    # Made-up words that all end alike; those of one kind always follow those of the other.
    rng = random.Random(5)
    first, second = ([f"{kind}{i}zzz" for i in range(600)] for kind in "ab")
    text = lambda a, b: " ".join(w for pair in zip(a, b, strict=True) for w in pair)
    texts = [text(rng.sample(first, 100), rng.sample(second, 100)) for _ in range(120)]
    count = Counter(w for t in texts for w in t.split())
    rare = lambda words: sorted(words, key=lambda w: count[w])[:100]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    ordered, mixed = text(rare(first), rare(second)), " ".join(rare(first) + rare(second))
    held = spark.createDataFrame([(0, ordered), (1, mixed)], "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in classes.score(held, docs).collect()}
    assert scores[0] > scores[1] + 50
