"""Passages that several documents share, also when they stand in the middle of other text.

Documents are cut into overlapping paragraphs of fixed length that start where the hash of the next
five words is least within a stretch of words. The choice depends on nearby words only, so a passage
brings its paragraphs along wherever it is copied: any copied passage of ``stretch + length - 1``
words shares at least one whole paragraph with its source. Paragraphs that collide in a MinHash band
are compared, and similar ones form components, of which one document keeps its text. Around the ends
of what is found this way every run of 20 words is looked up, so a passage is known to its last word.

Two paragraphs of 20 words and 16 different shingles reach a similarity of 0.8 only if they share 15
shingles, that is, a run of 19 words. So within a band each paragraph meets the least one that has
one of its two runs: all paragraphs with a run are similar, and no link between them is lost.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.arrow import add_columns, stored, utf8, without
from reelflow.llm.components import connected_components
from reelflow.session import shared_dir

SHINGLE = 5
LENGTH = 20
STRETCH = 31
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def bands_for(similarity: float, recall: float, rows: int = 1) -> int:
    """How many bands of ``rows`` MinHash values find a pair of this similarity with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` word hashes."""
    n, total = len(words) - size + 1, np.uint64(0)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : n + i]
    return _mix(total)


def paragraphs(text: bytes, bands: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts (in words), content hashes, hashes of all but the last and all but the first word
    [paragraph, 2], and band keys [paragraph, band]; a repeat inside the text has its own row."""
    words = text.lower().split()
    if len(words) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty((0, 2), np.uint64), np.empty((0, bands), np.uint64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), dtype=np.uint64)
    shingles = _windows(hashes, SHINGLE)
    stretches = np.lib.stride_tricks.sliding_window_view(shingles, min(STRETCH, len(shingles)))
    starts = np.unique(stretches.argmin(axis=1) + np.arange(len(stretches)))
    starts = starts[starts <= len(words) - LENGTH]
    whole = _windows(hashes, LENGTH)[starts]
    runs = _windows(hashes, LENGTH - 1)[starts[:, None] + np.arange(2)]
    own = shingles[starts[:, None] + np.arange(LENGTH - SHINGLE + 1)]
    keys = np.empty((len(starts), bands), np.uint64)
    for band in range(bands):
        keys[:, band] = _mix(_mix(own ^ np.uint64(0xA5A5A5A5 * (2 * band + 1))).min(axis=1) + np.uint64(band))
    return starts, whole, runs, keys


def _by_row(docs: DataFrame) -> DataFrame:
    """(doc_id, row, text); ``row`` is a digest of the text and tells rows with the same doc_id apart."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("row"), "text")


def _paragraph_table(docs: DataFrame, bands: int) -> DataFrame:
    """(doc_id, row, start, digest, run0, run1, key0, key1, ...) of all paragraphs, written to the shared folder."""
    names = ["run0", "run1", *[f"key{i}" for i in range(bands)]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [paragraphs(t, bands) for t in utf8(batch.column(2))]
            if not found:
                continue
            starts, digests, runs, keys = (np.concatenate(x) for x in zip(*found, strict=True))
            at = pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found]))
            hashes = [pa.array(x.copy().view(np.int64)) for x in (digests, *runs.T, *keys.T)]
            columns = [batch.column(0).take(at), batch.column(1).take(at), pa.array(starts.astype(np.int32)), *hashes]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "start", "digest", *names])

    schema = "doc_id bigint, row bigint, start int, digest bigint, " + ", ".join(f"{n} bigint" for n in names)
    return stored(_by_row(docs.where("doc_id is not null")).mapInArrow(run, schema), "paragraphs")


def _texts_with(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (doc_id, row, wanted) with the text of each row, which travels compressed: (doc_id, row, packed, wanted)."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [len(t).to_bytes(8) + pa.compress(t, "zstd", asbytes=True) for t in utf8(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.binary())], ["doc_id", "row", "packed"])

    texts = _by_row(docs.where("text is not null")).mapInArrow(compress, "doc_id bigint, row bigint, packed binary")
    return texts.join(wanted, ["doc_id", "row"]).select("doc_id", "row", "packed", "wanted")


def _unpacked(packed: bytes) -> list[bytes]:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd", asbytes=True).lower().split()


def _similar(pairs: DataFrame, places: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (digest, least) whose texts have at least this Jaccard similarity of five-word shingles.

    ``places`` says where each digest stands: (digest, doc_id, row, start).
    """
    texts = _texts_with(docs, places.groupBy("doc_id", "row").agg(F.collect_list(F.struct("digest", "start")).alias("wanted"))).select("packed", "wanted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sets = [], []
            for packed, wanted in zip(utf8(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                words = _unpacked(packed)
                for w in wanted:
                    own = words[w["start"] : w["start"] + LENGTH]
                    digests.append(w["digest"])
                    shingles = {xxhash.xxh64_digest(b" ".join(own[i : i + SHINGLE])) for i in range(len(own) - SHINGLE + 1)}
                    sets.append([int.from_bytes(x, signed=True) for x in shingles])
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["digest", "shingles"])

    shingles = stored(texts.mapInArrow(run, "digest bigint, shingles array<bigint>"), "shingles").dropDuplicates(["digest"])
    both = pairs.join(shingles, "digest").join(shingles.select(F.col("digest").alias("least"), F.col("shingles").alias("others")), "least")
    return both.where(F.size(F.array_intersect("shingles", "others")) >= similarity * F.size(F.array_union("shingles", "others"))).select("digest", "least")


def repeated_passages(docs: DataFrame, similarity: float = 0.8, recall: float = 0.95) -> DataFrame:
    """(doc_id, start, end, keep_doc_ids): the passages of ``docs`` (doc_id, text) that stand in another document too.

    Positions count words; ``end`` is exclusive. ``keep_doc_ids`` are the documents that keep the
    passage: of each component of similar paragraphs the one with the least doc_id. Copied passages
    of 50 words or more are always found, and to their last word, shorter ones from 20 words on by chance;
    edited ones if a paragraph is still similar. A document that holds such a passage several times has each
    of them reported, but the one that keeps it keeps its own repeats. Within a band every paragraph is compared with the least one of the group
    and the least ones that share its first or last 19 words, so a group of any size costs at most three
    comparisons per member. A document without a doc_id is left alone, and
    rows that share a doc_id are not compared with one another; texts under 20 words have no passages.
    """
    return _passages_by_row(docs, similarity, recall).drop("row")


def _passages_by_row(docs: DataFrame, similarity: float = 0.8, recall: float = 0.95) -> DataFrame:
    """The passages of ``repeated_passages`` with the row that holds them: (doc_id, row, start, end, keep_doc_ids)."""
    shared_dir(docs.sparkSession)
    bands = bands_for(similarity, recall)
    table = _paragraph_table(docs, bands)
    keys = F.explode(F.array(*[f"key{i}" for i in range(bands)])).alias("key")
    rows = table.select("doc_id", "row", "start", "digest", "run0", "run1", keys)
    shared = rows.groupBy("key").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi").select("key")
    hits = stored(rows.join(shared, "key"), "collisions")
    met = hits.select("key", "digest", "run0", "run1").distinct()
    groups = F.array("key", F.xxhash64("key", "run0"), F.xxhash64("key", "run1"))
    met = met.select("digest", F.explode(groups).alias("group"))
    least = met.groupBy("group").agg(F.min("digest").alias("least"))
    pairs = met.join(least, "group").where("digest <> least").select("digest", "least").distinct()
    compared = pairs.select("digest").union(pairs.select("least")).distinct()
    places = hits.groupBy("digest").agg(F.min(F.struct("doc_id", "start", "row")).alias("at")).join(compared, "digest").select("digest", "at.*")
    component = connected_components(_similar(pairs, places, docs, similarity))
    members = hits.select("doc_id", "row", "start", "digest").distinct().join(component.withColumnRenamed("node", "digest"), "digest", "left")
    members = members.withColumn("component", F.coalesce("component", "digest"))
    keepers = members.groupBy("component").agg(F.min(F.struct("doc_id", "start")).alias("keeper"))
    copies = members.join(keepers, "component").where("doc_id <> keeper.doc_id")
    found = copies.groupBy("doc_id", "row").agg(F.collect_set(F.struct("start", "component", "keeper")).alias("found"))
    spans = stored(_joined_up(found), "spans")
    parts = spans.select("doc_id", "row", "start", "end", "keep_doc_ids").unionByName(_beyond_ends(spans, members, docs))
    return _merged(parts.groupBy("doc_id", "row").agg(F.collect_list(F.struct("start", "end", "keep_doc_ids")).alias("parts")))


def _beyond_ends(spans: DataFrame, members: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc_id, row, start, end, keep_doc_ids): the runs of 20 words around the ends of ``spans`` that a document with a lesser doc_id has too.

    A passage reaches at most a stretch beyond its outermost paragraphs. All documents with such a
    paragraph are looked at, since the one that keeps it may have less of the passage than another.
    """
    ends = F.explode(F.array(F.struct(F.col("first").alias("component"), F.lit(-1).alias("side")), F.struct(F.col("last").alias("component"), F.lit(1).alias("side"))))
    ends = spans.select(ends.alias("end")).select("end.*").distinct()
    wanted = members.join(ends, "component").groupBy("doc_id", "row").agg(F.collect_set(F.struct("start", "side")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, windows = [], [], []
            for i, (packed, wanted) in enumerate(zip(utf8(batch.column(2)), batch.column(3).to_pylist(), strict=True)):
                words, places = _unpacked(packed), set()
                for w in wanted:
                    places.update(range(w["start"] - STRETCH, w["start"]) if w["side"] < 0 else range(w["start"] + 1, w["start"] + STRETCH + 1))
                at = np.array(sorted(p for p in places if 0 <= p <= len(words) - LENGTH), np.int64)
                if len(at):
                    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words[at[0] : at[-1] + LENGTH])), dtype=np.uint64)
                    ids.append(np.full(len(at), i))
                    starts.append(at)
                    windows.append(_windows(hashes, LENGTH)[at - at[0]])
            if ids:
                own = pa.array(np.concatenate(ids))
                columns = [batch.column(0).take(own), batch.column(1).take(own), pa.array(np.concatenate(starts).astype(np.int32)), pa.array(np.concatenate(windows).view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "start", "window"])

    near = stored(_texts_with(docs, wanted).mapInArrow(run, "doc_id bigint, row bigint, start int, window bigint"), "ends")
    first = near.groupBy("window").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi").select("window", "lo")
    return near.join(first, "window").where("doc_id > lo").select("doc_id", "row", "start", (F.col("start") + LENGTH).alias("end"), F.array("lo").alias("keep_doc_ids"))


def _merged(parts: DataFrame) -> DataFrame:
    """One row for all parts of a document that overlap or touch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = []
            for doc_id, row, parts in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                own: list[list] = []
                for p in sorted(parts, key=lambda p: p["start"]):
                    if not own or p["start"] > own[-1][3]:
                        own.append([doc_id, row, p["start"], p["end"], set()])
                    own[-1][3] = max(own[-1][3], p["end"])
                    own[-1][4].update(p["keep_doc_ids"])
                rows += own
            ids, own_rows, starts, ends, keepers = list(zip(*rows, strict=True)) or [()] * 5
            columns = [pa.array(ids, pa.int64()), pa.array(own_rows, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array([sorted(k) for k in keepers], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "start", "end", "keep_doc_ids"])

    return parts.mapInArrow(run, "doc_id bigint, row bigint, start int, end int, keep_doc_ids array<bigint>")


def _joined_up(found: DataFrame) -> DataFrame:
    """Join paragraphs of a document into passages, each with the components of its first and last one.

    They belong together if they touch, or if in the keeper's text too they follow one another at
    about the same short distance.
    """

    def follows(last: list, start: int, keeper: dict) -> bool:
        gap, (doc_id, end) = start - last[3], last[5]
        return gap <= 0 or gap <= STRETCH and keeper["doc_id"] == doc_id and abs(keeper["start"] - end - gap) <= SHINGLE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = []
            for doc_id, row, found in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                own: list[list] = []
                for f in sorted(found, key=lambda f: f["start"]):
                    start, keeper = f["start"], f["keeper"]
                    if not own or not follows(own[-1], start, keeper):
                        own.append([doc_id, row, start, 0, set(), None, f["component"], 0])
                    own[-1][3], own[-1][5], own[-1][7] = start + LENGTH, (keeper["doc_id"], keeper["start"] + LENGTH), f["component"]
                    own[-1][4].add(keeper["doc_id"])
                rows += [[*x[:4], sorted(x[4]), *x[6:]] for x in own]
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "row", "start", "end", "keep_doc_ids", "first", "last"])

    return found.mapInArrow(run, "doc_id bigint, row bigint, start int, end int, keep_doc_ids array<bigint>, first bigint, last bigint")


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without these runs of words; the white space before a run stays."""
    at = [m.span() for m in _WORD.finditer(text)]
    parts, last = [], 0
    for start, end in sorted(spans):
        parts.append(text[last : at[start][0]])
        last = at[end - 1][1]
    return b"".join(parts) + text[last:]


def cut_repeated_passages(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with each repeated passage left in one document; a document of which no word is left goes."""
    spans = _passages_by_row(docs, similarity).groupBy(F.col("doc_id").alias("_id"), F.col("row").alias("_row")).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    same = (F.col("doc_id").cast("bigint") == F.col("_id")) & (F.xxhash64("text") == F.col("_row"))
    joined = without(docs, ["_id", "_row", "_spans"]).join(spans, same, "left").drop("_id", "_row")

    def compute():
        def columns(batch):
            texts = utf8(batch.column(batch.schema.get_field_index("text")))
            spans = batch.column(batch.schema.get_field_index("_spans")).to_pylist()
            cut = [cut_words(t, [(s["start"], s["end"]) for s in found]) if found else t for t, found in zip(texts, spans, strict=True)]
            gone = [bool(found) and not t.split() for t, found in zip(cut, spans, strict=True)]
            return [pa.array(cut, pa.binary()).cast(pa.string()), pa.array(gone)]

        return columns

    return add_columns(joined, "text string, _gone boolean", compute).where("not _gone").drop("_gone", "_spans").select(*docs.columns)


def repeated_passages_of_documents(spark, data_dir: str) -> DataFrame:
    """The passages that a document shares with one that keeps them, over all documents."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
