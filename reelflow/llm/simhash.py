"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits, and near copies differ in few of them. The fingerprints form a
binary trie, which is joined with itself: pairs of nodes are followed downwards together, the bits in
which their paths differ are added up, and a pair ends where it has used up its error budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.arrow import add_columns, utf8, without
from reelflow.llm.components import connected_components
from reelflow.session import shared_dir

BLOCKS = 8
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_PLACES = np.arange(8, dtype=np.int64) * 256
# Leaf pairs that are compared in one go.
CHUNK = 1 << 21


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Each bit is the majority of the XXH64 hashes (seed 42) of the text's word shingles; a tie gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    join, k = b" ".join, shingle_words
    hashes = b"".join([xxhash.xxh64_digest(join(words[i : i + k]), 42) for i in range(max(1, len(words) - k + 1))])
    values = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8)
    by_value = np.bincount((values + _BYTE_PLACES).ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits(by_value @ _BITS_OF_BYTE * 2 > len(values)).tobytes())


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add ``fingerprint`` (the 64 bits as a signed integer) to ``docs``."""

    def compute():
        def columns(batch):
            found = [fingerprint(t, shingle_words) for t in utf8(batch.column(batch.schema.get_field_index("text")))]
            return [pa.array(np.array(found, dtype=np.uint64).view(np.int64))]

        return columns

    return add_columns(docs, "fingerprint bigint", compute)


def _pairs(first: np.ndarray, n_first: np.ndarray, second: np.ndarray, n_second: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All index pairs of ranges given by start and length, a bounded number at a time."""
    sizes = n_first * n_second
    ends = np.cumsum(sizes)
    for start in range(0, int(ends[-1]) if len(ends) else 0, CHUNK):
        flat = np.arange(start, min(start + CHUNK, int(ends[-1])))
        at = np.searchsorted(ends, flat, side="right")
        inner = flat - (ends[at] - sizes[at])
        yield first[at] + inner // n_second[at], second[at] + inner % n_second[at]


def trie_links(values: np.ndarray, known_bits: int, budget: np.ndarray) -> np.ndarray:
    """Label sorted distinct ``values`` so that those within the budget of one another share a label.

    ``values`` agree in their first ``known_bits``. ``budget[d]`` is how many of the first d bits may
    differ. A node is a range of values; small pairs of nodes are compared value by value. Labels
    are merged as links are found, so many links of a dense group take no room.
    """
    labels = np.arange(len(values))
    one = np.ones(1, dtype=np.int64)
    low1, high1, low2, high2, errors = 0 * one, len(values) * one, 0 * one, len(values) * one, 0 * one
    for depth in range(known_bits, 65):
        small = (high1 - low1) * (high2 - low2) <= 64 if depth < 64 else np.ones(len(low1), dtype=bool)
        for a, b in _pairs(low1[small], (high1 - low1)[small], low2[small], (high2 - low2)[small]):
            near = np.bitwise_count(values[a] ^ values[b]) <= budget[64]
            _merge(labels, a[near], b[near])
        low1, high1, low2, high2, errors = (x[~small] for x in (low1, high1, low2, high2, errors))
        if not len(low1):
            break
        bit = np.uint64(1 << (63 - depth))
        middle = []
        for low, high in ((low1, high1), (low2, high2)):
            with_bit = (values[low] >> (np.uint64(63 - depth)) | np.uint64(1)) << np.uint64(63 - depth)
            middle.append(np.clip(np.searchsorted(values, with_bit), low, high))
        same = low1 == low2
        children = []
        for left, right in ((0, 0), (0, 1), (1, 0), (1, 1)):
            l1, h1 = (low1, middle[0]) if not left else (middle[0], high1)
            l2, h2 = (low2, middle[1]) if not right else (middle[1], high2)
            wrong = errors + (left != right)
            keep = (h1 > l1) & (h2 > l2) & (wrong <= budget[depth + 1]) & ~(same & (left > right))
            children.append([x[keep] for x in (l1, h1, l2, h2, wrong)])
        low1, high1, low2, high2, errors = (np.concatenate(x) for x in zip(*children, strict=True))
    return labels


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the least label of their groups; every label is the position of a root."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != (up := labels[labels])).any():
            labels[:] = up


def near_fingerprints(values: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column ``fingerprint``) within ``max_bits`` of one another.

    The bits are read from eight starting points, in blocks of eight, around the circle. If two
    fingerprints differ in e bits, then from one of these points on, every stretch of k blocks holds
    at most e * k / 8 of them. So each starting point needs only that budget, and since the first
    block has no error to spare, its value splits the trie into parts for separate tasks. Groups of
    links are reported as links to their least member, at most one per fingerprint and part.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be from 0 to {BLOCKS - 1}")
    budget = np.array([max_bits * -(-d // 8) // BLOCKS for d in range(65)])
    turned = F.explode(F.array(*[F.struct(F.lit(i).alias("start"), F.col("fingerprint").alias("f")) for i in range(BLOCKS)])).alias("t")
    start, f = F.col("t.start"), F.col("t.f")
    block = F.expr("cast(shiftrightunsigned(t.f, 56 - 8 * t.start) & 255 as int)")
    parts = values.select("fingerprint").distinct().select(turned).select((start * 256 + block).alias("part"), f.alias("f"))

    def join(table: pa.Table) -> pa.Table:
        turn = np.uint64(table["part"][0].as_py() // 256 * 8)
        own = table["f"].to_numpy().view(np.uint64)
        turned = own << turn | own >> (np.uint64(64) - turn) if turn else own
        turned = np.sort(turned)
        labels = trie_links(turned, 8, budget)
        back = turned >> turn | turned << (np.uint64(64) - turn) if turn else turned
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table({"a": back[linked].view(np.int64), "b": back[labels[linked]].view(np.int64)})

    return parts.groupBy("part").applyInArrow(join, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; the component is
    named by the least doc_id that links lead to. A NULL or empty text has fingerprint zero, which
    links like any other. Repeated rows each get their row; a NULL doc_id never names a component
    unless all its members are NULL.
    """
    return _grouped(docs, shingle_words, max_bits).drop("row")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The rows of ``near_duplicates`` with ``row``, a digest of the text that tells rows with the same doc_id apart."""
    shared_dir(docs.sparkSession)
    own = fingerprints(docs.select("doc_id", "text", F.xxhash64("text").alias("row")), shingle_words).drop("text").checkpoint()
    least = own.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    component = connected_components(near_fingerprints(own, max_bits)).select(F.col("node").alias("fingerprint"), "component")
    members = least.join(component, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")).checkpoint()
    names = members.groupBy("component").agg(F.min("least").alias("component_id"))
    return own.join(members.join(names, "component").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "row", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` less the near copies: of each component the document with the least doc_id stays.

    Rows that share a doc_id are each judged on their own text; rows without a doc_id stay.
    """
    found = _grouped(docs, shingle_words, max_bits)
    gone = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_id"), F.col("row").alias("_row")).distinct()
    return docs.join(gone, (docs["doc_id"] == gone["_id"]) & (F.xxhash64(docs["text"]) == gone["_row"]), "left_anti")


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, from four-word shingles and at most four differing bits."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
