"""How far apart the vocabularies of sources are.

The documents of a language come from several sources. Two sources are compared by the share that each
of the language's common terms has in them, and each source is also held against its whole language,
which names the terms that set it apart. A source's counts are kept as arrays sorted by term id, cut
into blocks of ids, so that a task merges two arrays of bounded length however large a vocabulary is.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.arrow import stored, utf8

# Shares are whole billionths; every term's count is raised by SMOOTHING.
SCALE = 1_000_000_000
SMOOTHING = 5
# Ids in a block are at most this many.
BLOCK_BITS = 16
HELD_TERMS = 400_000
# Letters, with A-Z lower-cased, and all bytes of characters outside ASCII; anything else ends a term.
_TERM_BYTES = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split(b" ")


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_docs), summed within each task as far as its memory allows."""

    def rows(counts: dict, spread: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            found.pop(b"", None)
            n = len(found)
            columns = [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(found), pa.binary()).cast(pa.string())]
            columns += [pa.array(list(found.values()), pa.int64()), pa.array(map(spread[lang, source].__getitem__, found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "n_docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, spread, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2)), strict=True):
                found, group = terms(text), (lang, source)
                held -= len(counts[group])
                counts[group].update(found)
                spread[group].update(set(found))
                held += len(counts[group])
                if held > HELD_TERMS:
                    yield from rows(counts, spread)
                    counts, spread, held = defaultdict(Counter), defaultdict(Counter), 0
        yield from rows(counts, spread)

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n bigint, n_docs bigint")


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(SCALE * (count + SMOOTHING) / total), three digits at a time so that no product overflows."""
    rest, out = counts + SMOOTHING, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // total
        rest %= total
    return out + 1


def price(ids_a: np.ndarray, n_a: np.ndarray, total_a: int, ids_b: np.ndarray, n_b: np.ndarray, total_b: int) -> tuple[int, int]:
    """Summed difference of the shares of all terms that either array has, and how many terms those are.

    The shorter array gallops through the longer one: its ids are looked up in order, each search
    starting from where the one before ended.
    """
    if len(ids_a) > len(ids_b):
        ids_a, n_a, total_a, ids_b, n_b, total_b = ids_b, n_b, total_b, ids_a, n_a, total_a
    at = np.searchsorted(ids_b, ids_a)
    both = np.append(ids_b, -1)[at] == ids_a
    share_a, share_b = shares(n_a, total_a), shares(n_b, total_b)
    none_a, none_b = (int(shares(np.zeros(1, dtype=np.int64), t)[0]) for t in (total_a, total_b))
    only_b = np.ones(len(ids_b), dtype=bool)
    only_b[at[both]] = False
    value = np.abs(share_a[both] - share_b[at[both]]).sum() + np.abs(share_a[~both] - none_b).sum() + np.abs(share_b[only_b] - none_a).sum()
    return int(value), len(ids_a) + len(ids_b) - int(both.sum())


def _merge_pair(first: pa.Table, second: pa.Table) -> pa.Table:
    known = (first if len(first) else second).slice(0, 1).to_pylist()[0]
    sides = []
    for side, total in ((first, known["total_a"]), (second, known["total_b"])):
        ids, n = (np.frombuffer(side[c][0].as_py() if len(side) else b"", dtype=np.int64) for c in ("ids", "counts"))
        sides += [ids, n, total]
    value, covered = price(*sides)
    return pa.table({c: [known[c]] for c in ("lang", "a", "b")} | {"value": [value], "covered": [covered]})


def _sorted_array(group: pa.Table) -> pa.Table:
    ids, n = (group[c].to_numpy() for c in ("id", "n"))
    order = np.argsort(ids)
    row = {c: [group[c][0].as_py()] for c in ("lang", "source", "block")}
    return pa.table(row | {"ids": [ids[order].tobytes()], "counts": [n[order].tobytes()]})


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the sources of each language by the terms that ``least_docs`` of its documents hold.

    Returns lang, source, part, item, value, rank. In part ``pair`` the item is another source of the
    language and the value the summed difference of all terms' shares, in billionths. In part ``term`` it
    is a term that the source uses more than its language does, and only the first ``top_terms`` are
    given. Ranks count from the greatest value; equal values go by the item's bytes.

    NULL in text, lang or source counts as empty. A source without any common term is compared like
    others, all its terms having the same share; in a language without common terms all pairs have
    value 0. A language with one source has no pairs. Repeated rows count as documents of their own,
    and no row gives no result. Pairs are as many as the result has; nothing else grows with their number but
    the arrays that they share.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    by_source = count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    uses = F.collect_list(F.struct("source", "n")).alias("uses")
    kept = by_source.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"), uses).where(F.col("n_docs") >= least_docs)
    kept = stored(kept.select(F.monotonically_increasing_id().alias("id"), "lang", "term", F.col("n").alias("n_lang"), "uses"), "terms")

    counts = kept.select("id", "lang", "term", "n_lang", F.inline("uses"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("n_lang").alias("n_lang"))
    groups = docs.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    groups = groups.join(languages, "lang", "left").select(
        "lang", "source", F.coalesce("v", F.lit(0)).alias("v"),
        F.expr(f"coalesce(n, 0) + {SMOOTHING} * coalesce(v, 0)").alias("total"), F.expr(f"n_lang + {SMOOTHING} * v").alias("total_lang"),
    )
    groups = stored(groups, "sources")

    second = groups.select("lang", F.col("source").alias("b"), F.col("total").alias("total_b"))
    pairs = groups.select("lang", "v", F.col("source").alias("a"), F.col("total").alias("total_a")).join(second, "lang").where("a < b")
    block = F.shiftright("id", BLOCK_BITS).alias("block")
    arrays = counts.select("lang", "source", block, "id", "n").groupBy("lang", "source", "block")
    arrays = stored(arrays.applyInArrow(_sorted_array, "lang string, source string, block bigint, ids binary, counts binary"), "counts")
    keys = ["lang", "a", "b", "block"]
    columns = [*keys, "total_a", "total_b", "ids", "counts"]
    side = lambda name: arrays.withColumnRenamed("source", name).join(pairs, ["lang", name]).select(*[F.col(c).alias(c) for c in columns]).groupBy(*keys)
    merged = side("a").cogroup(side("b")).applyInArrow(_merge_pair, "lang string, a string, b string, value bigint, covered bigint")
    merged = merged.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("covered").alias("covered"))
    # Terms that neither source has all have the same difference.
    absent = F.expr(f"(v - coalesce(covered, 0)) * abs({SMOOTHING * SCALE} div total_a - {SMOOTHING * SCALE} div total_b)")
    value = F.when(F.col("v") > 0, F.coalesce("value", F.lit(0)) + absent).otherwise(0)
    priced = pairs.join(merged, ["lang", "a", "b"], "left").select("lang", "a", "b", value.alias("value"))
    both_ways = F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))

    share = lambda n, total: F.expr(f"cast({n} + {SMOOTHING} as decimal(20, 0)) * {SCALE} div {total}")
    typical = counts.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), (share("n", "total") - share("n_lang", "total_lang")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.withColumn("rank", rank).select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("bigint").alias("value"), "rank")
    return ranked(priced.select("lang", both_ways, "value"), "pair").unionByName(ranked(typical.where("value > 0"), "term").where(F.col("rank") <= top_terms))


def divergence_of_documents(spark, data_dir: str) -> DataFrame:
    """Compare the sources of all documents, language by language."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
