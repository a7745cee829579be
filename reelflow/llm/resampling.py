"""Drawing the documents of a corpus that read most like a target text collection.

Words and runs of words fall into hashed buckets. A bucket that the target fills more than the corpus
does speaks for a document, and random noise on the documents' weights turns the best ones into a
weighted draw without replacement. Texts repeat many lines, so the features of a line are found once,
however often it stands, and only runs of words that cross a line's end are counted text by text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.arrow import add_columns, stored, sum_arrays, utf8

# Digits, letters with A-Z lower-cased, and bytes outside ASCII belong to words; line feeds stay, the rest is blank.
_WORD_BYTES = bytes(b if b > 127 or b == 10 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
SCALE = 1000


def runs(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of up to ``longest`` words."""
    out = list(words)
    for n in range(2, longest + 1):
        out += [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
    return out


def crossing_runs(text: bytes, longest: int) -> list[bytes]:
    """The runs of up to ``longest`` words that start in one line and end in a later one."""
    words, out, before = [], [], 0
    lines = [line.split() for line in text.translate(_WORD_BYTES).split(b"\n")]
    ends = np.cumsum([len(line) for line in lines]).tolist()
    for line in lines:
        words += line
    for end in sorted({e for e in ends if 0 < e < len(words)}):
        # A run that crosses several line ends belongs to the first of them.
        for start in range(max(before, end - longest + 1), end):
            out += [b" ".join(words[start:stop]) for stop in range(end + 1, min(start + longest, len(words)) + 1)]
        before = end
    return out


class Buckets:
    """Features as bucket numbers, and rows of such numbers as binary columns."""

    def __init__(self, count: int, longest: int):
        self.count, self.longest = count, longest
        self.type = np.dtype(np.uint16 if count <= 1 << 16 else np.uint32)

    def of(self, features: list[bytes]) -> bytes:
        return (np.fromiter(map(crc32, features), np.uint32, len(features)) % self.count).astype(self.type).tobytes()

    def read(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All numbers in a binary column, and how many each row has."""
        sizes = np.array([len(x.as_buffer()) for x in column], dtype=np.int64) // self.type.itemsize
        return np.frombuffer(b"".join(x.as_buffer() for x in column), dtype=self.type), sizes

    def line_features(self, texts: DataFrame) -> DataFrame:
        """(key, n, n_words, features) of each distinct line with a word; ``n`` is how often it stands."""
        lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("n"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, features = [], []
                for line in utf8(batch.column(2)):
                    words = line.translate(_WORD_BYTES).split()
                    n_words.append(len(words))
                    features.append(self.of(runs(words, self.longest)))
                columns = [batch.column(0), batch.column(1), pa.array(n_words, pa.int64()), pa.array(features, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n", "n_words", "features"])

        found = lines.select(line_key("line").alias("key"), "n", "line").mapInArrow(run, "key binary, n bigint, n_words bigint, features binary")
        return stored(found.where("n_words > 0"), "lines")

    def totals(self, rows: DataFrame) -> np.ndarray:
        """How many features each bucket has over all ``rows`` (n, features)."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(self.count, dtype=np.int64)
            for batch in batches:
                numbers, sizes = self.read(batch.column(1))
                sums += np.bincount(numbers, np.repeat(batch.column(0).to_numpy(), sizes), self.count).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([""]), pa.array([sums.tobytes()], pa.binary())], ["key", "counts"])

        found = sum_arrays(rows.select("n", "features").mapInArrow(run, "key string, counts binary")).collect()
        return np.frombuffer(found[0].counts, dtype=np.int64) if found else np.zeros(self.count, dtype=np.int64)

    def gained(self, rows: DataFrame, gains: np.ndarray) -> DataFrame:
        """Replace ``features``, the last column, by ``n_features`` and ``gain``, the sum of their gains."""
        shared = rows.sparkSession.sparkContext.broadcast(gains)

        def compute():
            def columns(batch):
                numbers, sizes = self.read(batch.column(batch.num_columns - 1))
                sums = np.concatenate(([0], np.cumsum(shared.value[numbers])))
                ends = np.cumsum(sizes)
                return [pa.array(sizes), pa.array(sums[ends] - sums[ends - sizes])]

            return columns

        return add_columns(rows, "n_features bigint, gain bigint", compute).drop("features")


def line_key(line: str) -> F.Column:
    return F.unhex(F.md5(line))


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Floored thousandths of the log ratio of each bucket's smoothed shares in target and corpus."""
    s_all, t_all, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    ratio = lambda s, t: (t + 1.0) * (s_all + buckets) / ((s + 1.0) * (t_all + buckets))
    return np.array([math.floor(SCALE * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def draw(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Add ``rank`` to the best ``percent`` of the rows with enough words; equal scores go by doc_id.

    Scores are whole numbers in a narrow range with noise in them, so rows per score are counted
    first, and only rows with the same score are ever sorted together.
    """
    enough = F.col("n_words") >= least_words
    counts = sorted(scored.where(enough).groupBy("score").count().collect(), reverse=True)
    quota, above, ranks = percent * sum(n for _, n in counts) // 100, 0, []
    for score, n in counts:
        if above < quota:
            ranks.append((score, above))
            above += n
    ahead = scored.sparkSession.createDataFrame(ranks, "score bigint, above bigint")
    near = enough & (F.col("score") >= (ranks[-1][0] if ranks else 1 << 62))
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"), "row")) + F.col("above")
    ranked = scored.where(near).join(ahead, "score").withColumn("rank", F.when(place <= quota, place)).drop("above")
    return ranked.unionByName(scored.where(~near).withColumn("rank", F.lit(None).cast("bigint")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of ``docs`` (doc_id, text) by likeness to the texts of ``target`` (text).

    Returns doc_id, n_words, n_features, weight (mean gain of the document's features), score (weight
    plus noise that depends on ``seed`` and doc_id only) and rank (from 1 for the best; NULL if not drawn)
    for every row. Features are runs of up to ``longest`` words.

    A NULL or empty text has no features and weight 0. Texts with fewer than ``least_words`` words are
    never drawn and do not count for the share. Repeated rows are judged and ranked one by one; a NULL
    doc_id has the noise of an empty one and loses ties. With an empty target all buckets are judged by
    the corpus alone. Other columns are ignored.
    """
    hashed = Buckets(buckets, longest)
    whole = lambda df: df.withColumn("text", F.coalesce("text", F.lit("")))
    docs, target = whole(docs.select("doc_id", "text")), whole(target.select("text"))
    outline = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", F.transform(F.split("text", "\n"), line_key).alias("keys"))

    def across(rows: DataFrame) -> DataFrame:
        def compute():
            return lambda batch: [pa.array([hashed.of(crossing_runs(t, longest)) for t in utf8(batch.column(batch.schema.get_field_index("text")))], pa.binary())]

        return add_columns(rows, "features binary", compute)

    outline = stored((across(outline) if longest > 1 else outline).drop("text"), "outline")
    lines, target_lines = hashed.line_features(docs), hashed.line_features(target)
    in_corpus, in_target = hashed.totals(lines), hashed.totals(target_lines)
    if longest > 1:
        in_corpus = in_corpus + hashed.totals(outline.withColumn("n", F.lit(1).cast("bigint")))
        in_target = in_target + hashed.totals(across(target).withColumn("n", F.lit(1).cast("bigint")))

    gains = bucket_gains(in_corpus, in_target)
    judged = hashed.gained(lines.select("key", "n_words", "features"), gains)
    parts = outline.select("row", F.explode("keys").alias("key")).join(judged, "key").drop("key")
    if longest > 1:
        parts = parts.unionByName(hashed.gained(outline.select("row", F.lit(0).cast("bigint").alias("n_words"), "features"), gains))
    sums = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_words", "n_features", "gain")])
    sums = outline.select("row", "doc_id").join(sums, "row", "left").na.fill(0, ["n_words", "n_features", "gain"])

    mean = F.expr("if(n_features = 0, 0, (gain - pmod(gain, n_features)) div n_features)")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-SCALE * F.log(-F.log(even)))
    scored = sums.select("row", "doc_id", "n_words", "n_features", mean.alias("weight")).withColumn("score", F.col("weight") + noise)
    return draw(stored(scored, "scores"), percent, least_words).select("doc_id", "n_words", "n_features", "weight", "score", F.col("rank").cast("bigint").alias("rank"))


def resample_toward_benchmark(spark, data_dir: str) -> DataFrame:
    """Draw a tenth of all documents by likeness to the benchmark's texts, word by word."""
    return resample(*[spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")])
