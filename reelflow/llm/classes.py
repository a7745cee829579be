"""Text probability under a class-based bigram model.

Words belong to classes; a class follows a class, and a class emits a word. The classes come from
exchange clustering: units are moved between classes as long as that makes the training text likelier.
A unit is one of the commonest words, or all other words that end alike, so this first clustering works on
a table whose size does not depend on the corpus. Then every other word moves to the class that suits the
places where it stands. Only words never seen in training have the class of their ending.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.arrow import stored, sum_arrays, utf8

# Closes each text, and counts as a token that also precedes the first word.
END = b"\n"
WORD_UNITS = 768
ENDINGS = 256
UNITS = WORD_UNITS + ENDINGS
CLASSES = 32
# Added to the class of a token whose word is rare, until its own class is known.
RARE = 64
# Counts of so many words are sent to the tasks; those of rarer words are joined.
COMMON = 1 << 17
HELD_WORDS = 200_000
CLASS_WEIGHT = 0.95


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def key(word: bytes) -> int:
    """The word's XXH64 hash as a signed integer, by which counts are kept."""
    return int.from_bytes(xxhash.xxh64_digest(word), signed=True)


def ending(word: bytes) -> int:
    return xxhash.xxh32_intdigest(word[-3:]) % ENDINGS


def count_words(docs: DataFrame) -> DataFrame:
    """(word, ending, n) of all tokens; ``word`` is the word's key."""

    def rows(counts: Counter) -> pa.RecordBatch:
        words = np.frombuffer(b"".join(map(xxhash.xxh64_digest, counts)), dtype=">i8").astype(np.int64)
        columns = [pa.array(words), pa.array([ending(w) for w in counts], pa.int32()), pa.array(list(counts.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "ending", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in utf8(batch.column(0)):
                counts.update(tokens(text))
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts = Counter()
        if counts:
            yield rows(counts)

    return docs.select("text").mapInArrow(run, "word bigint, ending int, n bigint").groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


class Codes(dict):
    """For each word its place among the common words, or their number plus its ending, found when first asked for."""

    def __init__(self, common: list[int]):
        self.places = {w: i for i, w in enumerate(common)}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= HELD_WORDS:
            self.clear()
        place = self.places.get(key(word))
        self[word] = place = len(self.places) + ending(word) if place is None else place
        return place


def encode(docs: DataFrame, common: list[int]) -> DataFrame:
    """(row, doc_id, codes, rare) of each text, stored: its tokens' codes (32-bit) and the keys of its rare words in order."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, n_common, row = Codes(shared.value), len(shared.value), TaskContext.get().partitionId() << 33
        for batch in batches:
            found, rare = [], []
            for text in utf8(batch.column(1)):
                words = tokens(text)
                at = np.fromiter(map(codes.__getitem__, words), np.int32, len(words))
                found.append(at.tobytes())
                keys = b"".join([xxhash.xxh64_digest(words[i]) for i in np.flatnonzero(at >= n_common)])
                rare.append(np.frombuffer(keys, dtype=">i8").astype(np.int64))
            rows = pa.array(np.arange(row, row + len(found)))
            row += len(found)
            columns = [rows, batch.column(0), pa.array(found, pa.binary()), pa.array(rare, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "codes", "rare"])

    schema = "row bigint, doc_id bigint, codes binary, rare array<bigint>"
    return stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema), "codes")


def joined(column: pa.Array, kind: type) -> np.ndarray:
    """The numbers of all rows, one after the other. Every text closes with ``END``, which so precedes the next one."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def count_pairs(numbers: DataFrame, of: np.ndarray | None, size: int, kind: type = np.int32) -> np.ndarray:
    """How often each unit or class follows each other one: [before, after].

    ``numbers`` has one column of arrays as bytes; ``of`` gives the unit of each number (None: the number itself).
    """
    slices = 32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            at = joined(batch.column(0), kind)
            at = at.astype(np.int64) if of is None else of[at]
            pairs += np.bincount(np.roll(at, 1) * size + at, minlength=size * size)
        parts = [x.tobytes() for x in np.split(pairs, slices)]
        yield pa.RecordBatch.from_arrays([pa.array([f"{i:02}" for i in range(slices)]), pa.array(parts, pa.binary())], ["key", "counts"])

    parts = sum_arrays(numbers.mapInArrow(run, "key string, counts binary")).collect()
    whole = b"".join(bytes(r.counts) for r in sorted(parts)) or bytes(8 * size * size)
    return np.frombuffer(whole, dtype=np.int64).reshape(size, size)


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 12) -> np.ndarray:
    """The class of each unit: every unit in turn moves to where the pairs' likelihood is highest."""
    h = lambda x: x * np.log(np.maximum(x, 1))
    pairs = pairs.astype(float)
    before, after = pairs.sum(axis=1), pairs.sum(axis=0)
    order = np.argsort(-after, kind="stable")
    own = np.empty(len(pairs), dtype=np.int64)
    own[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[own]
    table = member.T @ pairs @ member
    firsts, seconds, diagonal = table.sum(axis=1), table.sum(axis=0), np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for unit in order:
            if not before[unit] + after[unit]:
                continue
            old, loop = own[unit], pairs[unit, unit]
            out = np.bincount(own, pairs[unit], classes)
            into = np.bincount(own, pairs[:, unit], classes)
            out[old] -= loop
            into[old] -= loop
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= loop
            firsts[old] -= before[unit]
            seconds[old] -= after[unit]
            rows, columns = h(table + out) - h(table), h(table + into[:, None]) - h(table)
            both = table[diagonal, diagonal]
            gain = rows.sum(axis=1) - rows[diagonal, diagonal] + columns.sum(axis=0) - columns[diagonal, diagonal] + h(both + out + into + loop) - h(both)
            gain -= h(firsts + before[unit]) - h(firsts) + h(seconds + after[unit]) - h(seconds)
            new = int(gain.argmax())
            moved += new != old
            own[unit] = new
            table[new] += out
            table[:, new] += into
            table[new, new] += loop
            firsts[new] += before[unit]
            seconds[new] += after[unit]
        if not moved:
            break
    return own


def count_contexts(encoded: DataFrame, n_common: int, common: list[int], classes: np.ndarray) -> DataFrame:
    """(word, slot, n): between which classes each word stands; ``classes`` are those of the codes.

    A slot below CLASSES is a class before the word, one below 2 * CLASSES a class after it, and the others
    are pairs of both. Common words are counted within a task; rare ones give a row per occurrence.
    """
    shared = encoded.sparkSession.sparkContext.broadcast((np.array(common, dtype=np.int64), classes))
    names = ["word", "slot", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, classes = shared.value
        counts = np.zeros(n_common * 2 * CLASSES, dtype=np.int32)
        for batch in batches:
            at = joined(batch.column(0), np.int32)
            own = classes[at]
            before, after, often = np.roll(own, 1), np.roll(own, -1), at < n_common
            places = at[often].astype(np.int64) * 2 * CLASSES
            np.add.at(counts, places + before[often], 1)
            np.add.at(counts, places + CLASSES + after[often], 1)
            slots = (2 * CLASSES + before * CLASSES + after)[~often].astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(1).flatten(), pa.array(slots), pa.array(np.ones(len(slots), np.int32))], names)
        found = np.flatnonzero(counts)
        for part in np.array_split(found, len(found) // 100_000 + 1):
            columns = common[part // (2 * CLASSES)], (part % (2 * CLASSES)).astype(np.int32), counts[part]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return encoded.select("codes", "rare").mapInArrow(run, "word bigint, slot int, n int")


def choose_classes(contexts: DataFrame, table: np.ndarray, distinct: np.ndarray, settled: dict[int, int]) -> DataFrame:
    """(word, n, class) of every word: the class under which the places where it stands are likeliest.

    ``table`` counts how classes follow each other and ``distinct`` the words of each; ``settled`` words keep
    their class. Gains are whole numbers, so that their sums do not depend on the order of rows.
    """
    whole = lambda x: np.rint(x * (1 << 20)).astype(np.int64)
    smooth = table + 0.5
    into = np.log(smooth / smooth.sum(axis=1, keepdims=True)) - np.log(smooth.sum(axis=0))
    onward = np.log(smooth / smooth.sum(axis=1, keepdims=True)).T
    gains = whole(np.concatenate([into, onward, (into[:, None] + onward[None]).reshape(-1, CLASSES)]))
    # The last column counts occurrences: a common word's are met once before and once after it.
    once = np.ones((len(gains), 1), dtype=np.int64)
    once[CLASSES : 2 * CLASSES] = 0
    gains, prior = np.hstack([gains, once]), whole(np.log(distinct + 0.5))

    def rows(words: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        best = (sums[:, :CLASSES] + prior).argmax(axis=1)
        own = [settled.get(w, c) for w, c in zip(words.tolist(), best.tolist(), strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(sums[:, CLASSES]), pa.array(own, pa.int32())], ["word", "n", "class"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sums = np.empty(0, dtype=np.int64), np.empty((0, CLASSES + 1), dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            word, slot, n = (c.to_numpy() for c in batch.columns)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            found = np.add.reduceat(gains[slot] * n[:, None], starts)
            if len(words) and words[0] == word[0]:
                found[0] += sums[0]
            elif len(words):
                yield rows(words, sums)
            yield rows(word[starts[:-1]], found[:-1])
            # The last word may go on in the next batch.
            words, sums = word[-1:], found[-1:]
        yield rows(words, sums)

    return contexts.repartition("word").sortWithinPartitions("word").mapInArrow(run, "word bigint, n bigint, class int")


def classify(encoded: DataFrame, words: DataFrame, classes: np.ndarray, log_counts: np.ndarray) -> DataFrame:
    """(doc_id, classes, n_tokens, n_known, log_counts) of each encoded text; ``classes`` has a byte per token.

    Common words have their class and count in the arrays given, by code; rare ones are joined with ``words``.
    A word that ``words`` does not hold has the class of its ending.
    """
    n_common = len(log_counts)
    shared = encoded.sparkSession.sparkContext.broadcast((classes.astype(np.uint8), np.append(log_counts, np.zeros(ENDINGS))))

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, logs = shared.value
        for batch in batches:
            found = []
            for codes in batch.column(2).to_pylist():
                at = np.frombuffer(codes, dtype=np.int32)
                found.append((len(at), int((at < n_common).sum()), float(logs[at].sum()), (classes[at] + RARE * (at >= n_common)).astype(np.uint8).tobytes()))
            if found:
                columns = [pa.array(c, k) for c, k in zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.float64(), pa.binary()), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["row", "doc_id", "n_tokens", "n_common", "log_common", "codes"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for codes, own in zip(batch.column(4).to_pylist(), batch.column(5), strict=True):
                at = np.frombuffer(codes, dtype=np.uint8).copy()
                rare = np.flatnonzero(at >= RARE)
                at[rare] -= RARE
                if len(rare):
                    chosen = own.values.to_numpy() % RARE
                    at[rare] = np.where(chosen < CLASSES, chosen, at[rare])
                found.append(at.tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(found, pa.binary())], ["doc_id", "n_tokens", "n_known", "log_counts", "classes"])

    texts = encoded.select("row", "doc_id", "codes").mapInArrow(start, "row bigint, doc_id bigint, n_tokens bigint, n_common bigint, log_common double, codes binary")
    rare = encoded.select("row", F.posexplode("rare").alias("at", "word")).join(words, "word", "left").groupBy("row").agg(
        F.count("n").alias("n_rare"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log_rare"),
        F.sort_array(F.collect_list(F.col("at").cast("bigint") * RARE + F.coalesce("class", F.lit(CLASSES)))).alias("own"),
    )
    full = texts.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("log_common") + F.coalesce("log_rare", F.lit(0.0))).alias("log_counts"), "codes", "own")
    return full.mapInArrow(finish, "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, classes binary")


@dataclass
class Model:
    """What scoring needs besides the table of words."""

    common: list[int]
    log_counts: np.ndarray
    # By code: of each common word, and then of each ending.
    classes: np.ndarray
    # log10 probability per (count + 0.5) of a word of the second class after one of the first.
    log_step: np.ndarray
    n_tokens: int
    log_total: float


def train(docs: DataFrame) -> tuple[Model, DataFrame]:
    """A model of all texts in ``docs``, and the table of words (word, n, class)."""
    counts = stored(count_words(docs), "words")
    top = counts.orderBy(F.desc("n"), "word").limit(COMMON).collect()
    common = [r.word for r in top]
    encoded = encode(docs, common)
    units = np.array([i if i < WORD_UNITS else WORD_UNITS + r.ending for i, r in enumerate(top)] + list(range(WORD_UNITS, UNITS)))
    pairs = count_pairs(encoded.select("codes"), units, UNITS)
    start = exchange(pairs)
    distinct = np.zeros(UNITS)
    distinct[: len(top[:WORD_UNITS])] = 1
    for r in counts.groupBy("ending").count().collect():
        distinct[WORD_UNITS + r.ending] = r["count"]
    for r in top[:WORD_UNITS]:
        distinct[WORD_UNITS + r.ending] -= 1
    member = np.eye(CLASSES)[start]
    # From the classes of their endings, all other words move to classes of their own choosing.
    settled = dict(zip(common[:WORD_UNITS], start.tolist()))
    contexts = count_contexts(encoded, len(common), common, start[units])
    words = stored(choose_classes(contexts, member.T @ pairs @ member, distinct @ member, settled), "classes")
    own = {r.word: r["class"] for r in words.orderBy(F.desc("n"), "word").limit(COMMON).collect()}
    classes = np.array([own[w] for w in common] + start[WORD_UNITS:].tolist())
    log_counts = np.log10(np.array([r.n for r in top], dtype=float) + 0.5)
    table = count_pairs(classify(encoded, words, classes, log_counts).select("classes"), None, CLASSES, np.uint8)
    # Distinct words by class; each class keeps room for one unknown word.
    distinct = np.zeros(CLASSES)
    for r in words.groupBy("class").count().collect():
        distinct[r["class"]] = r["count"]
    total = int(table.sum()) + 0.5 * (distinct.sum() + 1)
    step = (table + 0.5) / (table + 0.5).sum(axis=1, keepdims=True)
    emitted = table.sum(axis=0) + 0.5 * (distinct + 1)
    log_step = np.log10(CLASS_WEIGHT * step / emitted + (1 - CLASS_WEIGHT) / total)
    return Model(common, log_counts, classes, log_step, int(table.sum()), float(np.log10(total))), words


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score ``docs`` (doc_id, text) under a model of the texts in ``training``.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10
    probability by word frequency alone), score (by the class model, mixed with a little of the former)
    and perplexity. A NULL or empty text is its end alone. Repeated rows are each scored. Without any
    training text every token is unknown.
    """
    model, words = train(training.select(F.lit(0).alias("doc_id"), "text"))
    log_step = model.log_step

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = []
            for classes in batch.column(4).to_pylist():
                at = np.frombuffer(classes, dtype=np.uint8)
                steps.append(float(log_step[np.roll(at, 1), at].sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(steps, pa.float64())], ["doc_id", "n_tokens", "n_known", "log_counts", "log_steps"])

    found = classify(encode(docs, model.common), words, model.classes, model.log_counts)
    found = found.mapInArrow(run, "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_steps double")
    both = F.col("log_counts") + F.col("log_steps")
    return found.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * model.log_total).alias("base_score"),
        both.alias("score"),
        F.pow(F.lit(10.0), -both / F.col("n_tokens")).alias("perplexity"),
    )


def score_held_out(spark, data_dir: str) -> DataFrame:
    """Score all documents, learning from four fifths of them.

    Documents whose crc32 of the id has remainder 1 by 5 are held out and marked so.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return score(docs, docs.where(~held_out)).withColumn("held_out", held_out)
