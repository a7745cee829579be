"""Language identification of texts that may mix languages.

A language is a distribution over byte trigrams. A text is a mixture of languages: expectation-
maximisation estimates how much of it each language wrote, and languages that do not pay for their
parameter in the penalised likelihood are dropped from the mixture.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.arrow import add_columns, sum_arrays, utf8

BUCKETS = 1 << 14
UNDETERMINED = "und"
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def trigrams(text: bytes) -> np.ndarray:
    """The hashed byte trigrams of a text, A-Z lower-cased, in order; the text is framed by spaces."""
    codes = np.frombuffer(b" " + text.lower() + b" ", dtype=np.uint8).astype(np.uint32)
    mixed = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(18)


def has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Learn from every row with a ``lang``: the languages in order, and log-free probabilities [bucket, language].

    The model has 16,384 numbers per language, whatever the corpus size; that is all the driver receives.
    """

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                seen = np.bincount(trigrams(text), minlength=BUCKETS)
                if lang in sums:
                    sums[lang] += seen
                else:
                    sums[lang] = seen.astype(np.int64)
        for lang, seen in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang], pa.string()), pa.array([seen.tobytes()], pa.binary())], ["key", "counts"])

    parts = labelled.where("lang is not null and text is not null").select("lang", "text").mapInArrow(count, "key string, counts binary")
    rows = sorted(sum_arrays(parts).collect())
    counts = np.array([np.frombuffer(r.counts, dtype=np.int64) for r in rows], dtype=float).reshape(-1, BUCKETS)
    return [r.key for r in rows], ((counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)).T.copy()


def mixture(seen: np.ndarray, likelihood: np.ndarray, steps: int = 30, tolerance: float = 1e-3) -> tuple[np.ndarray, float]:
    """Proportions of the languages and the log-likelihood; ``likelihood`` is [trigram, language]."""
    total, shares = seen.sum(), np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(steps):
        new = shares * (likelihood.T @ (seen / (likelihood @ shares))) / total
        moved = np.abs(new - shares).max()
        shares = new
        if moved < tolerance:
            break
    return shares, float(seen @ np.log(likelihood @ shares))


def languages_of(text: bytes, model: np.ndarray) -> np.ndarray:
    """Each language's share of the text; 0 for languages outside the selected set."""
    seen = np.bincount(trigrams(text), minlength=BUCKETS)
    used = np.flatnonzero(seen)
    seen, likelihood = seen[used].astype(float), model[used]
    penalty = 0.5 * np.log(seen.sum())
    chosen = np.arange(model.shape[1])
    shares, fit = mixture(seen, likelihood)
    while len(chosen) > 1:
        fewer = np.delete(np.arange(len(chosen)), shares.argmin())
        new_shares, new_fit = mixture(seen, likelihood[:, chosen[fewer]])
        if new_fit + penalty < fit:
            break
        chosen, shares, fit = chosen[fewer], new_shares, new_fit
    out = np.zeros(model.shape[1])
    out[chosen] = shares
    return out


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its share of the text) and ``lang_shares`` (every selected language) to ``docs``.

    ``labelled`` holds the rows with ``text`` and ``lang`` to learn from. A text that is NULL or has
    no letter, or any text when nothing could be learned, is ``und`` with score 0. Of languages with
    equal shares the first in alphabetical order wins. Repeated rows are judged alike.
    """
    names, model = learn(labelled)
    shared = docs.sparkSession.sparkContext.broadcast((names, model))

    def compute():
        names, model = shared.value

        def columns(batch):
            best, scores, sets = [], [], []
            for text in utf8(batch.column(batch.schema.get_field_index("text"))):
                if not names or not has_letter(text):
                    best.append(UNDETERMINED)
                    scores.append(0.0)
                    sets.append([])
                    continue
                shares = languages_of(text, model)
                top = int(shares.argmax())
                best.append(names[top])
                scores.append(min(1.0, float(shares[top])))
                sets.append([(names[i], float(shares[i])) for i in np.flatnonzero(shares)])
            return [pa.array(best, pa.string()), pa.array(scores, pa.float64()), pa.array(sets, pa.map_(pa.string(), pa.float64()))]

        return columns

    return add_columns(docs, "lang_pred string, score double, lang_shares map<string, double>", compute)


def identify_held_out(spark, data_dir: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of them.

    Documents whose crc32 of the id has remainder 1 by 3 are held out and marked so.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    judged = identify(docs.select("doc_id", "text"), docs.where(~held_out))
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_shares")
