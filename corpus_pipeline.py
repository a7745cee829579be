"""The corpus pipeline: from raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir), where ``docs`` is what its predecessor kept.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.arrow import quoted
from reelflow.llm.language import UNDETERMINED, identify
from reelflow.llm.lines import drop_common_lines
from reelflow.llm.packing import pack
from reelflow.llm.passages import cut_repeated_passages
from reelflow.llm.simhash import keep_one_per_group
from reelflow.session import new_run_dir

# Below this share of its main language a text is a jumble rather than a text with quotations.
LEAST_SHARE = 0.4


def _apply(operator: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """The documents that ``operator`` leaves, with the columns of ``docs``.

    It sees ``doc_id``, ``text`` and ``lang``. All columns but the text travel in one struct, so
    that none can clash with a column that the operator adds or works with.
    """
    others = F.struct(*[quoted(c) for c in docs.columns if c.lower() != "text"]).alias("carried")
    result = operator(docs.select("doc_id", "text", "lang", others))
    return result.select(*[F.col(c if c.lower() == "text" else f"carried.{quoted(c)}").alias(c) for c in docs.columns])


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a main language, learned from those that carry one; ``lang`` keeps its given value."""

    def with_main_language(given: DataFrame) -> DataFrame:
        judged = identify(given, given)
        return judged.where((judged["lang_pred"] != UNDETERMINED) & (judged["score"] >= LEAST_SHARE))

    return _apply(with_main_language, docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them hold; one left without any word goes."""
    return _apply(drop_common_lines, docs).where(r"text rlike '[^\\x20\\x09-\\x0D]'")


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return _apply(lambda given: keep_one_per_group(given, shingle_words=4, max_bits=4), docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which each passage that several of them share stands in one only."""
    return _apply(cut_repeated_passages, docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of 2,048 tokens, as pieces of documents."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("passage_dedup", passage_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result but the last is written to the shared folder and read again."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)
