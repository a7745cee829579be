"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects a document when one of its measures exceeds a cutoff. Cutoffs are proposed on one half
of the labelled documents and certified on the other: an exact binomial test has to show that a stratum's rules
reject at most a stated share of its good documents. The strata share the allowed error (Bonferroni),
so all guarantees hold together with the stated confidence.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.arrow import add_columns, utf8
from reelflow.session import shared_dir

SYMBOLS = b"#*$%&|<>"
_SPACE_OR_CONTINUATION = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
# Shares between 0 and 1; the rules apply to these.
MEASURES = ["symbol_share", "shout_share", "capital_share", "dup_line_share", "repeat_share", "distinct_loss"]
COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
STEPS = 50


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    twice = np.array([seen[w] > 1 for w in windows] + [False, False])
    twice[1:] |= twice[:-1].copy() | np.concatenate(([False], twice[:-2]))
    return int(twice.sum())


def measure(text: bytes) -> tuple:
    words = text.split()
    n = len(words)
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    doubled = len(lines) - len(set(lines))
    repeated = repeated_words(words)
    capitals, smalls = (len(text) - len(text.translate(None, bytes(range(a, a + 26)))) for a in (65, 97))
    share = lambda part, whole: min(1.0, part / whole) if whole else 0.0
    return (
        n, len(text.translate(None, _SPACE_OR_CONTINUATION)), symbols, doubled, repeated,
        share(symbols, n), share(text.count(b"!"), n), share(capitals, capitals + smalls),
        share(doubled, len(lines)), share(repeated, n), 1 - share(len(set(words)), n),
    )


def measures(docs: DataFrame) -> DataFrame:
    """Add the counts and the shares that the rules use to ``docs``."""

    def compute():
        def columns(batch):
            rows = [measure(t) for t in utf8(batch.column(batch.schema.get_field_index("text")))]
            values = list(zip(*rows, strict=True)) or [()] * 11
            return [pa.array(v, pa.int64() if i < 5 else pa.float64()) for i, v in enumerate(values)]

        return columns

    return add_columns(docs, COUNTS + ", ".join(f"{m} double" for m in MEASURES), compute)


def most_rejected(rejected: int, n: int, error: float) -> float:
    """Upper bound of a share, seen ``rejected`` times in ``n``, that is exceeded with probability ``error``."""
    if rejected >= n:
        return 1.0
    logs = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) for k in range(rejected + 1)]
    low, high = rejected / n, 1.0
    for _ in range(40):
        p = (low + high) / 2
        tail = sum(math.exp(c + k * math.log(p) + (n - k) * math.log1p(-p)) for k, c in enumerate(logs))
        low, high = (p, high) if tail > error else (low, p)
    return high


def propose(counts: dict) -> list[tuple]:
    """Rules of one stratum as (measure, step), the most useful first.

    ``counts`` has, by (measure, label, step), how many documents have the measure in that step. A
    cutoff is worth the bad documents above it less twenty times the good ones.
    """
    found = []
    for rule in MEASURES:
        gain = best = 0
        at = None
        for step in range(STEPS, 0, -1):
            gain += counts.get((rule, 0, step), 0) - 20 * counts.get((rule, 1, step), 0)
            if gain > best:
                best, at = gain, step - 1
        if at is not None:
            found.append((-best, rule, at))
    return [(rule, at) for _, rule, at in sorted(found)]


def first_broken(rules: dict, stratum: str) -> F.Column:
    """Which rule of its stratum's list a document breaks first; NULL if none."""
    broken = F.when(F.lit(False), -1)
    for value, cutoffs in rules.items():
        for i, (rule, at) in enumerate(cutoffs):
            broken = broken.when(F.col(stratum).eqNullSafe(F.lit(value)) & (F.ceil(F.col(rule) * STEPS) > at), i)
    return broken


def learn_rules(measured: DataFrame, labels: DataFrame, stratum: str, allowed: float = 0.03, error: float = 0.05) -> dict:
    """For each stratum its rules as (measure, step of the cutoff).

    ``labels`` has doc_id and quality (1 good, 0 bad); NULLs there are no labels. The rules of a
    stratum together reject at most ``allowed`` of its good documents, and with probability
    1 - ``error`` that holds in all strata at once. Rules join one after another, and the first that
    the test does not pass ends the list. The driver gets counts per stratum, rule and step only.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    rows = measured.select("doc_id", stratum, *MEASURES).join(known, "doc_id")
    holdout = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    steps = F.explode(F.array(*[F.struct(F.lit(m).alias("rule"), F.ceil(F.col(m) * STEPS).alias("step")) for m in MEASURES]))
    tune: dict = defaultdict(dict)
    for value, label, rule, step, n in rows.where(~holdout).select(stratum, "quality", steps.alias("r")).groupBy(stratum, "quality", "r.rule", "r.step").count().collect():
        tune[value][rule, label, step] = n
    rules = {value: propose(counts) for value, counts in tune.items()}
    good: dict = defaultdict(Counter)
    for value, broken, n in rows.where(holdout & (F.col("quality") == 1)).groupBy(stratum, first_broken(rules, stratum)).count().collect():
        good[value][broken] = n
    for value, cutoffs in rules.items():
        n, rejected, certified = sum(good[value].values()), 0, 0
        for i in range(len(cutoffs)):
            rejected += good[value][i]
            if not n or most_rejected(rejected, n, error / len(rules)) > allowed:
                break
            certified = i + 1
        rules[value] = cutoffs[:certified]
    return rules


def apply_rules(measured: DataFrame, rules: dict, stratum: str) -> DataFrame:
    """Add ``base_failed`` (under 50 words, or over half of them repeated) and ``kept``.

    A stratum without certified rules has only the base rule; NULL is a stratum of its own.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & first_broken(rules, stratum).isNull())


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measure ``docs`` (doc_id, text, the stratum), learn rules from ``labels``, and judge every row.

    A NULL or empty text has no words and fails the base rule. Repeated rows are judged alike. The
    measures are kept in the shared checkpoint folder, since learning and judging both read them.
    """
    measured = measures(docs.select("doc_id", F.col(stratum), "text")).drop("text").checkpoint()
    return apply_rules(measured, learn_rules(measured, labels, stratum), stratum)


def judge_documents(spark, data_dir: str) -> DataFrame:
    """Judge all documents, with a stratum per language and the given quality labels."""
    shared_dir(spark)
    judged = judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *MEASURES)
