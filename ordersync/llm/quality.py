"""Text quality scores from a sparse ensemble of readable rules."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersync.llm.storage import Scratch
from ordersync.llm.textarrays import pieces, prefix_sums, span_hashes, words
from ordersync.llm.workers import lean

#: Labelled rows that a model is fitted on, at most.
TRAINING_ROWS = 20_000

STATISTICS = (
    "words", "word_length", "upper_share", "sign_share", "digit_share", "bare_sign_words", "repeated_next", "distinct_words",
)


def _statistics(column: pa.Array) -> Iterator[np.ndarray]:
    """One row of `STATISTICS` for each text."""
    for piece in pieces(column):
        data = piece.data
        upper = (data >= 65) & (data <= 90)
        lower = (data >= 97) & (data <= 122)
        digit = (data >= 48) & (data <= 57)
        sign = (data > 32) & (data < 127) & ~upper & ~lower & ~digit

        def count(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])

        starts, ends, first = words(piece)
        hashes = span_hashes(prefix_sums(data), starts, ends)
        signs = np.concatenate([[0], np.cumsum(sign)])
        row = np.repeat(np.arange(len(piece)), np.diff(first))
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
        order = np.lexsort([hashes, row])
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
        n = np.diff(first)
        some, solid = np.maximum(n, 1), np.maximum(count(data > 32, piece.offsets), 1)
        yield np.stack(
            [
                n,
                count(data > 32, piece.offsets) / some,
                count(upper, piece.offsets) / solid,
                count(sign, piece.offsets) / solid,
                count(digit, piece.offsets) / solid,
                count(signs[ends] - signs[starts] == ends - starts, first) / some,
                count(again, first) / some,
                count(new, first) / some,
            ],
            axis=1,
        ).astype(np.float64)


def with_statistics(docs: DataFrame, text: str = "text", drop_text: bool = False) -> DataFrame:
    """Add a struct column `statistics` with the shares and counts that rules are made of."""
    docs = docs.drop("statistics")
    kind = T.StructType([T.StructField(x, T.DoubleType()) for x in STATISTICS])
    place = docs.columns.index(text)
    held = [i for i, x in enumerate(docs.columns) if not (drop_text and x == text)]
    names = [docs.columns[i] for i in held]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros((0, len(STATISTICS))), *_statistics(batch.column(place))])
            struct = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(x)) for x in found.T], list(STATISTICS))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in held), struct], [*names, "statistics"])

    return docs.mapInArrow(lean(run), T.StructType([*(docs.schema[x] for x in names), T.StructField("statistics", kind)]))


@dataclass(frozen=True)
class Rule:
    """All of some conditions (statistic, is above, threshold)."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        """The rule as a Spark condition on the column `statistics`."""
        parts = [F.col(f"statistics.{x}") > t if above else F.col(f"statistics.{x}") <= t for x, above, t in self.conditions]
        return reduce(Column.__and__, parts)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; `score` is the probability of label 1."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        terms = [F.when(rule.column(), w).otherwise(0.0) for rule, w in self.weights]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.intercept))))


_SPLIT = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)")


def tree_rules(description: str) -> set[Rule]:
    """Every path from the root of a printed tree as a rule; conditions on one statistic are merged."""
    rules, path = set(), []
    for line in description.splitlines():
        if not (m := _SPLIT.match(line)):
            continue
        depth = len(m[1])
        path = [x for x in path if x[0] < depth] + [(depth, STATISTICS[int(m[2])], m[3] == ">", float(m[4]))]
        merged: dict[tuple[str, bool], float] = {}
        for _, name, above, threshold in path:
            old = merged.get((name, above), threshold)
            merged[name, above] = max(old, threshold) if above else min(old, threshold)
        rules.add(Rule(tuple(sorted((name, above, t) for (name, above), t in merged.items()))))
    return rules


def fit_rules(labelled: DataFrame, label: str = "label", trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit a rule ensemble on rows with `statistics` and a label 0 or 1.

    A small forest proposes rules; a logistic regression with an L1 penalty
    gives most of them no weight.  At most `TRAINING_ROWS` rows are used, chosen
    by a hash.  Rows without a label are left out.  With one label only, or no
    rows, the score is that label's share (0.5 without rows).
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), "statistics")
    rows = rows.orderBy(F.xxhash64("statistics", "label")).limit(TRAINING_ROWS).select("label", "statistics").cache()
    n, ones = rows.agg(F.count("*"), F.sum("label")).first()
    if not n or ones in (0, n):
        share = (ones + 0.5) / (n + 1) if n else 0.5
        return RuleModel(float(np.log(share / (1 - share))), ())
    flat = rows.select("label", "statistics.*")
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(flat)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=1).fit(vectors)
    rules = sorted({r for tree in forest.trees for r in tree_rules(tree.toDebugString)}, key=lambda r: r.conditions)
    hits = rows.select("label", *(r.column().cast("double").alias(f"r{i}") for i, r in enumerate(rules)))
    hits = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(hits)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=50).fit(hits)
    rows.unpersist()
    weights = tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients) if w)
    return RuleModel(float(lasso.intercept), weights)


def held_out(key: str = "doc_id") -> Column:
    """The third of all rows that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, scratch: Scratch | None = None, keep_text: bool = False) -> DataFrame:
    """Score every document with rules learnt from labels (doc_id, quality).

    Adds held_out (labels of these rows weren't used), score (0 to 1; higher: a
    good text likelier) and predicted (1 from a score of 0.5).  Scores depend on
    the whole text alone.  NULL and empty texts have zero statistics and a score
    like any other.  All rows and columns stay, but the text only with
    `keep_text`; existing columns of these names are replaced.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    docs = docs.drop("held_out", "score", "predicted")
    known = scratch.keep(with_statistics(docs, drop_text=not keep_text), "statistics")
    taught = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    model = fit_rules(known.select("doc_id", "statistics").where(~held_out()).join(taught, "doc_id"))
    scored = known.withColumn("held_out", held_out()).withColumn("score", model.score()).drop("statistics")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all `documents`, learnt from two thirds of `labels`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
