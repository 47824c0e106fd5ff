"""What each quality filter removes, alone and together with the others.

Filters interact: a document that fails several of them is removed by whichever
runs first. Every document is reduced to the set of filters that it fails, and
documents are counted by that set. From these counts follows what each coalition
of filters removes, for all 32 of them, and from the coalitions everything else:
what a step removes in any order of the filters is the difference between two
coalitions, and a filter's fair share is its Shapley value.

Shapley values are the weighted least-squares fit of one number for each filter
to what the coalitions remove, where the numbers add up to the removals of all
filters. The fit is solved in fractions, so it is exact.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
EVERY = (1 << len(FILTERS)) - 1
ORDERS = factorial(len(FILTERS))
WORDS = "[\\x20\\x09-\\x0D]+"
FEWEST_WORDS = 50
STEP = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long")


def failed_alone(text: Column) -> Column:
    """Bits of the filters A to D, which look at nothing but the text itself."""
    words = F.array_remove(F.split(text, WORDS), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    failures = [
        F.size(words) < FEWEST_WORDS,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * capitals.cast("long") > 5 * F.length(text).cast("long"),
        text.rlike("[#$%&*|]"),
    ]
    return sum(F.when(failure, 1 << i).otherwise(0) for i, failure in enumerate(failures))


def failure_counts(docs: DataFrame, labels: DataFrame, text: str = "text", part: str = "source") -> DataFrame:
    """Documents by ``part`` and by the set of filters that they fail, as ``failed``.

    Has ``n``, and of these ``good`` and ``toxic`` documents. Filter E fails a
    text that a document with a smaller id has too. Texts are told apart by
    their SHA-256 digests. Each text's documents are counted before they meet,
    so a text that is copied a million times costs no more than others.
    """
    content = F.coalesce(docs[text], F.lit(""))
    judged = docs.select("doc_id", F.coalesce(docs[part].cast("string"), F.lit("")).alias("part"),
                         F.unhex(F.sha2(content.cast("binary"), 256)).alias("digest"), failed_alone(content).alias("failed"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = judged.join(marks, "doc_id", "left").withColumns(
        {name: F.coalesce(name, F.lit(False)) for name in ("good", "toxic")})
    # Rows that repeat an id are no copies of a smaller one.
    same = ["digest", "part", "failed", "good", "toxic"]
    by_id = marked.groupBy("doc_id", *same).agg(F.count("*").alias("n"))
    texts = by_id.groupBy(*same).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("doc_id"), F.min_by("n", "doc_id").alias("at_least_id"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("without_id"))
    least = F.min("doc_id").over(Window.partitionBy("digest"))
    firsts = F.col("without_id") + F.when(F.col("doc_id") == least, F.col("at_least_id")).otherwise(0)
    split = texts.withColumn("firsts", firsts).select("part", "good", "toxic", F.explode(F.array(
        F.struct("failed", F.col("firsts").alias("n")),
        F.struct(F.col("failed").bitwiseOR(1 << 4).alias("failed"), (F.col("n") - F.col("firsts")).alias("n")))).alias("x"))
    return split.groupBy("part", "x.failed").agg(
        F.sum("x.n").alias("n"), *[F.sum(F.when(F.col(name), F.col("x.n")).otherwise(0)).alias(name) for name in ("good", "toxic")])


def coalition_removals(failing: dict[int, int]) -> list[int]:
    """What each coalition of filters removes, from the documents by the filters that they fail."""
    return [sum(n for failed, n in failing.items() if failed & coalition) for coalition in range(EVERY + 1)]


def solved(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """The solution of linear equations, by elimination in fractions."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(j for j in range(i, len(rows)) if rows[j][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for j in range(len(rows)):
            if j != i and rows[j][i]:
                rows[j] = [x - rows[j][i] * y for x, y in zip(rows[j], rows[i])]
    return [row[-1] for row in rows]


def shapley_values(removals: list[int]) -> list[Fraction]:
    """Each filter's share in what all of them remove.

    Minimises the squared differences between what a coalition removes and the
    sum of its filters' shares, weighted by the Shapley kernel, under the
    condition that all shares add up to what all filters remove. The condition's
    multiplier is the last unknown of the normal equations.
    """
    n = len(FILTERS)
    normal = [[Fraction(0)] * (n + 1) for _ in range(n + 1)]
    right = [Fraction(0)] * n + [Fraction(removals[EVERY])]
    for coalition in range(1, EVERY):
        members = [i for i in range(n) if coalition >> i & 1]
        weight = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            right[i] += weight * removals[coalition]
            for j in members:
                normal[i][j] += weight
    for i in range(n):
        normal[i][n] = normal[n][i] = Fraction(1)
    return solved(normal, right)[:n]


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All steps of all orders for one part, from its few rows of :func:`failure_counts`."""
    removed, good, toxic = (coalition_removals(dict(zip(counts["failed"].tolist(), counts[name].tolist())))
                            for name in ("n", "good", "toxic"))
    total = int(counts["n"].sum())
    shares = [int(value * ORDERS) for value in shapley_values(removed)]
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            rows.append((counts["part"].iloc[0], "".join(FILTERS[j] for j in order), step, total - removed[after], here,
                         removed[1 << i] - here, removed[EVERY] - removed[EVERY ^ 1 << i],
                         good[after] - good[before], toxic[after] - toxic[before], shares[i]))
            before = after
    return pd.DataFrame(rows, columns=[field.split()[0] for field in STEP.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame, text: str = "text", part: str = "source") -> DataFrame:
    """What five filters remove in each part of ``docs``, for every order in which they can run.

    The filters fail a text with A: under 50 words; B: under 65 % different
    words; C: over 5 % capitals A to Z; D: any of ``#$%&*|``; E: a copy in a
    document with a smaller id, wherever that one is and whether or not it is
    removed.

    Returns for each ``part``, ``filter_order`` and ``step`` what is ``kept``
    after the step, ``removed`` by it, ``redundant`` (fails the step's filter
    but went earlier), ``unique_fails`` (fails no other filter), the good and
    toxic documents among the removed ones, and ``shapley``, the filter's
    removals summed over all orders.

    A null text is empty; a null part is the empty string. Documents without an
    id are no copies and have none. Repeated rows count each. A document is good
    or toxic if any of its labels says so. An empty table gives an empty result.
    """
    return failure_counts(docs, labels, text, part).groupBy("part").applyInPandas(audit_part, STEP)


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents, for each of their sources."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(docs, labels)
