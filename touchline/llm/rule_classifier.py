"""Text quality as a sparse set of readable rules.

Trees are grown over simple statistics of labelled texts.  Every path from a
root is a rule, a conjunction of thresholds.  A logistic regression with an L1
penalty keeps the few rules that matter, and the result is compiled into one
column expression, so scoring needs no model at run time.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.graph import staged
from touchline.llm.suffix_tree import held_out

#: Labelled rows to learn from; beyond that, those with the smallest hash of their id.
MAX_LABELLED = 50_000
_CONDITION = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def with_text_shape(docs: DataFrame) -> DataFrame:
    """Append _shape, a struct of statistics of the text; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    count = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    lines = F.split(text, "\n")
    out = docs.withColumn("_split", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    words = F.greatest(F.size("_split"), F.lit(1))
    size = F.greatest(F.length(text), F.lit(1))
    stats = {
        "words": F.size("_split"),
        "distinct_words": F.size(F.array_distinct("_split")) / words,
        "word_length": F.length(text) / words,
        "symbols": count(r"[#*$%&|<>{}\[\]\\^~=+@_]+") / size,
        "digits": count(r"\d+") / size,
        "capitals": count(r"\p{Lu}+") / size,
        "stops": count(r"[.!?]+") / words,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "words_per_line": F.size("_split") / F.size(lines),
    }
    return out.withColumn("_shape", F.struct(*(v.cast("double").alias(k) for k, v in stats.items()))).drop("_split")


def tree_rules(description: str, names: list[str]) -> set[tuple[tuple[str, str, float], ...]]:
    """Every path of the trees in a forest's text form, as tuples of conditions."""
    rules, path = set(), []
    for line in description.splitlines():
        found = _CONDITION.match(line)
        if not found:
            continue
        depth = len(found[1])
        path = [x for x in path if x[0] < depth] + [(depth, (names[int(found[3])], found[4], float(found[5])))]
        rules.add(tuple(sorted(x[1] for x in path)))
    return rules


def rule_column(rule: tuple[tuple[str, str, float], ...], shape: str = "_shape") -> Column:
    """1.0 where all conditions of a rule hold, else 0.0."""
    holds = F.lit(True)
    for name, sign, limit in rule:
        value = F.col(f"{shape}.{name}")
        holds = holds & (value <= limit if sign == "<=" else value > limit)
    return holds.cast("double")


def fit_rules(labelled: DataFrame, label: str, trees: int = 12, depth: int = 3, penalty: float = 0.002,
              seed: int = 7) -> Column:
    """Learn from rows with _shape and a 0/1 label; returns the score as a column over _shape."""
    names = labelled.schema["_shape"].dataType.names
    table = labelled.select(F.col(label).cast("double").alias("label"), "_shape", "_shape.*")
    classes = {r["label"] for r in table.select("label").distinct().limit(3).collect()}
    if len(classes) < 2:
        return F.lit(float(classes.pop()) if classes else 0.5)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, minInstancesPerNode=5).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(table))
    rules = sorted(tree_rules(forest.toDebugString, names))
    if not rules:
        return F.lit(table.agg(F.avg("label")).first()[0])
    ruled = table.select("label", *(rule_column(r).alias(f"r{i}") for i, r in enumerate(rules)))
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(
        VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(ruled))
    total = F.lit(float(model.intercept))
    for weight, rule in zip(model.coefficients, rules):
        if abs(weight) > 1e-6:
            total = total + rule_column(rule) * float(weight)
    return 1 / (1 + F.exp(-total))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                   max_labelled: int = MAX_LABELLED) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of (doc_id, text).

    Labels of held-out documents aren't used.  Null, empty and very long texts
    are scored like all others; a repeated row is scored each time.
    """
    apart = held_out(0, 5)
    shaped = staged(with_text_shape(docs.select("doc_id", "text")).drop("text"), "shape")
    labelled = (shaped.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
                .where(~apart).orderBy(F.xxhash64("doc_id")).limit(max_labelled))
    score = fit_rules(staged(labelled, "labelled"), "quality")
    return shaped.select("doc_id", apart.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
