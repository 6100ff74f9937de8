"""Document quality by a sparse ensemble of rules.

Statistics of a text feed a small random forest. Every path from a root to a
node of its trees is a rule, a conjunction of comparisons. A logistic
regression with a lasso penalty gives most rules no weight; the others become
one Spark column expression over the statistics, so scoring needs no model
object and no Python.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm.labels import held_out, training_sample
from msgflow.llm.tables import keeping_columns, staged

TRAINING_ROWS = 20_000
TREES = 20
DEPTH = 3
LASSO = 0.002
ACCEPTED = 0.7

_WORDS = "size(_words)"
#: Statistics by name, as SQL over ``_text`` and ``_words``.
STATISTICS = {
    "words": f"ln(1 + {_WORDS})",
    "word_length": f"length(_text) / (1 + {_WORDS})",
    "distinct_words": f"size(array_distinct(_words)) / (1 + {_WORDS})",
    "upper_case": r"regexp_count(_text, '\\p{Lu}{2,}') / (1 + size(_words))",
    "marked_words": r"regexp_count(_text, '[^\\p{L}\\p{N}\\s]{2,}') / (1 + size(_words))",
    "symbols": r"regexp_count(_text, '[^\\p{L}\\p{N}\\s.,]+') / (1 + size(_words))",
    "digits": r"regexp_count(_text, '\\p{N}+') / (1 + size(_words))",
    "sentence_ends": r"regexp_count(_text, '[.!?](\\s|$)') / (1 + size(_words))",
    "repeats": r"regexp_count(_text, '(?<!\\S)(\\S++)\\s\\1(?!\\S)') / (1 + size(_words))",
    "lines": r"regexp_count(_text, '\\n') / (1 + size(_words))",
    "distinct_lines": r"size(array_distinct(split(_text, '\\n'))) / (1 + regexp_count(_text, '\\n'))",
}


def with_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` with a struct ``_stats`` of the text's statistics (of a NULL text: of an empty one)."""
    text = documents.withColumn("_text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    words = text.withColumn("_words", F.split(F.lower("_text"), r"\s+"))
    stats = F.struct(*[F.expr(sql).cast("double").alias(name) for name, sql in STATISTICS.items()])
    # A generator keeps the optimizer from copying the statistics into every rule that uses them.
    return words.select(*documents.columns, F.explode(F.array(stats)).alias("_stats"))


def _paths(node, taken: tuple[str, ...] = ()) -> list[str]:
    """Every path below a tree's node as a SQL condition."""
    found = [" and ".join(taken)] if taken else []
    if node.numDescendants():
        split = node.split()
        name = list(STATISTICS)[split.featureIndex()]
        for side, sign in ((node.leftChild(), "<="), (node.rightChild(), ">")):
            found += _paths(side, (*taken, f"_stats.{name} {sign} {split.threshold()!r}D"))
    return found


def fit_rules(training: DataFrame, seed: int = 1) -> dict[str, float]:
    """Weights of rules, by SQL condition over ``_stats``; under ``true`` the constant.

    ``training`` has ``text`` and ``label``. With labels of one kind, or none,
    only the constant remains.
    """
    rows = staged(with_statistics(training).select("_stats.*", F.col("label").cast("double")), "quality-training").coalesce(1)
    seen = rows.agg(F.count("*"), F.sum("label")).first()
    if not seen[0] or seen[1] in (0, seen[0]):
        return {"true": 0.0 if not seen[0] else 5.0 if seen[1] else -5.0}
    features = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows).cache()
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, subsamplingRate=0.7).fit(features)
    conditions = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"))})
    features.unpersist()
    held = rows.select("label", F.struct(*STATISTICS).alias("_stats"))
    held = held.select("label", *[F.expr(rule).cast("double").alias(f"r{at}") for at, rule in enumerate(conditions)])
    held = VectorAssembler(inputCols=[f"r{at}" for at in range(len(conditions))], outputCol="features").transform(held).select("label", "features")
    model = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, standardization=False, maxIter=60).fit(held)
    weights = {rule: float(w) for rule, w in zip(conditions, model.coefficients.toArray()) if w}
    return {"true": float(model.intercept), **weights}


def rule_score(rules: dict[str, float]) -> Column:
    """Probability of good quality as one expression over ``_stats``."""
    total = " + ".join(f"if({rule}, {weight!r}D, 0D)" for rule, weight in rules.items())
    return F.expr(f"1 / (1 + exp(-({total})))")


def score_quality(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``documents`` with ``quality_score`` (0 to 1, higher is better).

    Learns from about ``training_rows`` labelled documents that are not held
    out. A NULL text is scored like an empty one.
    """
    rules = fit_rules(training_sample(documents, labels, "quality", training_rows))
    return with_statistics(documents.drop("quality_score", "_stats")).withColumn("quality_score", rule_score(rules)).drop("_stats")


def accepted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` whose quality score is good enough, with their own columns."""
    good = lambda rows: score_quality(rows, labels).where(F.col("quality_score") >= ACCEPTED)
    return keeping_columns(good, documents, "doc_id", "text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document of the ``documents`` table."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_quality(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    accepted = (F.col("quality_score") >= ACCEPTED).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"), accepted.alias("predicted"))
