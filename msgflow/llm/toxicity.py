"""Toxicity by the nearest labelled examples.

Examples are TF-IDF vectors over the terms that tell toxic from other labelled
documents. They lie in an inverted index whose postings are cut into blocks of
examples; each term knows its largest weight in a block. A document adds these
up to the most that any example of a block can reach, looks into blocks from
the most promising on, and stops when no block can still enter its nearest
examples: the cosine ranking is exact. Neighbours vote by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm.labels import held_out, training_sample
from msgflow.llm.tables import staged
from msgflow.llm.words import stem_hashes, word_hashes

TRAINING_ROWS = 20_000
TERMS = 4_000
LEAST_LIFT = 3.0  # how much larger a term's share of toxic documents is than the overall share
BLOCK = 64
NEIGHBOURS = 15
PRIOR_VOTES = 0.5  # weight of the overall share of toxic examples beside the neighbours' cosines
TOXIC = 0.3


def _terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct terms of each text and how often it has them: its words, and the words' first letters."""
    hashes, first = word_hashes(column)
    stems = stem_hashes(column)
    for low, high in zip(first[:-1], first[1:]):
        yield np.unique(np.concatenate([hashes[low:high], stems[low:high]]), return_counts=True)


def _explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), 500):
            part = batch.slice(low, 500)
            found = [*_terms(part.column("text"))]
            sizes = [len(t) for t, _ in found]
            columns = [np.repeat(part.column(c).to_numpy(), sizes) for c in ("doc_id", "label")]
            columns += [np.concatenate([t for t, _ in found]).view(np.int64), np.concatenate([n for _, n in found])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "label", "term", "n"])


@dataclass
class ExampleIndex:
    """Block-max inverted index over unit vectors of labelled examples."""

    terms: np.ndarray  # sorted hashes
    idf: np.ndarray
    starts: np.ndarray  # of each term's postings
    examples: np.ndarray  # postings: example and weight, by term and example
    weights: np.ndarray
    block_max: np.ndarray  # terms x blocks
    toxic: np.ndarray  # label of each example
    ids: np.ndarray
    base_rate: float

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of a text's terms in the index and their weights in its unit vector."""
        if not len(self.terms):
            return np.zeros(0, dtype=np.int64), np.zeros(0)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        at, weight = at[known], (1 + np.log(counts[known])) * self.idf[at[known]]
        return at, weight / max(np.sqrt((weight**2).sum()), 1e-300)

    def nearest(self, terms: np.ndarray, counts: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The k examples with the largest cosines above 0, largest first (ties: smaller position)."""
        at, weight = self.vector(terms, counts)
        best, cosine = np.zeros(0, dtype=np.int64), np.zeros(0)
        if not len(at):
            return best, cosine
        bound = weight @ self.block_max[at]
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(best) == k and bound[block] < cosine[-1] - 1e-9:
                break
            total = np.zeros(BLOCK)
            for term, w in zip(at, weight):
                if self.block_max[term, block]:
                    low, high = self.starts[term : term + 2]
                    low, high = low + np.searchsorted(self.examples[low:high], [block * BLOCK, (block + 1) * BLOCK])
                    total[self.examples[low:high] - block * BLOCK] += w * self.weights[low:high]
            hit = np.flatnonzero(total)
            best, cosine = np.append(best, hit + block * BLOCK), np.append(cosine, total[hit])
            order = np.lexsort((best, -cosine))[:k]
            best, cosine = best[order], cosine[order]
        return best, cosine

    def score(self, cosine: np.ndarray, best: np.ndarray) -> float:
        return float((cosine @ self.toxic[best] + PRIOR_VOTES * self.base_rate) / (cosine.sum() + PRIOR_VOTES))


def build_index(training: DataFrame, terms: int = TERMS) -> ExampleIndex:
    """Index of a bounded sample of examples (``doc_id``, ``text``, ``label``) over at most ``terms`` terms."""
    rows = staged(training.mapInArrow(_explode, "doc_id long, label int, term long, n long"), "toxicity-terms")
    totals = {r["label"]: r["n"] for r in training.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    seen = rows.groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("documents"))
    base_rate = toxic / (toxic + other) if toxic + other else 0.0
    # How unlikely it is that so many of a term's documents are toxic by chance; among all terms, none should be.
    lift = F.col("toxic") / F.col("documents") / F.lit(base_rate or 1.0)
    distinct = rows.agg(F.approx_count_distinct("term")).first()[0]
    telling = seen.where((F.col("toxic") > 1) & (lift >= min(LEAST_LIFT, (1 + 1 / (base_rate or 1.0)) / 2)))
    telling = telling.withColumn("surprise", F.col("toxic") * F.log(lift)).where(F.col("surprise") > np.log(distinct + 1.0).item())
    telling = telling.orderBy(F.desc("surprise"), "term").limit(terms)
    chosen = telling.toPandas()
    chosen["term"] = chosen["term"].to_numpy().view(np.uint64)
    chosen = chosen.sort_values("term")
    idf = np.log((toxic + other + 1) / (chosen["documents"].to_numpy(dtype=float) + 0.5))
    found = rows.join(F.broadcast(telling.select("term")), "term").orderBy("doc_id", "term").toPandas()
    ids, example = np.unique(found["doc_id"].to_numpy(), return_inverse=True)
    labels = np.zeros(len(ids))
    labels[example] = found["label"]
    order = np.lexsort((ids, labels))  # alike examples share blocks, which keeps the bounds tight
    example = np.argsort(order)[example]
    term = np.searchsorted(chosen["term"].to_numpy(), found["term"].to_numpy().view(np.uint64))
    weight = (1 + np.log(found["n"].to_numpy(dtype=float))) * idf[term]
    weight /= np.sqrt(np.bincount(example, weight**2, len(ids)))[example]
    posting = np.lexsort((example, term))
    term, example, weight = term[posting], example[posting], weight[posting]
    block_max = np.zeros((len(chosen), len(ids) // BLOCK + 1))
    np.maximum.at(block_max, (term, example // BLOCK), weight)
    starts = np.searchsorted(term, np.arange(len(chosen) + 1))
    return ExampleIndex(chosen["term"].to_numpy(), idf, starts, example, weight, block_max, labels[order], ids[order], base_rate)


def score_toxicity(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Toxicity ``score`` of every document with its ``evidence``: the nearest examples, their cosines and labels.

    Learns from about ``training_rows`` labelled documents that are not held
    out. Texts that share no telling term with an example, NULL and empty ones
    included, get the overall share of toxic examples.
    """
    index = documents.sparkSession.sparkContext.broadcast(build_index(training_sample(documents, labels, "toxic", training_rows)))
    evidence = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.bool_())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = index.value
        for batch in batches:
            scores, near = [], []
            for low in range(0, len(batch), 500):
                for terms, counts in _terms(batch.column("text").slice(low, 500)):
                    best, cosine = examples.nearest(terms, counts)
                    scores.append(examples.score(cosine, best))
                    near.append([{"doc_id": i, "cosine": c, "toxic": bool(t)} for i, c, t in zip(examples.ids[best].tolist(), cosine.tolist(), examples.toxic[best])])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(near, evidence)], ["doc_id", "score", "evidence"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(score, "doc_id long, score double, evidence array<struct<doc_id: long, cosine: double, toxic: boolean>>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score, verdict and evidence of every document of the ``documents`` table."""
    scored = score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence")
