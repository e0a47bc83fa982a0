"""Classify toxic text by compression distance.

Every window of a text is compressed with a dictionary trained on toxic text and one trained on ordinary
text. A stretch of windows is evidence when the toxic dictionary saves more than a threshold per word, which
catches both an insult here and there and one toxic passage in a long text. The threshold, and the curve
from evidence to probability, are calibrated on texts that the dictionaries judging them have not seen.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from ratewright.llm.columns import text_or_empty, unique_column_name
from ratewright.llm.compression import (
    PADDING,
    CodedTexts,
    DictionaryPair,
    DictionaryTrainer,
)
from ratewright.llm.words import slice_text_batches
from ratewright.operators.lookup import lookup
from ratewright.sizing import create_local_df
from ratewright.storage.scratch import materialize, scratch_scope

MAX_SAMPLE_TEXTS = 5_000
MAX_SAMPLE_BYTES = 8 * 2**20
FOLDS = 5
# Thresholds to try, in bytes a word. Powers of two keep the sums exact, and so independent of batching.
THRESHOLDS = (0, 2**-8, 2**-7, 2**-6, 2**-5, 2**-4)
TOXICITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and their calibration. It has a code per telling word of the sample, and travels with tasks."""

    dictionaries: DictionaryPair
    threshold: float
    intercept: float
    slope: float

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add to every row, in place of any `column` it has, the probability that its whole `text` is toxic.

        A null or empty text gets the score of a text without evidence. Repeated rows and other columns pass
        through, an empty table stays empty, and nothing is shuffled.
        """

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            parts = slice_text_batches([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [[], *(self.probabilities(part["text"]) for part in parts)]
                )
            )

        # A filter on a deterministic function may be pushed below it, which would score every text twice.
        return docs.withColumn(
            column, probability.asNondeterministic()(text_or_empty())
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """The rows of `docs`, with all their columns, that score below `TOXIC_FROM`."""
        score = unique_column_name(docs, "score")
        return (
            self.score(docs, score).filter(col(score) < TOXICITY_THRESHOLD).drop(score)
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """The score of each text."""
        evidence = self.dictionaries.compare(CodedTexts.of(texts)).strongest_stretch(
            self.threshold
        )
        return _sigmoid(self.intercept + self.slope * np.log1p(evidence))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_texts: int = MAX_SAMPLE_TEXTS,
    sample_bytes: int = MAX_SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on `docs` (doc_id, text) as `labels` (doc_id, toxic) marks them.

    Of each class, at most `sample_texts` distinct whole texts of together `sample_bytes` are drawn by hash.
    Labels other than 0 and 1 and null ids are ignored, and a text with both labels is toxic. Without an
    example of each class nothing can be learned, and every score is 0.
    """
    sample, population = _sample_training_texts(
        docs, labels, sample_texts, sample_bytes
    )
    is_toxic = sample["toxic"].to_numpy() == 1
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(DictionaryPair(PADDING, PADDING), 0, -np.inf, 0)
    texts = CodedTexts.joined(
        [
            CodedTexts.of(part["text"])
            for part in slice_text_batches(sample.to_batches())
        ]
    )
    trainer = DictionaryTrainer(texts, is_toxic)

    evidence = np.zeros((len(THRESHOLDS), len(is_toxic)))
    for fold in range(FOLDS):
        unseen = np.arange(len(is_toxic)) % FOLDS == fold
        windows = trainer.train(~unseen).compare(texts.take(unseen))
        evidence[:, unseen] = [
            windows.strongest_stretch(threshold) for threshold in THRESHOLDS
        ]

    weights = np.where(
        is_toxic, population[1] / is_toxic.sum(), population[0] / (~is_toxic).sum()
    )
    fits = [
        _fit_platt_scaling(np.log1p(of_threshold), is_toxic, weights / weights.mean())
        for of_threshold in evidence
    ]
    best = np.argmin([loss for loss, _ in fits])
    return ToxicityModel(
        trainer.train(np.ones(len(is_toxic), bool)),
        THRESHOLDS[best],
        *fits[best][1].tolist(),
    )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> tuple[pa.Table, dict[int, int]]:
    """The sampled (text, toxic) by class and hash, and the number of distinct labelled texts of each class."""
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "text_hash", xxhash64("text")
    )
    toxic = F.max("toxic").cast("int").alias("toxic")
    with scratch_scope():
        known = materialize(
            labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id").agg(toxic)
        )
        sizes = texts.select("doc_id", "text_hash", octet_length("text").alias("size"))
        labelled = materialize(
            lookup(sizes, known, "doc_id", "inner")
            .groupBy("text_hash")
            .agg(toxic, F.max("size").alias("size"))
        )
        population = dict(labelled.groupBy("toxic").count().collect())
        chosen = []
        for label in population:
            room = max_bytes
            for row in (
                labelled.filter(col("toxic") == label)
                .orderBy("text_hash")
                .limit(max_texts)
                .collect()
            ):
                if row.size <= room:
                    room -= row.size
                    chosen.append((row.text_hash, label))
    drawn = broadcast(
        create_local_df(docs.sparkSession, chosen, "text_hash bigint, toxic int")
    )
    sample = (
        texts.join(drawn, "text_hash")
        .select("toxic", "text_hash", "text")
        .distinct()
        .toArrow()
    )
    return (
        sample.sort_by([("toxic", "ascending"), ("text_hash", "ascending")]),
        population,
    )


def _fit_platt_scaling(
    evidence: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """The loss and the (intercept, slope) of a weighted logistic fit, on Platt's targets so that it stays finite."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    design = np.column_stack([np.ones(len(evidence)), evidence])

    def loss(line: np.ndarray) -> float:
        return float(
            weights @ (np.logaddexp(0, design @ line) - targets * (design @ line))
        )

    line, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-9:
        fitted = _sigmoid(design @ line)
        curvature = design.T * (weights * fitted * (1 - fitted)) @ design
        step = np.linalg.pinv(curvature) @ (design.T @ (weights * (targets - fitted)))
        while np.abs(step).max() > 1e-9 and loss(line + step) >= loss(line):
            step /= 2
        line += step
    return loss(line), line


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
