"""A quality classifier: pooled random-indexing word vectors fed into a small calibrated network.

Word vectors are learned unsupervised from the whole corpus. The network is trained on a bounded
sample of labelled documents. A document's score depends only on its text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from tillworks.llm.batches import share, sliced_udf
from tillworks.llm.columns import text_or_empty
from tillworks.llm.network import Network, train
from tillworks.llm.random_indexing import pool, compute_word_vectors
from tillworks.llm.samples import bottom_k_sample
from tillworks.sources.scratch import materialize

MAX_EXAMPLES = 20_000
MIN_SCORE = 0.3
FOLDS = 5


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the classifier network, about 4 MB regardless of corpus size."""

    vectors: np.ndarray
    network: Network

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        return pa.array(self.network.probabilities(pool(texts, self.vectors)))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout split reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the `text` and `label` of the labelled documents with the smallest id hashes."""
    train_labels = labels.filter(col("quality").isin(0, 1) & ~is_held_out())
    train_labels = train_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    matched_labels = materialize(
        train_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample = bottom_k_sample(matched_labels, xxhash64("doc_id"), max_examples)
    return docs.select("doc_id", "text").join(broadcast(sample), "doc_id")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train a model on `text` from `docs` and `quality` from `labels`, joined on `doc_id`.

    Features are collected for at most `max_examples` labelled rows, sampled by hash. Labels that
    are held out, null, neither 0 nor 1, or have no matching document are ignored. Conflicting
    labels for an id resolve to 0. Unless both classes are present, the model's score is constant.
    """
    vectors = compute_word_vectors(docs)
    broadcast_vectors = share(docs.sparkSession, vectors)

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(pool(texts, broadcast_vectors.value)), pa.list_(pa.float64())
        )

    examples = _sample_examples(docs, labels, max_examples).select(
        xxhash64("doc_id", "text").alias("draw"),
        sliced_udf(extract_features, "array<double>")(text_or_empty()).alias(
            "features"
        ),
        "label",
    )
    # Limit again in case of duplicate ids. Sorting makes training deterministic.
    table = examples.repartition("draw").orderBy("draw").limit(max_examples).toArrow()
    n_features = pool(pa.array([""]), vectors).shape[1]
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    return QualityModel(vectors, train(features, table["label"].to_numpy()))


def _score(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_model = share(docs.sparkSession, model)
    return sliced_udf(lambda texts: broadcast_model.value.scores(texts), "double")(
        text_or_empty()
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the `score` column with a quality score from 0 to 1 for the full `text`.

    Null text is treated as empty, and identical texts get identical scores. Other columns pass
    through unchanged. Duplicate rows are preserved, and empty input returns no rows.
    """
    return docs.withColumn("score", _score(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose `score_quality` score is at least `min_score`."""
    return docs.filter(_score(docs, model) >= min_score)
