"""A document quality classifier that uses attention over all passages to predict a label.

The network is trained on a bounded sample of labelled documents, with passage features extracted on
the executors. The weights are then sent to the executors to score the corpus in one scan without a
shuffle.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.filesystem import Folder
from gaugebook.llm.columns import sanitize_text, with_text_measures
from gaugebook.llm.gated_attention import (
    ForwardPass,
    Weights,
    initialize_weights,
    train,
)
from gaugebook.llm.passages import NUM_FEATURES, passage_features
from gaugebook.llm.sampling import hash_sample

# Below 0.5 because dropping a good document costs more than keeping a borderline one.
MIN_SCORE = 0.3

_WEIGHTS_FILE = "weights.json"


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and network hyperparameters. The limits do not apply to scoring."""

    max_documents: int = 4_000
    # Longer documents are excluded rather than truncated, since a label applies to the full text.
    max_document_bytes: int = 65_536
    width: int = 24
    steps: int = 800
    seed: int = 0


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
) -> Weights:
    """Train the classifier on documents labelled 0 or 1 in ``labels``.

    Ids are used only for sampling and as the join key. Null and other labels are ignored, and a
    document with multiple labels contributes an example for each. If there are no usable rows, the
    model scores every text 0.5.
    """
    numeric_labels = labels.select(
        F.col(doc_id).alias("id"), F.col(label).try_cast("double").alias("label")
    )
    sampled_labels = hash_sample(
        numeric_labels.filter(F.col("label").isin(0, 1)),
        F.struct("id", "label"),
        config.max_documents,
    )
    sample = (
        docs.select(F.col(doc_id).alias("id"), sanitize_text(text).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .filter(F.octet_length("text") <= config.max_document_bytes)
        .withColumn("draw", F.xxhash64("id", "text", "label"))
        .orderBy("draw")
        .limit(config.max_documents)
    )
    with_features = with_text_measures(
        sample.repartition(docs.sparkSession.sparkContext.defaultParallelism),
        "text",
        "passages binary",
        lambda value: (passage_features(value).tobytes(),),
    )
    table = with_features.select("draw", "passages", "label").toArrow().sort_by("draw")
    bags = [
        np.frombuffer(bag, np.float32).reshape(-1, NUM_FEATURES)
        for bag in table["passages"].to_pylist()
    ]

    rng = np.random.default_rng(config.seed)
    weights = initialize_weights(NUM_FEATURES, config.width, rng)
    return (
        train(weights, bags, table["label"].to_numpy(), rng, steps=config.steps)
        if bags
        else weights
    )


def save_classifier(weights: Weights, folder: Folder) -> None:
    """Write the weights to ``folder`` as JSON, failing if it already contains a classifier."""
    if folder.holds(_WEIGHTS_FILE):
        raise FileExistsError(f"{folder.path} holds a classifier already")
    folder.write_text(
        _WEIGHTS_FILE,
        json.dumps(
            {name: values.tolist() for name, values in weights._asdict().items()}
        ),
    )


def load_classifier(folder: Folder) -> Weights:
    """Load the weights written by :func:`save_classifier`."""
    return Weights(
        **{
            name: np.array(values)
            for name, values in json.loads(folder.read_text(_WEIGHTS_FILE)).items()
        }
    )


def score_documents(
    docs: DataFrame, weights: Weights, min_score: float = MIN_SCORE, text: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= min_score``, else 0).

    For explainability, also adds ``n_passages``, ``top_passage`` (the 0-based index of the passage with
    the highest attention, taking the first on ties) and ``top_attention`` (its weight). The score
    depends only on the document's full text. Null or empty text is scored as one empty passage.
    """

    def score_text(value: bytes) -> tuple:
        features = passage_features(value)
        result = ForwardPass(weights, features, [len(features)])
        return (
            result.scores[0],
            len(features),
            result.attention.argmax(),
            result.attention.max(),
        )

    scored = with_text_measures(
        docs,
        text,
        "score double, n_passages int, top_passage int, top_attention double",
        score_text,
    )
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))
