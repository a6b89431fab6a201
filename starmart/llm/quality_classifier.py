"""A text quality classifier trained by positive-unlabelled (PU) learning, with no negative examples.

Unlabelled text is a mixture of positives (high quality) and negatives. Given the class prior (the
fraction of positives), an unbiased estimate of the loss on negatives is the loss on unlabelled text
minus the prior times the loss on trusted positives. Training minimises this risk and keeps the
estimate non-negative (Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator",
2017). The prior is found by best-bin estimation (Garg et al., "Mixture proportion estimation and PU
learning", 2021).

Training uses all unlabelled texts: each task fits a linear model on its shard, and the models are
averaged (Mann et al., "Efficient large-scale distributed training", 2009).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    crc32,
    pmod,
    posexplode,
    xxhash64,
)

from starmart.llm import arrays
from starmart.llm.documents import apply_text_udf
from starmart.llm.text_features import (
    NUM_STYLE_FEATURES,
    NUM_WORD_BUCKETS,
    text_features,
)
from starmart.storage.scratch import scratch_space

# Maps positive and unlabelled scores to the risk's gradient with respect to each row's logit.
_GradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_NUM_FEATURES = NUM_STYLE_FEATURES + NUM_WORD_BUCKETS
# Features are scaled by their standard deviation, floored to avoid amplifying near-constant ones.
# The many word buckets are down-weighted so together they count about as much as a few style features.
_LEAST_SPREAD, _BUCKET_WEIGHT = 0.1, 0.25
_ROWS_PER_FIT = 10_000
_STEPS = 300
_STEP_ROWS = 2048
_LEARNING_RATE = 0.5
_MOMENTUM = 0.9
# The effective L2 penalty is this value divided by the square root of the number of positives.
_L2_PENALTY = 0.05
_SCORE_BINS = 1000
_PRIOR_RANGE, _EVEN = (0.01, 0.99), 0.5


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over `text_features`, with the estimated class prior of the unlabelled texts."""

    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return a score from 0 to 1 for each row; higher is better."""
        return _sigmoid((features * self.weights).sum(axis=1) + self.bias)


def with_features(docs: DataFrame) -> DataFrame:
    """Add `features`, the only column training and scoring need. Null text is treated as empty."""

    def encode_features(texts: list[bytes]) -> pa.Array:
        return arrays.pack_binary(text_features(texts).astype(np.float16))

    return docs.withColumn(
        "features", apply_text_udf(encode_features, "binary", col("text"))
    )


def train_quality_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    max_positives: int = 20_000,
) -> QualityModel:
    """Train on positive and unlabelled rows from `with_features`; `prior` is estimated unless given.

    The positives should be a representative sample of good text, or the prior is underestimated.
    They are broadcast to every task, so at most `max_positives` are used, sampled by hash. Duplicate
    texts count once, and null texts are treated as empty. The prior defaults to 0.5 if there are too
    few texts to estimate it, and every score is 0.5 if either input is empty. The model does not
    depend on input partitioning or order.
    """
    # Scores are biased on training rows, so estimate the prior on a held-out half of each input.
    is_train = crc32("features") % 2 == 0
    positives, unlabelled = (
        df.select("features").distinct() for df in (positives, unlabelled)
    )
    sample = positives.orderBy(xxhash64("features")).limit(max_positives)
    features, train_mask = sample.select("features", is_train).toArrow().columns
    positive_matrix = _to_feature_matrix(features)
    train_mask = train_mask.to_numpy()
    with scratch_space(unlabelled.sparkSession) as scratch:
        unlabelled_df, num_rows = scratch.store_and_measure(
            unlabelled, "web", count("*")
        )
        if not (len(positive_matrix) and num_rows):
            return QualityModel(np.zeros(_NUM_FEATURES), 0.0, prior or _EVEN)
        fit = partial(
            _fit_averaged_model,
            ceil(num_rows / _ROWS_PER_FIT),
            *_centre_and_scale(unlabelled_df, num_rows),
        )
        train_df = unlabelled_df.filter(is_train)
        holdout_df = unlabelled_df.filter(~is_train)
        if (
            prior is None
            and 0 < train_mask.sum() < len(positive_matrix)
            and 0 < train_df.count() < num_rows
        ):
            ranking_model = QualityModel(
                *fit(positive_matrix[train_mask], train_df, _logistic_loss_gradients),
                _EVEN,
            )
            prior = _estimate_prior(
                ranking_model, positive_matrix[~train_mask], holdout_df
            )
        prior = prior or _EVEN
        return QualityModel(
            *fit(
                positive_matrix, unlabelled_df, partial(_pu_risk_gradients, prior=prior)
            ),
            prior,
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a 0 to 1 `score` to rows from `with_features`, including empty texts, without a shuffle."""

    def score_batch(features: pa.Array) -> pa.Array:
        return pa.array(model.scores(_to_feature_matrix(features)))

    return docs.withColumn("score", arrow_udf(score_batch, "double")("features"))


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return arrays.unpack_binary(features, np.float16, _NUM_FEATURES)


def _aggregate_elementwise(
    vectors: DataFrame, agg_fn: Callable[[Column], Column]
) -> np.ndarray:
    """Aggregate `vector` element-wise, using decimals so the result is independent of row order."""
    by_position = vectors.select(posexplode("vector")).groupBy("pos")
    aggregated = by_position.agg(
        agg_fn(col("col").cast("decimal(27, 9)")).cast("double")
    )
    return np.array([value for _, value in sorted(aggregated.collect())])


def _sum_over_batches(
    web: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `batch_fn` to each batch of features and sum the resulting vectors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector = batch_fn(_to_feature_matrix(batch["features"]).astype(float))
            yield pa.record_batch({"vector": [vector.astype(float)]})

    return _aggregate_elementwise(
        web.mapInArrow(compute_partial_sums, "vector array<double>"), F.sum
    )


def _centre_and_scale(web: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    sums = _sum_over_batches(
        web, lambda features: np.hstack([features, features**2]).sum(axis=0)
    )
    mean, mean_square = np.round(sums / rows, 6).reshape(2, -1)
    std = np.sqrt(np.maximum(mean_square - mean**2, _LEAST_SPREAD**2))
    return (
        mean,
        np.repeat([1, _BUCKET_WEIGHT], [NUM_STYLE_FEATURES, NUM_WORD_BUCKETS]) / std,
    )


def _estimate_prior(
    ranking_model: QualityModel, holdout_positives: np.ndarray, web: DataFrame
) -> float:
    """Estimate the class prior by best-bin estimation.

    At a score threshold that only good texts reach, the prior is the fraction of unlabelled rows
    reaching it divided by the fraction of positives reaching it.
    """

    def count_at_or_above(features: np.ndarray) -> np.ndarray:
        counts, _ = np.histogram(
            ranking_model.scores(features), _SCORE_BINS, range=(0, 1)
        )
        return np.cumsum(counts[::-1])[::-1]

    positive_counts = count_at_or_above(holdout_positives)
    unlabelled_counts = _sum_over_batches(web, count_at_or_above)
    unlabelled_counts = unlabelled_counts[positive_counts > 0]
    positive_counts = positive_counts[positive_counts > 0]
    positive_frac = positive_counts / positive_counts[0]
    unlabelled_frac = unlabelled_counts / unlabelled_counts[0]
    # The sampling error term penalises thresholds that only a few texts reach.
    sampling_error = 2 * (positive_counts[0] ** -0.5 + unlabelled_counts[0] ** -0.5)
    best_bin = np.argmin((unlabelled_frac + sampling_error) / positive_frac)
    return float(
        np.clip(unlabelled_frac[best_bin] / positive_frac[best_bin], *_PRIOR_RANGE)
    )


def _fit_averaged_model(
    shares: int,
    centre: np.ndarray,
    scale: np.ndarray,
    positives: np.ndarray,
    web: DataFrame,
    slopes: _GradientFn,
) -> tuple[np.ndarray, float]:
    """Fit one model per hash shard of the unlabelled rows and return the mean weights and bias."""
    positives_bc = web.sparkSession.sparkContext.broadcast(positives)

    def build_design_matrix(features: np.ndarray) -> np.ndarray:
        columns = [(features - centre) * scale, np.ones(len(features))]
        return np.column_stack(columns).astype(np.float32)

    def fit_shard(rows: pa.Table) -> pa.Table:
        shard_matrix = build_design_matrix(
            _to_feature_matrix(rows.sort_by("features")["features"])
        )
        return pa.table(
            {
                "vector": [
                    _run_sgd(
                        build_design_matrix(positives_bc.value), shard_matrix, slopes
                    )
                ]
            }
        )

    shards = web.withColumn("share", pmod(xxhash64("features"), shares)).groupBy(
        "share"
    )
    mean_params = _aggregate_elementwise(
        shards.applyInArrow(fit_shard, "vector array<double>"), avg
    )
    positives_bc.unpersist()
    weights = mean_params[:-1] * scale
    return weights, float(mean_params[-1] - centre @ weights)


def _run_sgd(
    positives: np.ndarray, unlabelled: np.ndarray, slopes: _GradientFn
) -> np.ndarray:
    """Run mini-batch SGD with momentum. The last column is the bias and is not regularised."""
    rng = np.random.default_rng(0)
    weights, velocity = np.zeros((2, positives.shape[1]))
    penalty = np.append(np.full(_NUM_FEATURES, _L2_PENALTY / len(positives) ** 0.5), 0)
    for step in range(_STEPS):
        minibatches = [
            (
                rows
                if len(rows) <= _STEP_ROWS
                else rows[rng.integers(len(rows), size=_STEP_ROWS)]
            )
            for rows in (positives, unlabelled)
        ]
        scores = (_sigmoid(rows @ weights.astype(np.float32)) for rows in minibatches)
        gradient = sum(
            logit_grad @ rows / len(rows)
            for logit_grad, rows in zip(slopes(*scores), minibatches)
        )
        velocity = _MOMENTUM * velocity + gradient + penalty * weights
        weights -= _LEARNING_RATE * (1 - step / _STEPS) * velocity
    return weights


def _logistic_loss_gradients(
    positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return logistic loss gradients with unlabelled rows as negatives, which suffices for ranking."""
    return (positive - 1) / 2, unlabelled / 2


def _pu_risk_gradients(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the non-negative PU risk with sigmoid loss.

    The risk is `prior * mean(1 - positive)` plus the estimated loss on negatives. An estimate below
    zero indicates overfitting, in which case the step does gradient ascent on that estimate instead.
    """
    positive_grad = prior * positive * (1 - positive)
    unlabelled_grad = unlabelled * (1 - unlabelled)
    if unlabelled.mean() - prior * positive.mean() < 0:
        return positive_grad, -unlabelled_grad
    return -2 * positive_grad, unlabelled_grad


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
