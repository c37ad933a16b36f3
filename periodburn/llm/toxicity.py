"""A toxicity classifier on character n-grams scaled by naive Bayes ratios (Wang and Manning, 2012).

Features are length-normalized counts of the hashed 3- to 7-grams of each lowercased word, including its
surrounding spaces. Spark aggregates the counts by class and selects the n-grams most indicative of toxicity.
Each feature is scaled by its log-count ratio, and a logistic regression learns its weight.
Scoring reads each text in full and needs no shuffle.
"""

import unicodedata
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, log, sqrt, xxhash64

from periodburn.llm.frames import text_udf, text_or_empty, with_struct_fields
from periodburn.sources.folders import materialize, scratch_space

TOXIC_FROM = 0.7
SHORTEST_GRAM, LONGEST_GRAM = 3, 7
HASH_BITS = 22
PIECE_CHARS = 1 << 16

# Counts are divided by ((letters + padding) / unit) ** damping: close to a rate, but long texts weigh more.
_LENGTH_PADDING = 200
_LENGTH_UNIT = 1000
_LENGTH_DAMPING = 0.75
# Sums use fixed-point integers with this scale, so they do not depend on row order.
_FIXED_POINT = 1 << 16
_BLANK = ord(" ")
# Word separator mask for code points below the Japanese scripts: all except letters, marks and numbers.
_SEPARATES = np.array(
    [unicodedata.category(chr(code))[0] not in "LMN" for code in range(0x3042)]
)
_VECTOR = pa.struct({"columns": pa.list_(pa.int32()), "values": pa.list_(pa.float32())})


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed n-grams and their weights, premultiplied by the log-count ratios."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, assuming balanced classes. Null scores as empty text."""
        get_weights = _lazy_lookup_table(self.grams, self.weights.astype(np.float32))

        def score_text(doc_text: str) -> float:
            sums, scale = _reduce_ngrams(
                doc_text,
                lambda ngrams: get_weights().take(ngrams).sum(dtype=np.float64),
            )
            return _sigmoid(sum(sums) * scale + self.bias)

        return text_udf(score_text, pa.float64())(text.cast("string"))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples_per_class: int = 10_000,
    num_features: int = 2048,
    smoothing: float = 4.0,
    l2_penalty: float = 1.0,
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    The model is fitted on a hash-based sample of at most ``max_examples_per_class`` full documents per
    class, deduplicated by text. Only the ``num_features`` selected features are collected to the driver.

    Other label values, null ids and unmatched rows are ignored. An id with both labels counts as toxic. Null
    text is treated as empty. If either class has no examples, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    clean_labels, toxic_labels = (
        matched_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    with scratch_space(docs.sparkSession):
        sample = texts.join(broadcast(clean_labels.union(toxic_labels)), "doc_id")
        examples = materialize(sample.select("toxic", "text").distinct())
        if examples.select("toxic").distinct().count() < 2:
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
        ngrams, ratios = _log_count_ratios(examples, num_features, smoothing)
        weights = _fit_logistic(
            _build_feature_vectors(examples, ngrams, ratios), len(ngrams), l2_penalty
        )
    return ToxicityModel(ngrams, weights[:-1] * ratios, float(weights[-1]))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_FROM
) -> DataFrame:
    """Keep rows that score below ``threshold``. Each row is scored independently on its text."""
    return docs.filter(model.score(col("text")) < threshold)


def _reduce_ngrams(
    text: str, reducer: Callable[[np.ndarray], object]
) -> tuple[list, float]:
    """Apply ``reducer`` to each chunk's hashed n-grams. Return the results and the length normalization factor.

    An n-gram belongs to the chunk in which it starts. N-grams with an interior space are excluded.
    """
    padded = f" {text.lower()} "
    multiplier = np.uint32(0x9E37_79B1)
    results, letter_count = [], 0
    for start in range(0, len(padded), PIECE_CHARS):
        code_points = np.frombuffer(
            padded[start : start + PIECE_CHARS + LONGEST_GRAM].encode("utf-32-le"),
            "<u4",
        )
        in_word = ~_SEPARATES.take(code_points, mode="clip")
        code_points = np.where(in_word, code_points, _BLANK)
        hashes = code_points * multiplier
        is_valid = np.ones(len(code_points) - 1, bool)
        ngrams = []
        for length in range(2, LONGEST_GRAM + 1):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + code_points[length - 1 :]
            ) * multiplier
            if length > 2:
                is_valid = is_valid[:-1] & in_word[length - 2 : -1]
            if length >= SHORTEST_GRAM:
                ngrams.append(hashes[:PIECE_CHARS].compress(is_valid[:PIECE_CHARS]))
        results.append(reducer(np.concatenate(ngrams) >> (32 - HASH_BITS)))
        letter_count += np.count_nonzero(in_word[:PIECE_CHARS])
    return (
        results,
        ((letter_count + _LENGTH_PADDING) / _LENGTH_UNIT) ** -_LENGTH_DAMPING,
    )


def _log_count_ratios(
    examples: DataFrame, num_features: int, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams most strongly and significantly overrepresented in toxic texts, and their ratios."""

    def sum_partition(batches):
        # Slots are assigned in order of first appearance, so the unused tail of ``sums`` never takes up memory.
        slots = np.zeros(1 << HASH_BITS, np.int32)
        sums = np.zeros((3, 1 + (1 << HASH_BITS)), int)
        num_slots = 0
        for batch in batches:
            for label, text in zip(
                batch["toxic"].to_pylist(), batch["text"].cast(pa.large_binary())
            ):
                chunks, scale = _reduce_ngrams(
                    text.as_py().decode(errors="replace"), np.unique_counts
                )
                ngrams, inverse = np.unique_inverse(
                    np.concatenate([chunk.values for chunk in chunks])
                )
                counts = np.bincount(
                    inverse, np.concatenate([chunk.counts for chunk in chunks])
                )
                unseen = ngrams[slots[ngrams] == 0]
                slots[unseen], num_slots = num_slots + 1 + np.arange(
                    len(unseen)
                ), num_slots + len(unseen)
                doc_slots = slots[ngrams]
                sums[label][doc_slots] += (counts * scale * _FIXED_POINT).astype(int)
                sums[2][doc_slots] += np.ceil(
                    (counts * scale) ** 2 * _FIXED_POINT
                ).astype(int)
        for seen in np.array_split(np.flatnonzero(slots), 64):
            yield pa.record_batch(
                [seen, *sums[:, slots[seen]]],
                names=["gram", "clean", "toxic", "squares"],
            )

    partial_sums = examples.mapInArrow(
        sum_partition, "gram long, clean long, toxic long, squares long"
    )
    sums = materialize(
        partial_sums.groupBy("gram")
        .sum("clean", "toxic", "squares")
        .toDF(*partial_sums.columns)
    )
    total_clean, total_toxic = (
        1 + (total or 0) for total in sums.agg(F.sum("clean"), F.sum("toxic")).first()
    )

    clean, toxic, squares = (
        col(name) / _FIXED_POINT for name in ("clean", "toxic", "squares")
    )
    toxic_fraction = total_toxic / (total_clean + total_toxic)
    ratio = log(
        (toxic / toxic_fraction + smoothing)
        / (clean / (1 - toxic_fraction) + smoothing)
    )
    significance = (toxic - toxic_fraction * (toxic + clean)) / sqrt(squares)
    ranked = sums.orderBy(desc(significance * F.abs(ratio)), "gram").select(
        "gram", ratio.alias("ratio")
    )
    top_rows = ranked.take(num_features)
    return np.array([row.gram for row in top_rows], np.int64), np.array(
        [row.ratio for row in top_rows]
    )


def _build_feature_vectors(
    examples: DataFrame, ngrams: np.ndarray, ratios: np.ndarray
) -> pa.Table:
    """Collect each example's label and sparse scaled features in a deterministic order."""
    get_indices = _lazy_lookup_table(
        ngrams, np.arange(1, len(ngrams) + 1, dtype=np.int32)
    )

    def vectorize(text: str) -> tuple:
        chunks, scale = _reduce_ngrams(
            text,
            lambda hashes: np.bincount(
                get_indices().take(hashes), None, len(ngrams) + 1
            ),
        )
        counts = sum(chunks)[1:]
        columns = np.flatnonzero(counts).astype(np.int32)
        return columns, (counts[columns] * scale * ratios[columns]).astype(np.float32)

    vectors = with_struct_fields(examples, text_udf(vectorize, _VECTOR)("text"))
    keyed = vectors.select(
        xxhash64("toxic", "text").alias("order"), "toxic", "columns", "values"
    )
    return keyed.toArrow().sort_by("order").combine_chunks()


def _fit_logistic(
    vectors: pa.Table, num_features: int, l2_penalty: float
) -> np.ndarray:
    """Fit a class-balanced, L2-regularized logistic regression. Return the weights followed by the bias."""
    labels = vectors["toxic"].to_numpy()
    rows = pc.list_parent_indices(vectors["columns"]).to_numpy()
    columns, values = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("columns", "values")
    )
    sample_weights = np.where(labels == 1, (1 - labels.mean()) / labels.mean(), 1.0)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        margins = np.bincount(rows, values * weights[columns], len(labels)) + bias
        errors = sample_weights * (_sigmoid(margins) - labels)
        loss = (
            sample_weights @ (np.logaddexp(0, margins) - labels * margins)
            + l2_penalty * (weights @ weights) / 2
        )
        weight_gradient = (
            np.bincount(columns, values * errors[rows], num_features)
            + l2_penalty * weights
        )
        return loss, np.append(weight_gradient, errors.sum())

    return _minimise_lbfgs(loss_and_gradient, np.zeros(num_features + 1))


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, tolerance: float = 1e-6
) -> np.ndarray:
    """Minimise a convex function by L-BFGS with backtracking until the relative improvement is within tolerance."""
    history = deque(maxlen=10)
    loss, gradient = objective(params)
    while gradient.any():
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            step = (
                step
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        for param_delta, grad_delta in history:
            step = step + param_delta * (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            )
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        if loss - trial[0] <= tolerance * loss:
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _lazy_lookup_table(
    ngrams: np.ndarray, values: np.ndarray
) -> Callable[[], np.ndarray]:
    """Return a getter for a dense lookup table, built lazily so only the sparse entries are sent to executors."""
    cache = []

    def get_table() -> np.ndarray:
        if not cache:
            cache.append(np.zeros(1 << HASH_BITS, values.dtype))
            cache[0][ngrams] = values
        return cache[0]

    return get_table


def _sigmoid(margin):
    return (1 + np.tanh(margin / 2)) / 2
