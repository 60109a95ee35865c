"""Language identification with a small byte-level convolutional neural network.

Each text is split into fixed-length windows. Each window passes through a byte embedding, convolutions with several
kernel widths, global max pooling and a softmax over languages (Kim, "Convolutional neural networks for sentence
classification", 2014). The probabilities for a text are averaged over all its windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    counts_to_offsets,
    flat_bytes,
    iter_chunks,
    expand_group_indices,
    struct_array,
)
from tillstream.llm.steps import build_lookup, valid_utf8_text

UNDETERMINED = "und"

_WINDOW = 128
_KERNEL_WIDTHS = (2, 3, 4)
_MAX_KERNEL_WIDTH = max(_KERNEL_WIDTHS)
# Windows overlap enough for every filter to cover every position in a text.
_STRIDE = _WINDOW - _MAX_KERNEL_WIDTH + 1
_EMBEDDING_DIM = 8
_BATCH_WINDOWS = 64
_EXCERPT_CHARS = 1024
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ByteNetwork:
    """A trained byte-level CNN. Filters are stored as columns of one matrix, zero-padded to the widest kernel."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution feature maps, indexed by (position, window, filter)."""
        patches = self.embedding.take(
            sliding_window_view(windows.T, _MAX_KERNEL_WIDTH, axis=0), axis=0
        )
        return (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            _STRIDE, len(windows), -1
        )

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and language probabilities for max-pooled features."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each array in `weights`."""
        feature_maps = self.responses(windows)
        hidden, logits_grad = self.classify(feature_maps.max(axis=0))
        logits_grad[np.arange(len(labels)), labels] -= 1
        logits_grad /= len(labels)
        pooled_grad = (logits_grad @ self.output.T) * (hidden > 0)

        # Max pooling propagates gradients only to the bytes at each filter's argmax position.
        positions = feature_maps.argmax(axis=0)[..., None] + np.arange(
            _MAX_KERNEL_WIDTH
        )
        argmax_bytes = windows[np.arange(len(windows))[:, None, None], positions]
        kernels = self.filters.T.reshape(-1, _MAX_KERNEL_WIDTH, _EMBEDDING_DIM)
        embedding_grad = np.zeros_like(self.embedding)
        np.add.at(embedding_grad, argmax_bytes, pooled_grad[..., None, None] * kernels)
        filters_grad = np.einsum(
            "wf,wfre->ref", pooled_grad, self.embedding[argmax_bytes]
        ).reshape(self.filters.shape)
        return [
            embedding_grad,
            filters_grad,
            pooled_grad.sum(axis=0),
            hidden.T @ logits_grad,
            logits_grad.sum(axis=0),
        ]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return language probabilities per text, weighting each window by its non-overlapping byte count."""
        data, offsets = _encode_texts(texts)
        window_counts = -(-np.diff(offsets) // _STRIDE)
        text_idx, window_idx = expand_group_indices(window_counts)
        starts = offsets[text_idx] + window_idx * _STRIDE
        ends = offsets[text_idx + 1]
        batches = (
            slice(start, start + _BATCH_WINDOWS)
            for start in range(0, len(starts), _BATCH_WINDOWS)
        )
        pooled = [
            self.responses(_padded_windows(data, starts[batch], ends[batch])).max(
                axis=0
            )
            for batch in batches
        ]
        weighted_probs = (
            self.classify(np.concatenate(pooled))[1]
            * np.minimum(ends - starts, _STRIDE)[:, None]
        )
        totals = np.add.reduceat(weighted_probs, counts_to_offsets(window_counts)[:-1])
        return totals / totals.sum(axis=1, keepdims=True)


def train_network(
    labelled_docs: DataFrame,
    sample_rows: int = 8000,
    filters_per_width: int = 16,
    steps: int = 600,
) -> ByteNetwork:
    """Train a network on rows with a non-null `lang` and a `text` that contains at least one letter.

    Collects at most `sample_rows` excerpts of up to 1,024 characters, roughly balanced across languages. Training is
    deterministic and independent of partitioning. Increase `filters_per_width` and `steps` for dozens of languages.
    """
    sample = _sample_excerpts(labelled_docs, sample_rows)
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    rng = np.random.default_rng(0)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    widths = np.repeat(_KERNEL_WIDTHS, filters_per_width)
    kernel_mask = (
        np.arange(_MAX_KERNEL_WIDTH * _EMBEDDING_DIM)[:, None] < widths * _EMBEDDING_DIM
    )
    network = ByteNetwork(
        languages.tolist(),
        init_weights(256, _EMBEDDING_DIM),
        init_weights(*kernel_mask.shape) * kernel_mask,
        init_weights(len(widths)),
        init_weights(len(widths), len(languages)),
        init_weights(len(languages)),
    )
    if sample:
        _fit(network, pa.array([row.excerpt for row in sample]), labels, steps, rng)
    return network


def identify_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full text, and `score`, its probability.

    Returns `und` with a score of 0 if the text is null or has no letters, or if the network had no training data.
    Ties are broken by language name in ascending order. Only the `text` column is used.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = pa.array([UNDETERMINED, *network.languages])
        for texts in iter_chunks(batches):
            scores = np.zeros((len(texts), len(languages)))
            if network.languages:
                has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                    zero_copy_only=False
                )
                scores[:, 1:] = network.probabilities(texts) * has_letter[:, None]
            yield struct_array(
                lang_pred=languages.take(scores.argmax(axis=1)),
                score=scores.max(axis=1),
            )

    predictions = docs.withColumn("lang_pred", predict(valid_utf8_text()))
    return predictions.withColumns(
        {name: F.col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def _sample_excerpts(labelled_docs: DataFrame, sample_rows: int) -> list:
    """Collect a stratified sample of `lang` and `excerpt`, choosing rows and excerpt offsets by text hash."""
    rows = labelled_docs.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    ).filter("lang IS NOT NULL")
    # `turn` approximates a zero-based row number within each language.
    quantile = F.pmod(F.xxhash64("text"), F.lit(2**40)) / 2**40
    ranked = (
        build_lookup(rows.groupBy("lang").count(), "lang")
        .attach(rows)
        .withColumn("turn", quantile * F.col("count"))
    )
    start = (
        F.pmod(
            F.hash("text"), F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(0)) + 1
        )
        + 1
    )
    candidates = ranked.filter(
        F.when(F.col("turn") < sample_rows, F.col("text").rlike(r"\p{L}"))
    )
    excerpts = candidates.select(
        "turn", "lang", F.substring("text", start, _EXCERPT_CHARS).alias("excerpt")
    )
    return excerpts.distinct().orderBy(excerpts.columns).take(sample_rows)


def _fit(
    network: ByteNetwork,
    texts: pa.Array,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train in place with Adam on class-balanced random windows. About half are truncated to simulate short texts."""
    data, offsets = _encode_texts(texts)
    sampling_probs = 1 / np.bincount(labels)[labels] / len(network.languages)
    padding_mask = network.filters == 0
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights)) for weights in network.weights
    ]
    for step, rows in enumerate(
        rng.choice(len(labels), (steps, _BATCH_WINDOWS), p=sampling_probs), start=1
    ):
        lengths = rng.integers(2 * _MAX_KERNEL_WIDTH, 2 * _WINDOW, len(rows))
        starts = rng.integers(
            offsets[rows],
            np.maximum(offsets[rows], offsets[rows + 1] - lengths),
            endpoint=True,
        )
        windows = _padded_windows(
            data, starts, np.minimum(starts + lengths, offsets[rows + 1])
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, (mean, mean_sq) in zip(
            network.weights, network.gradients(windows, labels[rows]), moments
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad**2 - mean_sq)
            weights -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)
        network.filters[padding_mask] = 0


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes and offsets of the lowercased texts, space-padded so the first and last words are delimited too."""
    return flat_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )


def _padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one fixed-length byte window per start offset, padded with spaces past the end offset."""
    positions = starts[:, None] + np.arange(_WINDOW)
    return np.where(
        positions < ends[:, None], data.take(positions, mode="clip"), ord(" ")
    )
