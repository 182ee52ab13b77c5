"""Language identification using sparse multinomial logistic regression on character n-grams.

Document frequencies are computed over all labelled documents. Weights are fitted on a bounded
sample using follow-the-regularised-leader (FTRL) with an elastic net penalty (McMahan et al.,
2013), and probabilities are calibrated with temperature scaling (Guo et al., 2017).
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.llm.batches import code_points, map_text_slices, iter_slices
from backlog_gate.llm.fitting import bounded_sample, sum_over_tasks
from backlog_gate.llm.ngrams import BUCKETS, SparseRows, count_ngrams

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.65

_NGRAM_SIZES = range(1, 4)
# Small enough that a slice's n-grams can be sorted within one core's CPU cache.
_SLICE_BYTES = 1 << 17
_BATCH_SIZE = 32
# Small samples are trained for extra epochs to reach this many updates.
_MIN_UPDATES = 200
_EXCERPT_WORDS = (1, 3, 9)
_CALIBRATE_ON_EVERY = 5

Example = tuple[str, int]


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training sample size limits and optimiser hyperparameters."""

    max_documents: int = 4000
    max_bytes: int = 12 << 20
    epochs: int = 2
    learning_rate: float = 2.0
    l1: float = 0.02
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` has a row per language and a column per ``used`` bucket."""

    languages: list[str]
    idf: np.ndarray
    used: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: Column) -> Column:
        """Return the full text's most likely language as a struct of ``lang_pred`` and ``score``.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties resolve to the language that sorts first.
        """
        return map_text_slices(
            text, self._predict, "lang_pred string, score double", _SLICE_BYTES
        )

    def logits(self, texts: pa.StringArray) -> np.ndarray:
        """Return uncalibrated logits with one row per language and one column per text."""
        features = _tf_idf(texts, self.idf)
        bucket_to_column = np.zeros(BUCKETS, np.int32)
        bucket_to_column[self.used] = np.arange(1, len(self.used) + 1)
        features = features._replace(columns=bucket_to_column[features.columns])
        return np.stack([features.times(np.append(0, row)) for row in self.weights])

    def _predict(self, texts: pa.StringArray) -> pa.Array:
        labels = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probabilities = np.exp(_log_softmax(self.logits(texts) / self.temperature))
            labels = np.where(has_letter, probabilities.argmax(axis=0) + 1, 0)
            scores = np.where(has_letter, probabilities.max(axis=0), 0.0)
        predictions = pa.array([UNDETERMINED, *self.languages]).take(labels)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def fit_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Fit a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Duplicate rows all count towards document frequencies but are deduplicated in the sample. If no
    rows qualify, the model has no languages.
    """
    labelled_df = docs.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    totals = sum_over_tasks(
        labelled_df.select("text"), _document_frequencies, BUCKETS + 1
    )
    idf = (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)

    sample = bounded_sample(
        labelled_df,
        F.octet_length("text"),
        config.max_documents,
        config.max_bytes,
        "lang",
    )
    languages = sorted(sample["lang"].unique().to_pylist())
    train_set, calibration_set = _build_examples(sample, languages)
    buckets, weights = _fit_ftrl(train_set, idf, len(languages), config)
    temperature = _fit_temperature(
        LanguageModel(languages, idf, buckets, weights), calibration_set
    )
    return LanguageModel(languages, idf, buckets, weights, temperature)


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``min_confidence`` for a known language."""
    pred = model.predict(F.col("text"))
    return docs.filter(
        (pred["lang_pred"] != UNDETERMINED) & (pred["score"] >= min_confidence)
    )


def _ngram_counts(texts: pa.StringArray) -> SparseRows:
    """Count n-grams after lowercasing and collapsing each run of ASCII non-letters to one space."""
    chars, row_ids = code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    in_word = (chars > 0x7F) | ((chars >= ord("a")) & (chars <= ord("z")))
    keep_mask = in_word | np.append(True, in_word[:-1] | (row_ids[1:] != row_ids[:-1]))
    chars = np.maximum(chars * in_word, ord(" "))
    return count_ngrams(chars[keep_mask], row_ids[keep_mask], len(texts), _NGRAM_SIZES)


def _tf_idf(texts: pa.StringArray, idf: np.ndarray) -> SparseRows:
    counts = _ngram_counts(texts)
    return counts._replace(
        values=(1 + np.log(counts.values)) * idf[counts.columns]
    ).normalized()


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Return each bucket's document frequency, followed by the total document count."""
    totals = np.zeros(BUCKETS + 1)
    for batch in batches:
        totals[-1] += batch.num_rows
        for _, texts in iter_slices(batch["text"], _SLICE_BYTES):
            np.add.at(totals, _ngram_counts(texts).columns, 1.0)
    return totals


def _build_examples(
    sample: pa.Table, languages: list[str]
) -> tuple[list[Example], list[Example]]:
    """Split the sample by document into a shuffled training set and a held-out calibration set.

    Each document contributes its full text and a few excerpts, as short texts are hard to classify.
    """
    rng = random.Random(0)
    train_set = []
    calibration_set = []
    for label, language in enumerate(languages):
        texts = sample.filter(pc.field("lang") == language)["text"].to_pylist()
        for doc_number, text in enumerate(texts, start=1):
            examples = (
                train_set if doc_number % _CALIBRATE_ON_EVERY else calibration_set
            )
            examples.append((text, label))
            words = text.split()
            for size in _EXCERPT_WORDS:
                start = rng.randrange(len(words))
                examples.append((" ".join(words[start : start + size]), label))
    rng.shuffle(train_set)
    return train_set, calibration_set


def _mini_batches(
    examples: list[Example],
) -> Iterator[tuple[pa.StringArray, np.ndarray]]:
    for batch in batched(examples, _BATCH_SIZE):
        texts, labels = zip(*batch)
        yield pa.array(texts), np.array(labels)


def _fit_ftrl(
    examples: list[Example],
    idf: np.ndarray,
    num_classes: int,
    config: LanguageTrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise softmax loss with FTRL-Proximal. Return the non-zero buckets and their weights."""
    batches, is_seen = [], np.zeros(BUCKETS, bool)
    for texts, labels in _mini_batches(examples):
        features = _tf_idf(texts, idf)
        buckets, columns = np.unique(features.columns, return_inverse=True)
        batches.append((features._replace(columns=columns), buckets, labels))
        is_seen[buckets] = True
    seen_buckets = np.flatnonzero(is_seen)
    bucket_to_column = np.cumsum(is_seen) - 1
    z_accum, n_accum = np.zeros((2, num_classes, len(seen_buckets)), np.float32)

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - config.l1, 0)
        return -thresholded / ((1 + np.sqrt(n)) / config.learning_rate + config.l2)

    num_updates = max(len(batches) * config.epochs, _MIN_UPDATES)
    for features, buckets, labels in islice(cycle(batches), num_updates):
        active_columns = bucket_to_column[buckets]
        z, n = z_accum[:, active_columns], n_accum[:, active_columns]
        weights = compute_weights(z, n)
        errors = np.exp(
            _log_softmax(np.stack([features.times(row) for row in weights]))
        )
        errors[labels, np.arange(len(labels))] -= 1
        gradient = np.stack(
            [features.transposed_times(row, len(active_columns)) for row in errors]
        )
        n_accum[:, active_columns] = updated_n = n + gradient**2
        sigma = (np.sqrt(updated_n) - np.sqrt(n)) / config.learning_rate
        z_accum[:, active_columns] = z + gradient - sigma * weights

    weights = compute_weights(z_accum, n_accum)
    is_nonzero = weights.any(axis=0)
    return seen_buckets[is_nonzero], weights[:, is_nonzero]


def _fit_temperature(model: LanguageModel, examples: list[Example]) -> float:
    """Find the temperature minimising log loss. Label smoothing keeps it above 0 on easy data."""
    if not examples:
        return 1.0
    logits = np.hstack([model.logits(texts) for texts, _ in _mini_batches(examples)])
    targets = np.full(logits.shape, 1 / len(logits))
    targets[[label for _, label in examples], np.arange(len(examples))] += len(examples)
    temperatures = np.geomspace(1 / 16, 16, 81).tolist()
    return min(temperatures, key=lambda t: -np.sum(targets * _log_softmax(logits / t)))


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))
