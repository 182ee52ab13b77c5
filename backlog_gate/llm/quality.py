"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

Each line's features come from the line itself and its neighbours. The document score is the
length-weighted mean of each line's probability of being good, computed by forward-backward.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.llm.batches import (
    sizes_to_offsets,
    code_points,
    map_text_slices,
    iter_slices,
    split_words,
    text_or_empty,
)
from backlog_gate.llm.crf import ChainCrf, fit_crf
from backlog_gate.llm.fitting import bounded_sample
from backlog_gate.storage import materialize

MIN_QUALITY = 0.3

_SLICE_BYTES = 1 << 19
_TRAINING_CHAIN_LINES = 48

_CHAR_CLASSES = _LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _PAUSE, _SYMBOL = range(7)
# Sentence-ending and mid-sentence punctuation.
_TERMINAL_PUNCTUATION = ".!?…。！？"
_INNER_PUNCTUATION = ",;:'\"()-–—‘’“”«»¿¡、，"


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Size limits for the labelled training sample, and the L2 regularization strength."""

    max_documents: int = 6000
    max_bytes: int = 16 << 20
    l2: float = 1.0


class Lines(NamedTuple):
    """The source text index, line number, length and features of each non-blank line in a batch."""

    owners: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A fitted line-level quality classifier."""

    crf: ChainCrf

    def score(self, text: Column) -> Column:
        """Score the full text's quality from 0 to 1. Null, empty and blank texts score 0."""
        return map_text_slices(text, self._score, "double", _SLICE_BYTES)

    def label_lines(self, text: Column) -> Column:
        """Return the zero-based line number, probability and label of each non-blank line."""
        return_type = "array<struct<line: long, p_good: double, good: boolean>>"
        return map_text_slices(text, self._label_lines, return_type, _SLICE_BYTES)

    def _marginals(self, texts: pa.StringArray) -> tuple[Lines, np.ndarray]:
        lines = extract_line_features(texts)
        return lines, self.crf.marginals(lines.features, np.bincount(lines.owners))

    def _score(self, texts: pa.StringArray) -> pa.Array:
        lines, p_good = self._marginals(texts)
        good_length = np.bincount(lines.owners, p_good * lines.lengths, len(texts))
        total_length = np.bincount(lines.owners, lines.lengths, len(texts))
        return pa.array(good_length / np.maximum(total_length, 1))

    def _label_lines(self, texts: pa.StringArray) -> pa.Array:
        lines, p_good = self._marginals(texts)
        labels = pa.StructArray.from_arrays(
            [lines.numbers, p_good, p_good >= 0.5], ["line", "p_good", "good"]
        )
        offsets = sizes_to_offsets(np.bincount(lines.owners, minlength=len(texts)))
        return pa.ListArray.from_arrays(offsets, labels)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Fit on the ``text`` of documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Lines inherit their document's label. Sampled documents are concatenated before being split
    into chains, so the model also sees good-to-bad and bad-to-good transitions.

    Null ids, other label values and ids with conflicting labels are excluded, and duplicate rows
    count once. With no training data, the model predicts 0.5 for every line.
    """
    sampled_labels = materialize(
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.max_documents)
    )
    texts = docs.select("doc_id", text_or_empty(F.col("text")).alias("text"))
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id").drop("doc_id")
    sample = bounded_sample(
        labelled, F.octet_length("text"), config.max_documents, config.max_bytes
    )

    doc_labels = sample["quality"].to_numpy().astype(int)
    features = [extract_line_features(pa.array([""])).features]
    targets = [doc_labels[:0]]
    for rows, text_slice in iter_slices(sample["text"].combine_chunks(), _SLICE_BYTES):
        lines = extract_line_features(text_slice)
        features.append(lines.features)
        targets.append(doc_labels[rows][lines.owners])
    features = np.vstack(features, dtype=float)
    targets = np.concatenate(targets)
    chain_lengths = np.bincount(np.arange(len(targets)) // _TRAINING_CHAIN_LINES)
    return QualityModel(fit_crf(features, targets, chain_lengths, config.l2))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``min_quality``."""
    return docs.filter(model.score(F.col("text")) >= min_quality)


def extract_line_features(texts: pa.StringArray) -> Lines:
    """Split on line feeds and extract features from each non-blank line and its two neighbours."""
    raw_lines = pc.split_pattern(texts, "\n")
    trimmed = pc.utf8_trim_whitespace(raw_lines.flatten())
    nonblank = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
    lines = trimmed.take(nonblank)
    row_ids = pc.list_parent_indices(raw_lines).to_numpy()[nonblank]
    lengths = pc.utf8_length(lines).to_numpy()

    current = np.column_stack(
        [*_character_features(lines, lengths), *_word_features(lines)]
    )
    same_doc = (row_ids[1:] == row_ids[:-1])[:, None]
    previous = np.zeros_like(current)
    following = np.zeros_like(current)
    previous[1:], following[:-1] = current[:-1] * same_doc, current[1:] * same_doc
    # Add length interaction terms, since the same ratios are stronger evidence on a longer line.
    log_len = np.log1p(lengths)[:, None] / 4
    features = [
        np.ones_like(log_len),
        log_len,
        current,
        current * log_len,
        previous,
        following,
    ]
    line_numbers = nonblank - raw_lines.offsets.to_numpy()[row_ids]
    return Lines(row_ids, line_numbers, lengths, np.hstack(features, dtype=np.float32))


def _character_features(lines: pa.StringArray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return the square root of each character class ratio, plus first and last character flags."""
    codepoints, line_ids = code_points(lines)
    classes = _char_class_table(codepoints.max(initial=0))[codepoints]
    counts = np.bincount(
        line_ids * len(_CHAR_CLASSES) + classes,
        minlength=len(lines) * len(_CHAR_CLASSES),
    )
    offsets = sizes_to_offsets(lengths)
    first_class = classes[offsets[:-1]]
    last_class = classes[offsets[1:] - 1]
    sqrt_ratios = np.sqrt(counts.reshape(-1, len(_CHAR_CLASSES)) / lengths[:, None])
    return [
        *sqrt_ratios.T,
        first_class == _UPPER,
        last_class == _STOP,
        last_class == _SYMBOL,
    ]


def _char_class_table(max_codepoint: int) -> np.ndarray:
    characters = np.arange(max_codepoint + 1, dtype="<u4").view("<U1")
    class_masks = {
        _UPPER: np.strings.isupper(characters),
        _LOWER: np.strings.isalpha(characters),
        _DIGIT: np.strings.isdigit(characters),
        _SPACE: np.strings.isspace(characters),
        _STOP: np.isin(characters.view("<u4"), list(map(ord, _TERMINAL_PUNCTUATION))),
        _PAUSE: np.isin(characters.view("<u4"), list(map(ord, _INNER_PUNCTUATION))),
    }
    return np.select(list(class_masks.values()), list(class_masks), _SYMBOL).astype(
        np.uint8
    )


def _word_features(lines: pa.StringArray) -> list[np.ndarray]:
    """Return each line's ratios of alphabetic words, consecutive repeats and all repeated words."""
    words = split_words(lines)
    encoded = words.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocab_size = max(len(encoded.dictionary), 1)
    line_ids = np.repeat(np.arange(len(lines)), words.counts)
    is_alpha = pc.utf8_is_alpha(encoded.dictionary).to_numpy(zero_copy_only=False)[
        word_ids
    ]

    def find_repeat_lines(keys: np.ndarray) -> np.ndarray:
        return keys[1:][keys[1:] == keys[:-1]] // vocab_size

    keys = line_ids * vocab_size + word_ids
    matched_lines = (
        line_ids[is_alpha],
        find_repeat_lines(keys),
        find_repeat_lines(np.sort(keys)),
    )
    return [
        np.bincount(ids, minlength=len(lines)) / words.counts for ids in matched_lines
    ]
