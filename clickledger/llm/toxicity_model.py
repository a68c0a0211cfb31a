"""The toxicity classifier: a recurrent network over overlapping windows of words.

Each word is hashed both whole and as character n-grams, which generalize to inflections and
misspellings. Both forms contribute a trained embedding and an evidence feature: a target encoding
of how strongly the hash is associated with toxic training texts. This makes a few hundred labels
sufficient. Training uses leave-one-out evidence to avoid leaking a text's own label.

A text's score is the maximum over its windows, so only the highest-scoring window gets a gradient.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clickledger.llm.gru import Adam, ForwardPass, Weights, initial_weights, sigmoid
from clickledger.llm.ragged import Ragged, concat_ranges, mix64
from clickledger.llm.texts import NON_ALPHANUMERIC, split_words

# Longer tokens, as in scripts without spaces, are split into several words.
WORD_BYTES = 48
WINDOW_WORDS = 32
STRIDE_WORDS = 24
WINDOWS_PER_PASS = 512
SPELLING_BYTES_PER_PASS = 1 << 16
GRAM_BYTES = (4, 6, 8)
EMBEDDING_BITS = 16
EMBEDDING_SIZE = 8
EVIDENCE_BITS = 21
HIDDEN_SIZE = 16
FEATURES = 2 * EMBEDDING_SIZE + 2

# Evidence is the toxic share of the texts with a feature, reweighted to a clean-to-toxic ratio of
# CLEAN_ODDS and smoothed with a pseudocount of CLEAN_PRIOR clean texts.
CLEAN_ODDS = 8
CLEAN_PRIOR = 5

TEXTS_PER_LABEL = 16
LEARNING_RATE = 0.02
EMBEDDING_RATE = 1.0


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of distinct words: one per word in ``words``, and one per n-gram in ``grams``."""

    words: np.ndarray
    grams: Ragged

    @classmethod
    def of(cls, tokens: Ragged) -> Vocabulary:
        """Hash words wrapped in angle brackets. N-grams are truncated at the end of the word."""
        wrapped = Ragged.from_sizes(
            np.full(len(tokens.values) + 2 * len(tokens), ord("<"), np.uint8),
            tokens.sizes + 2,
        )
        starts = concat_ranges(wrapped.offsets[:-1], tokens.sizes)
        wrapped.values[starts + 1] = tokens.values
        wrapped.values[wrapped.offsets[1:] - 1] = ord(">")
        padded = np.append(wrapped.values, np.zeros(8, np.uint8))
        packed_bytes = np.ndarray(len(wrapped.values), "<u8", padded, strides=(1,))[
            starts
        ]
        remaining_bytes = np.repeat(wrapped.offsets[1:], tokens.sizes) - starts
        unused_bits = (
            64 - 8 * np.minimum(remaining_bytes[:, None], GRAM_BYTES)
        ).astype(np.uint64)
        ngram_hashes = mix64(packed_bytes[:, None] << unused_bits)
        word_hashes = mix64(np.add.reduceat(ngram_hashes[:, -1], tokens.offsets[:-1]))
        return cls(
            _slots(word_hashes),
            Ragged(_slots(ngram_hashes.ravel()), len(GRAM_BYTES) * tokens.offsets),
        )

    def take(self, ids: np.ndarray) -> Vocabulary:
        """Return the vocabulary entries at the given indices."""
        return Vocabulary(self.words[ids], self.grams.take(ids))

    def evidence(self, table: np.ndarray) -> np.ndarray:
        """Return each word's evidence and the maximum evidence among its n-grams."""
        max_ngram_evidence = np.maximum.reduceat(
            table[self.grams.values], self.grams.offsets[:-1]
        )
        return np.column_stack([table[self.words], max_ngram_evidence])

    def embed(self, table: np.ndarray) -> np.ndarray:
        """Return each word's embedding and the mean embedding of its shortest n-grams."""
        word_rows, ngram_rows = self._embedding_rows()
        sums = np.add.reduceat(
            table.take(ngram_rows.values, axis=0), ngram_rows.offsets[:-1]
        )
        return np.hstack(
            [table[word_rows], sums / ngram_rows.sizes[:, None].astype(table.dtype)]
        )

    def add_to_embeddings(self, table: np.ndarray, updates: np.ndarray) -> None:
        """Backpropagate updates from the output of ``embed`` into the embedding table, in place."""
        word_rows, ngram_rows = self._embedding_rows()
        np.add.at(table, word_rows, updates[:, :EMBEDDING_SIZE])
        ngram_updates = updates[:, EMBEDDING_SIZE:] / ngram_rows.sizes[:, None].astype(
            table.dtype
        )
        np.add.at(table, ngram_rows.values, ngram_updates[ngram_rows.owners()])

    def _embedding_rows(self) -> tuple[np.ndarray, Ragged]:
        shift = EVIDENCE_BITS - EMBEDDING_BITS
        num_sizes = len(GRAM_BYTES)
        shortest_ngrams = Ragged(
            self.grams.values[::num_sizes] >> shift, self.grams.offsets // num_sizes
        )
        return self.words >> shift, shortest_ngrams


def score_texts(weights: Weights, texts: Ragged) -> np.ndarray:
    """Return the probability that each text is toxic, or 0 for texts without words."""
    tokens, token_ids = split_words(texts, NON_ALPHANUMERIC, WORD_BYTES)
    scores = np.zeros(len(texts))
    if len(tokens):
        inputs = np.vstack(
            [_inputs(weights, vocab) for vocab in _iter_vocabularies(tokens)]
        )
        windows, text_indices = _build_windows(token_ids)
        np.maximum.at(
            scores,
            text_indices,
            sigmoid(_compute_logits(weights, inputs, windows).astype(float)),
        )
    return scores


def train(
    texts: Ragged, labels: np.ndarray, toxic_share: float, steps: int, seed: int
) -> Weights:
    """Fit the network to texts with 0/1 labels, using ``toxic_share`` as the corpus base rate.

    If either class has no examples, training is skipped and the model predicts the base rate.
    """
    rng = np.random.default_rng(seed)
    weights = initial_weights(FEATURES, HIDDEN_SIZE, rng)
    weights["embeddings"] = np.zeros((1 << EMBEDDING_BITS, EMBEDDING_SIZE), np.float32)
    weights["evidence"] = np.zeros(1 << EVIDENCE_BITS, np.float32)
    tokens, token_ids = split_words(texts, NON_ALPHANUMERIC, WORD_BYTES)
    unique_rows = _deduplicate_examples(token_ids, labels)
    if len(np.unique(labels[unique_rows])) == 2:
        chunks = list(_iter_vocabularies(tokens))
        vocab = Vocabulary(
            np.concatenate([chunk.words for chunk in chunks]),
            Ragged.concat([chunk.grams for chunk in chunks]),
        )
        _fit(
            weights, vocab, token_ids.take(unique_rows), labels[unique_rows], steps, rng
        )
    else:
        weights["output"][:] = 0
    # Training batches are class-balanced, so correct the bias for the base rate.
    weights["output_bias"] += np.log(toxic_share / (1 - toxic_share))
    return weights


def _fit(
    weights: Weights,
    vocab: Vocabulary,
    texts: Ragged,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    counts = np.zeros((2, 1 << EVIDENCE_BITS), np.float32)
    for ids, label in zip(texts, labels):
        active_vocab = vocab.take(np.unique(ids))
        counts[label, np.append(active_vocab.words, active_vocab.grams.values)] += 1
    weights["evidence"] = _compute_evidence(counts)
    loo_evidence = np.stack(
        [vocab.evidence(_compute_evidence(counts, without=label)) for label in (0, 1)]
    )

    optimizer = Adam(weights)
    rows_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    samples_per_label = min(TEXTS_PER_LABEL, *map(len, rows_by_label))
    for step in range(steps):
        batch_rows = np.concatenate(
            [
                rng.choice(rows, samples_per_label, replace=False)
                for rows in rows_by_label
            ]
        )
        batch = texts.take(batch_rows)
        # Build one input per (word, label) pair, since leave-one-out evidence depends on the label.
        labelled_words = 2 * batch.values + labels[batch_rows][batch.owners()]
        pair_keys, ids = np.unique(labelled_words, return_inverse=True)
        active_vocab = vocab.take(pair_keys // 2)
        inputs = np.hstack(
            [
                active_vocab.embed(weights["embeddings"]),
                loo_evidence[pair_keys % 2, pair_keys // 2],
            ]
        )

        windows, text_indices = _build_windows(Ragged(ids, batch.offsets))
        ranking = np.lexsort((-_compute_logits(weights, inputs, windows), text_indices))
        top_windows = windows[
            :, ranking[np.searchsorted(text_indices, np.arange(len(batch_rows)))]
        ]
        forward = ForwardPass(
            weights, inputs[top_windows], top_windows >= 0, training=True
        )
        d_logits = (sigmoid(forward.logits) - labels[batch_rows]).astype(
            np.float32
        ) / len(batch_rows)
        gradients, d_inputs = forward.gradients(d_logits)

        lr_scale = 1 - step / steps
        optimizer.step(gradients, LEARNING_RATE * lr_scale)
        updates = (
            -EMBEDDING_RATE
            * lr_scale
            * d_inputs[top_windows >= 0][:, : 2 * EMBEDDING_SIZE]
        )
        active_vocab.take(top_windows[top_windows >= 0]).add_to_embeddings(
            weights["embeddings"], updates
        )


def _iter_vocabularies(tokens: pa.Array) -> Iterator[Vocabulary]:
    return map(
        Vocabulary.of, Ragged.from_binary(tokens).batches(SPELLING_BYTES_PER_PASS)
    )


def _inputs(weights: Weights, vocab: Vocabulary) -> np.ndarray:
    return np.hstack(
        [vocab.embed(weights["embeddings"]), vocab.evidence(weights["evidence"])]
    )


def _deduplicate_examples(texts: Ragged, labels: np.ndarray) -> np.ndarray:
    """Return the index of the first non-empty text for each label and word-trigram MinHash.

    Duplicates would leak labels to each other and inflate the evidence of their rare words.
    """
    first_row_by_key: dict[tuple[int, int], int] = {}
    for row, token_ids in enumerate(texts):
        if len(token_ids):
            hashes = np.zeros(len(token_ids), np.uint64)
            for shift in range(3):
                hashes = mix64(hashes + np.roll(token_ids, shift).astype(np.uint64) + 1)
            first_row_by_key.setdefault((labels[row], hashes.min()), row)
    return np.array(list(first_row_by_key.values()), np.int64)


def _compute_evidence(counts: np.ndarray, without: int | None = None) -> np.ndarray:
    """Return evidence per hash (0 if neutral), leaving out one text of label ``without`` if set."""
    clean_counts, toxic_counts = (
        np.maximum(counts[label] - (label == without), 0) for label in (0, 1)
    )
    clean_weight = CLEAN_ODDS * counts[1].sum() / counts[0].sum()
    toxic_share = toxic_counts / (
        toxic_counts + clean_weight * clean_counts + CLEAN_PRIOR
    )
    return 4 * np.maximum(toxic_share - 1 / (1 + CLEAN_ODDS), 0)


def _build_windows(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids (one column per window, padded with -1) and each window's text index."""
    max_starts = np.maximum(texts.sizes - WINDOW_WORDS, 0)
    counts = (texts.sizes > 0) + -(-max_starts // STRIDE_WORDS)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    starts = np.minimum(
        STRIDE_WORDS * concat_ranges(np.zeros_like(counts), counts),
        max_starts[text_indices],
    )
    positions = texts.offsets[text_indices] + starts + np.arange(WINDOW_WORDS)[:, None]
    return (
        np.where(
            positions < texts.offsets[text_indices + 1],
            texts.values.take(positions, mode="clip"),
            -1,
        ),
        text_indices,
    )


def _compute_logits(
    weights: Weights, inputs: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    batches = np.split(
        windows, range(WINDOWS_PER_PASS, windows.shape[1], WINDOWS_PER_PASS), axis=1
    )
    return np.concatenate(
        [
            ForwardPass(weights, inputs.take(batch, axis=0), batch >= 0).logits
            for batch in batches
        ]
    )


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - EVIDENCE_BITS)).astype(np.int32)
