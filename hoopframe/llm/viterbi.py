"""Viterbi decoding of word sequences with a constant penalty for each label change."""

from itertools import pairwise

import numpy as np

from hoopframe.llm.tasks import concat_ranges


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's label on the highest-scoring path through its text.

    Texts are decoded as a batch, sorted longest first, so each time step is vectorized.

    Args:
        scores: Emission scores with one row per label and one column per word, texts concatenated.
        lengths: The number of words in each text.
    """
    time_steps = concat_ranges(np.zeros_like(lengths), lengths)
    step_offsets = np.append(0, np.cumsum(np.bincount(time_steps)))
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_offsets[time_steps] + np.repeat(length_ranks, lengths)
    step_ranges = list(pairwise(step_offsets.tolist()))

    # Score of the best path ending in each label, relative to the best path at that step.
    relative_scores = np.empty_like(scores)
    relative_scores[:, packed_indices] = scores
    prev_scores = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, end in step_ranges:
        step_scores = relative_scores[:, start:end]
        step_scores += prev_scores[:, : end - start]
        step_scores -= step_scores.max(axis=0)
        prev_scores = np.maximum(step_scores, -penalty)

    labels = relative_scores.argmax(axis=0)
    keep_label = relative_scores >= -penalty
    indices = np.arange(len(labels))
    for (start, end), (prev_start, _) in pairwise(reversed(step_ranges)):
        step_labels = labels[start:end]
        prev_slice = slice(prev_start, prev_start + end - start)
        np.copyto(
            labels[prev_slice],
            step_labels,
            where=keep_label[step_labels, indices[prev_slice]],
        )
    return labels[packed_indices]
