"""Sort the suffixes of a few megabytes of text to a fixed depth using bucket-pointer refinement.

Follows Schürmann and Stoye (2007), but refines all buckets of a level at once.
"""

import numpy as np

GRAM_BYTES = 8


def bucket_pointers(data: bytes, suffix_lengths: np.ndarray, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array sorted to ``depth`` bytes.

    Suffixes of at least ``depth`` bytes have equal pointers if and only if their first ``depth``
    bytes match, and pointers follow lexicographic order. Pointers of shorter suffixes are undefined.

    Args:
        data: The concatenated texts.
        suffix_lengths: For each offset in ``data``, the number of bytes to the end of its text.
    """
    gram_size = min(GRAM_BYTES, depth)
    padded = data + bytes(GRAM_BYTES)
    grams = np.ndarray(len(data), ">u8", padded, strides=1) >> 8 * (
        GRAM_BYTES - gram_size
    )
    pointers = np.zeros(len(data), np.int64)
    suffixes = np.flatnonzero(suffix_lengths >= gram_size)
    _refine_buckets(
        pointers,
        _split_buckets(pointers, suffixes, grams[suffixes]),
        suffix_lengths,
        gram_size,
        depth,
    )
    return pointers


def _refine_buckets(
    pointers: np.ndarray,
    tied: np.ndarray,
    suffix_lengths: np.ndarray,
    sorted_depth: int,
    depth: int,
) -> None:
    """Sort suffixes tied on ``sorted_depth`` bytes by the pointer of the suffix at a later offset.

    That pointer already reflects all earlier refinement, so each level doubles the sorted depth.
    """
    offset = min(sorted_depth, depth - sorted_depth)
    tied = tied[suffix_lengths[tied] >= sorted_depth + offset]
    if offset and len(tied):
        keys = pointers[tied] << 32 | pointers[tied + offset]
        _refine_buckets(
            pointers,
            _split_buckets(pointers, tied, keys),
            suffix_lengths,
            sorted_depth + offset,
            depth,
        )


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split buckets by key, update their pointers in place, and return the suffixes still tied."""
    order = np.argsort(keys)
    suffixes, keys = suffixes[order], keys[order]
    old_pointers = pointers[suffixes]
    pointers[suffixes] = old_pointers + _run_starts(keys) - _run_starts(old_pointers)
    same_as_next = keys[1:] == keys[:-1]
    is_tied = np.zeros(len(keys), bool)
    is_tied[1:] = same_as_next
    is_tied[:-1] |= same_as_next
    return suffixes[is_tied]


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run of equal values."""
    starts = np.arange(len(values))
    starts[1:] *= values[1:] != values[:-1]
    return np.maximum.accumulate(starts)
