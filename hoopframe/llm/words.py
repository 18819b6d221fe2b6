"""Segment texts into single-script words and compute hashed character n-gram features."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

# Unicode blocks of the major scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# The first script ids are reserved for non-letters, letters of other scripts and combining marks.
NO_LETTER, OTHER_SCRIPT, MARK = range(3)
N_SCRIPTS = MARK + 1 + len(SCRIPT_RANGES)

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
HASH_MULTIPLIER = 0x9E3779B1


class Words:
    """Words in a batch of texts. A word is a run of same-script letters and their combining marks.

    Attributes:
        text: The index of the text containing each word.
        start, length: Each word's offset and length within its text, in code points.
        script: Each word's script id.
        features: For each n up to ``MAX_NGRAM_LENGTH``, the hash of the n-gram ending at each
            character. N-grams are case-insensitive, stay within a word and encode its boundaries.
        is_letter: Boolean mask of the characters that belong to words.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        script_table, lowercase_table = _character_tables()
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        scripts = script_table.take(code_points)
        if (is_mark := scripts == MARK).any():
            scripts = scripts[
                np.maximum.accumulate(np.arange(len(code_points)) * ~is_mark)
            ]
        same_script_as_next = scripts[1:] == scripts[:-1]
        self.is_letter = scripts != NO_LETTER
        self.features = _hash_ngrams(
            lowercase_table.take(code_points), same_script_as_next
        )

        self._edges = np.flatnonzero(~same_script_as_next) + 1
        self._word_edges = np.flatnonzero(self.is_letter[self._edges])
        word_starts = self._edges[self._word_edges]
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.text = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(word_starts, text_starts))
        )
        self.start = word_starts - text_starts[self.text]
        self.length = self._edges[self._word_edges + 1] - word_starts
        self.script = scripts[word_starts]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of n-gram weights for each word."""
        char_scores = sum(weights.take(hashes) for hashes in self.features)
        return np.add.reduceat(char_scores, self._edges)[self._word_edges]


def _hash_ngrams(
    code_points: np.ndarray, same_script_as_next: np.ndarray
) -> list[np.ndarray]:
    symbols = code_points * 2
    symbols[:-1] += same_script_as_next
    features, hashes = [], np.zeros_like(symbols)
    for n in range(1, MAX_NGRAM_LENGTH + 1):
        prefix_hashes = (hashes[:-1] ^ (hashes[:-1] >> 15)) * same_script_as_next
        hashes = symbols + (n << 24)
        hashes[1:] += prefix_hashes
        hashes *= HASH_MULTIPLIER
        features.append((hashes >> (32 - FEATURE_BITS)).astype(np.intp))
    return features


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables mapping each code point to its script id and lowercase form."""
    lowercase_table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_letter = np.strings.isalpha(lowercase_table.view("U1"))
    script_table = np.full(len(lowercase_table), OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), MARK + 1):
        for first, last in ranges:
            script_table[first : last + 1] = script_id
    script_table[~is_letter] = NO_LETTER
    # Cased letters and the marks that combine with letters are all in the first two Unicode planes.
    for code_point in range(0x20000):
        category = unicodedata.category(chr(code_point))
        if category[0] == "M":
            script_table[code_point] = MARK
        elif category in ("Lu", "Lt"):
            lowercase_table[code_point] = ord(chr(code_point).lower()[0])
    return script_table, lowercase_table
