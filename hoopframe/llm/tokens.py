"""Text tokenization inside Spark tasks."""

import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hoopframe.llm import tasks

# The concatenated token ids of several texts, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 4 << 20
REMEMBERED_WORDS = 750_000
SPACING_PROBE = " It's  one\tword,\r\nor 22 words? "

# A plain word consists of Latin, Greek or Cyrillic letters with optional trailing punctuation.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
PUNCTUATION = '!"#$%&)*,.:;?'


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition in the ``tokenizers`` JSON format, serialized with Spark tasks."""

    definition: str

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(
                f"Give the folder of {file_name}, or set TOKENIZER_DIR to it"
            )
        return cls(Path(folder, file_name).read_text("utf-8"))

    def tokenizer(self) -> Tokenizer:
        """Create a tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(
        self, batches: tasks.Batches, end_id: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize ``text``, yielding each batch slice with its token ids and per-row token counts.

        The only special token added is ``end_id``, after each text. Null text is treated as empty.
        """
        for batch in tasks.slice_batches(batches, "text", SLICE_BYTES):
            ids, lengths = _get_encoder(self)(batch["text"].fill_null(""))
            yield batch, np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


def as_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``ids`` by ``lengths`` and pack each run as little-endian uint32 bytes."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize, pa.int32())
    buffers = [
        None,
        offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], Encoded]:
    """Return the fastest encoder the tokenizer supports, cached per worker across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = vocabulary.tokenizer()
    per_word_ids = [
        token_id for word in SPACING_PROBE.split() for token_id in _ids(tokenizer, word)
    ]
    if per_word_ids == _ids(tokenizer, SPACING_PROBE):
        return _CachedWordEncoder(_make_word_encode_fn(tokenizer)).encode
    return partial(_encode_each, partial(_ids, tokenizer))


def _make_word_encode_fn(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build a single-word encoder with a fast path that passes plain words directly to the model.

    Normalization and pre-tokenization dominate tokenizer runtime. The fast path replaces them with
    a translation table, and is used only if it matches the tokenizer on probes of all characters.
    """
    encode_full = partial(_ids, tokenizer)
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return encode_full
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    pieces_by_char = {
        char: pre_tokenize(normalize(char)) for char in LETTERS + PUNCTUATION
    }
    translation_table = {
        ord(char): pieces[0][0]
        for char, pieces in pieces_by_char.items()
        if len(pieces) == 1
    }
    letters = "".join(letter for letter in LETTERS if ord(letter) in translation_table)
    match_plain_word = re.compile(
        f"([{letters}]+)([{re.escape(PUNCTUATION)}]*)"
    ).fullmatch
    tokenize = tokenizer.model.tokenize

    def encode_fast(word: str) -> list[int]:
        if not (match := match_plain_word(word)):
            return encode_full(word)
        parts = filter(None, match.groups())
        return [
            token.id
            for part in parts
            for token in tokenize(part.translate(translation_table))
        ]

    probes = [
        f"Ab{letter}{suffix}" for letter in letters for suffix in ("", "c", PUNCTUATION)
    ]
    return (
        encode_fast
        if all(encode_fast(word) == encode_full(word) for word in probes)
        else encode_full
    )


class _CachedWordEncoder:
    """Encoder with a per-word cache, for tokenizers that split on whitespace and discard it.

    Most words are cache hits, so this is several times faster than encoding whole texts.
    """

    def __init__(self, encode_word: Callable[[str], list[int]]) -> None:
        self._encode_word = encode_word
        self._forget()

    def encode(self, texts: pa.Array) -> Encoded:
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        lengths = self._sizes[cache_indices]
        starts = (np.cumsum(self._sizes) - self._sizes)[cache_indices]
        text_offsets = np.append(0, np.cumsum(lengths))[word_lists.offsets.to_numpy()]
        return self._ids[tasks.concat_ranges(starts, lengths)], np.diff(text_offsets)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and caching any misses."""
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = words.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = np.arange(len(new_words)) + len(self._words)
        ids, lengths = _encode_each(self._encode_word, new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids, self._sizes = np.append(self._ids, ids), np.append(
            self._sizes, lengths
        )
        return cache_indices

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._sizes = np.empty(0, np.int64)
        self._ids = np.empty(0, ID_TYPE)


def _encode_each(encode: Callable[[str], list[int]], texts: pa.Array) -> Encoded:
    ids, lengths = array("I"), array("q")
    for token_ids in map(encode, texts.to_numpy(zero_copy_only=False)):
        ids.fromlist(token_ids)
        lengths.append(len(token_ids))
    return np.array(ids, ID_TYPE), np.array(lengths, np.int64)


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
