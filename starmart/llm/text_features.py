"""Compute a compact, language-agnostic feature vector for each text on the executors."""

import string
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from starmart.llm import arrays

# UTF-8 lead bytes of non-ASCII characters count as lowercase.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode(),
    b" \t",
    b"\n",
    *(char.encode() for char in string.punctuation),
]
_MAX_WORD_LENGTH = 16
_REPETITION_WIDTHS = 1, 3

NUM_STYLE_FEATURES = len(_BYTE_CLASSES) + _MAX_WORD_LENGTH + len(_REPETITION_WIDTHS) + 2
NUM_WORD_BUCKETS = 128


def text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return `NUM_STYLE_FEATURES` style features, then `NUM_WORD_BUCKETS` word features, per text.

    Style features are the log word count and the relative frequencies of character classes, word
    lengths, and repeated words and phrases. Word features are hashed term frequencies. Frequencies
    are square-rooted to stabilise the variance across common and rare features. All features are 0
    for an empty text.
    """
    words = arrays.TokenizedTexts(texts)
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    text_indexes = np.repeat(np.arange(len(texts)), n_words)

    def build_histogram(values: np.ndarray, n_bins: int) -> np.ndarray:
        return np.bincount(
            text_indexes * n_bins + values, minlength=len(texts) * n_bins
        ).reshape(-1, n_bins)

    def count_duplicate_ngrams(width: int) -> list[int]:
        ngram_hashes = arrays.window_hashes(hashes, width)
        ngrams_by_text = (
            ngram_hashes[start : max(stop - width + 1, start)]
            for start, stop in pairwise(words.bounds.tolist())
        )
        return [
            len(ngrams) - len(arrays.sorted_distinct(ngrams))
            for ngrams in ngrams_by_text
        ]

    class_membership = np.zeros((256, len(_BYTE_CLASSES)))
    for class_index, class_bytes in enumerate(_BYTE_CLASSES):
        class_membership[list(class_bytes), class_index] = 1
    byte_arrays = (np.frombuffer(text, np.uint8) for text in texts)
    byte_counts = np.stack([np.bincount(data, minlength=256) for data in byte_arrays])
    byte_class_freqs = (
        byte_counts @ class_membership / np.maximum(byte_counts.sum(axis=1), 1)[:, None]
    )
    word_counts = np.column_stack(
        [
            build_histogram(
                np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1,
                _MAX_WORD_LENGTH,
            ),
            *map(count_duplicate_ngrams, _REPETITION_WIDTHS),
            build_histogram(arrays.run_start_mask(text_indexes, hashes), 2)[:, 0],
            build_histogram(
                (hashes % np.uint64(NUM_WORD_BUCKETS)).view(np.int64), NUM_WORD_BUCKETS
            ),
        ]
    )
    word_freqs = word_counts / np.maximum(n_words, 1)[:, None]
    return np.column_stack(
        [np.log1p(n_words), np.sqrt(byte_class_freqs), np.sqrt(word_freqs)]
    )
