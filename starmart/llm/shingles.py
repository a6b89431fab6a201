"""Convert texts to shingle sets (hashed word n-grams) on the executors."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from starmart.llm import arrays

SHINGLE_SET_SCHEMA = "struct<set_key: binary, size: long, segments: array<array<long>>>"


def shingle_sets(
    texts: Sequence[bytes], ngram: int, pivots: Sequence[Fraction]
) -> pa.StructArray:
    """Return a `SHINGLE_SET_SCHEMA` struct per text: set digest, size and one segment per pivot.

    N-grams are globally ordered by hash. Each pivot is the fraction of the hash range at which a
    segment ends. N-grams beyond the last pivot contribute only to the digest and the size.
    """
    words = arrays.TokenizedTexts([text.lower() for text in texts])
    word_hashes = words.hashes()
    ngram_hashes = arrays.window_hashes(word_hashes, ngram)
    upper_bounds = np.array([int(pivot * 2**64) - 1 for pivot in pivots], np.uint64)
    set_keys = []
    sizes = []
    prefixes = []
    offsets = [0]
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= ngram:
            shingles = arrays.sorted_distinct(ngram_hashes[start : stop - ngram + 1])
        else:
            shingles = arrays.window_hashes(
                word_hashes[start:stop], max(stop - start, 1)
            )
        segment_ends = np.searchsorted(shingles, upper_bounds, side="right")
        set_keys.append(xxhash.xxh3_128_digest(shingles))
        sizes.append(len(shingles))
        prefixes.append(shingles[: segment_ends[-1]])
        offsets.extend(segment_ends + offsets[-1])
    segments = arrays.to_list_array(np.concatenate(prefixes).view(np.int64), offsets)
    segments_by_text = arrays.to_list_array(
        segments, np.arange(len(texts) + 1) * len(pivots)
    )
    return arrays.to_struct_array(
        set_key=set_keys, size=sizes, segments=segments_by_text
    )
