"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
from array import array
from collections.abc import Callable
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode
from tokenizers import Tokenizer

from starmart.llm import arrays
from starmart.llm.documents import apply_text_udf, broadcast_object, with_struct_fields
from starmart.operators.frames import unique_column_name

_PIECES_SCHEMA = (
    "array<struct<piece: int, start: long, length: long, token_ids: binary>>"
)
# Each worker's cache uses at most 64 MB for slots and roughly the same for token ids.
_CACHE_SLOTS, _CACHED_IDS = 1 << 22, 1 << 24
_CACHE_SLOT_DTYPE = np.dtype(
    [("hash", np.uint64), ("start", np.int32), ("count", np.int32)]
)
_PROBE_TEXT = "It's  a Probe:\n\n42 é\t́ words ,\r\nof the\x0bsame\x0ctext. ".encode()


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Replace each `text` with rows of `piece`, `start`, `length` and `token_ids`.

    `end_id` is appended to every document, so null or empty text yields only that token. Documents
    are split only if they exceed `capacity` tokens, into full pieces plus a remainder. `start` is
    the piece's token offset in the document, and `token_ids` holds little-endian uint32 values.
    Duplicate rows produce duplicate pieces. The tokenizer file, in `tokenizers` library format, is
    read on the driver and broadcast to the executors.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = broadcast_object(
        docs.sparkSession,
        _CachingEncoder(Path(tokenizer_path).read_text(encoding="utf-8")),
    )
    tokenize_batch = partial(_cut, encoder=encoder, capacity=capacity, end_id=end_id)
    pieces_col = unique_column_name(docs, "pieces")
    tokenized_df = docs.withColumn(
        pieces_col, apply_text_udf(tokenize_batch, _PIECES_SCHEMA, col("text"))
    ).drop("text")
    return with_struct_fields(
        tokenized_df.withColumn(pieces_col, explode(pieces_col)), col(pieces_col)
    ).drop(pieces_col)


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace.

    Most of a corpus consists of common words, and a cache lookup is much faster than encoding.
    The cache is direct-mapped: each word hashes to one slot, which points into a pool of token ids.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._slots, self._pool = None, array("I")

    def ids(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's end offset."""
        if not self._ignores_white_space:
            encoded = self._encode(texts)
            return np.fromiter(chain(*encoded), np.uint32), np.cumsum(
                list(map(len, encoded))
            )
        words = arrays.TokenizedTexts(texts)
        entries = self._look_up(words)
        bounds = np.append(0, np.cumsum(entries["count"]))
        pool_indexes = np.repeat(
            entries["start"] - bounds[:-1], entries["count"]
        ) + np.arange(bounds[-1])
        return (
            np.frombuffer(self._pool, np.uint32).take(pool_indexes),
            bounds[words.bounds[1:]],
        )

    def _look_up(self, words: arrays.TokenizedTexts) -> np.ndarray:
        """Return the location of each word's token ids in the pool, encoding any cache misses."""
        if self._slots is None or len(self._pool) > _CACHED_IDS:
            self._slots, self._pool = np.zeros(_CACHE_SLOTS, _CACHE_SLOT_DTYPE), array(
                "I"
            )
        hashes = words.hashes()
        slots = (hashes & np.uint64(_CACHE_SLOTS - 1)).view(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indexes, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indexes]
        data = words.data.tobytes()
        spans = zip(
            words.starts[unique_misses].tolist(), words.ends[unique_misses].tolist()
        )
        encoded = self._encode([data[start:end] for start, end in spans])

        new_entries = np.zeros(len(unique_misses), _CACHE_SLOT_DTYPE)
        new_entries["hash"], new_entries["count"] = hashes[unique_misses], list(
            map(len, encoded)
        )
        new_entries["start"] = (
            len(self._pool) + np.cumsum(new_entries["count"]) - new_entries["count"]
        )
        self._pool.extend(chain(*encoded))
        self._slots[slots[unique_misses]], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )
        return entries

    def _encode(self, texts: list[bytes]) -> list[list[int]]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    @cached_property
    def _ignores_white_space(self) -> bool:
        full_text_ids, *per_word_ids = self._encode([_PROBE_TEXT, *_PROBE_TEXT.split()])
        return full_text_ids == list(chain(*per_word_ids))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _cut(
    texts: list[bytes],
    encoder: Callable[[], _CachingEncoder],
    capacity: int,
    end_id: int,
) -> pa.ListArray:
    ids, doc_ends = encoder().ids(texts)
    ids = np.insert(ids, doc_ends, end_id).astype("<u4")
    doc_lengths = np.diff(doc_ends, prepend=0) + 1
    piece_counts = -(-doc_lengths // capacity)
    bounds = np.append(0, np.cumsum(piece_counts))
    piece_indexes = np.arange(bounds[-1]) - np.repeat(bounds[:-1], piece_counts)
    piece_lengths = np.minimum(
        np.repeat(doc_lengths, piece_counts) - piece_indexes * capacity, capacity
    )
    pieces = arrays.to_struct_array(
        piece=piece_indexes.astype(np.int32),
        start=piece_indexes * capacity,
        length=piece_lengths,
        token_ids=arrays.pack_binary(ids, np.append(0, np.cumsum(piece_lengths))),
    )
    return arrays.to_list_array(pieces, bounds)
