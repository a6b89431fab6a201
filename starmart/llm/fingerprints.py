"""Order MinHash fingerprints, whose similarity tracks the edit distance between two texts.

Each text is split into k-mers, tagged with their occurrence number so that repeats stay distinct.
For each of several random permutations of the tagged k-mers, the smallest few are sorted by text
position and hashed as a tuple (Marçais et al., "Locality-sensitive hashing for the edit
distance", 2019). Unlike plain MinHash, this is sensitive to reordered passages.

The permutations are rotations of a single hash ring, so each text is hashed and sorted only once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, sequence, size, when

from starmart.llm.arrays import GOLDEN_GAMMA, run_start_mask, sliding_uint64_view, mix64
from starmart.llm.documents import evaluate_once, apply_text_udf

_ENTRY_BYTES = 4
# Pack a hash into the upper 32 bits and a position into the lower 32 so they sort as one value.
_POSITION = np.uint64(2**32 - 1)
_HASH = np.uint64(2**64 - 2**32)


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprints of `entries` hashed tuples, each of `tuple_size` k-mers of `kmer_bytes` bytes.

    Fingerprints are deterministic, so identical texts always match. Texts shorter than a k-mer
    are padded to that length; null and empty texts have the same fingerprint.
    """

    kmer_bytes: int = 8
    tuple_size: int = 2
    entries: int = 128

    def __post_init__(self):
        if not (
            1 <= self.kmer_bytes <= 8 and self.tuple_size >= 1 and self.entries >= 1
        ):
            raise ValueError(
                "k-mers have 1 to 8 bytes; tuples and fingerprints cannot be empty"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of a text as a binary value with four bytes per entry."""
        return apply_text_udf(
            lambda texts: pa.array(map(self._of, texts), pa.binary()), "binary", text
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching fingerprint entries, or null if either input is null."""

        def count_matches(pair: Column) -> Column:
            def entry_matches(pos: Column) -> Column:
                return pair[0].substr(pos, width) == pair[1].substr(pos, width)

            return size(
                F.filter(sequence(lit(1), width * self.entries, width), entry_matches)
            )

        width = lit(_ENTRY_BYTES)
        similarity = evaluate_once(array(left, right), count_matches) / self.entries
        return when(left.isNotNull() & right.isNotNull(), similarity)

    def _of(self, text: bytes) -> bytes:
        hash_ring = np.sort(self._numbered_kmers(text))
        ring_offsets = np.arange(self.entries, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // self.entries
        )
        start_indices = np.searchsorted(hash_ring, ring_offsets & _HASH)
        min_kmers = hash_ring.take(
            start_indices[:, None] + np.arange(self.tuple_size), mode="wrap"
        )
        sorted_by_position = np.sort(
            (min_kmers << np.uint64(32)) | (min_kmers >> np.uint64(32))
        )
        tuple_hashes = np.zeros(self.entries, np.uint64)
        for kmers in sorted_by_position.T:
            tuple_hashes = mix64(tuple_hashes + (kmers & _POSITION))
        return tuple_hashes.astype("<u4").tobytes()

    def _numbered_kmers(self, text: bytes) -> np.ndarray:
        """Hash each (k-mer, occurrence number) pair and pack it with the k-mer's position."""
        # 0xFF is safe padding because it never occurs in UTF-8.
        padded = text.ljust(self.kmer_bytes, b"\xff") + bytes(8 - self.kmer_bytes)
        kmer_hashes = mix64(
            sliding_uint64_view(padded) & np.uint64(256**self.kmer_bytes - 1)
        )
        positions = np.arange(len(kmer_hashes), dtype=np.uint64)
        sorted_by_hash = np.sort(kmer_hashes & _HASH | positions)
        kmer_hashes = sorted_by_hash >> np.uint64(32)
        occurrences = positions - np.maximum.accumulate(
            positions * run_start_mask(kmer_hashes)
        )
        return (
            mix64(kmer_hashes + occurrences * GOLDEN_GAMMA) & _HASH
            | sorted_by_hash & _POSITION
        )


def with_fingerprints(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a `fingerprint` column computed from each row's text. Requires no shuffle."""
    return docs.withColumn("fingerprint", hasher.fingerprint(col("text")))
