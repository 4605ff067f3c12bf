"""Word shingles, MinHash LSH keys and bitmap filters for near-duplicate detection."""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import count

import numpy as np
from xxhash import xxh3_64_intdigest

HASHES_PER_BAND = 3
SHINGLE_BATCH_SIZE = 4096
MIN_BITMAP_BITS = 1024
BITS_PER_SHINGLE = 4

# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Words are compared after lower-casing A-Z. A text with fewer than `width` words has one shingle,
    and a text with no words has none. The false negative probability is at most `max_miss` for a
    pair exactly at the threshold, and far lower for more similar pairs.
    """

    width: int = 5
    threshold: float = 0.8
    max_miss: float = 1e-6

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1 or self.max_miss <= 0:
            raise ValueError(f"{self} is out of range")

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @cached_property
    def collections(self) -> int:
        """The number of LSH bands needed for a near-duplicate pair to collide in at least two."""
        p_match = self.threshold**HASHES_PER_BAND
        miss_probs = (
            (n, (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1))
            for n in count(2)
        )
        return next(n for n, p_miss in miss_probs if p_miss <= self.max_miss)

    @cached_property
    def _permutations(self) -> np.ndarray:
        seeds = range(self.collections * HASHES_PER_BAND)
        return np.array(
            [[xxh3_64_intdigest(b"%d" % seed) >> 32 | 1] for seed in seeds], np.uint32
        )

    def reaches(self, intersection_size, union_size):
        """Return whether the set sizes, given as numbers or Columns, meet the Jaccard threshold."""
        return (
            intersection_size * self.ratio.denominator
            >= union_size * self.ratio.numerator
        )

    def links(self, text: bytes, other: bytes) -> bool:
        """Return whether two texts are near duplicates, using their full, unhashed shingle sets."""
        left = self._shingles(text)
        right = self._shingles(other)
        overlap = len(left & right)
        return overlap > 0 and self.reaches(overlap, len(left) + len(right) - overlap)

    def sketch(self, text: bytes) -> tuple[bytes, int, list[int]]:
        """Return a digest of the words, the distinct shingle count, and one key per LSH band."""
        words = text.lower().split()
        digest = hashlib.sha256(b" ".join(words)).digest()[:16]
        hashes = self._hashes(words)
        if not words:
            return digest, 0, []
        hashes32 = hashes.astype(np.uint32)
        batch_minhashes = [
            (self._permutations * hashes32[start : start + SHINGLE_BATCH_SIZE]).min(
                axis=1
            )
            for start in range(0, len(hashes32), SHINGLE_BATCH_SIZE)
        ]
        band_keys = np.arange(self.collections, dtype=np.uint64)
        for minhashes in np.minimum.reduce(batch_minhashes).reshape(
            HASHES_PER_BAND, -1
        ):
            band_keys = band_keys * HASH_MULTIPLIER + minhashes
        return digest, len(hashes), band_keys.view(np.int64).tolist()

    def bitmap(self, text: bytes) -> bytes:
        """Build a bitmap with a power-of-two size, in which each shingle flips one bit.

        The Hamming distance of two bitmaps is a lower bound, usually a tight one, on the size of
        their sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2017).
        """
        hashes = self._hashes(text.lower().split())
        n_bits = max(
            MIN_BITMAP_BITS, 1 << (BITS_PER_SHINGLE * len(hashes)).bit_length()
        )
        flip_counts = np.bincount(
            hashes.view(np.int64) & (n_bits - 1), minlength=n_bits
        )
        return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.width, len(words)))))
        )

    def _hashes(self, words: list[bytes]) -> np.ndarray:
        """Return the distinct shingles as 64-bit hashes."""
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingles = word_hashes
        for offset in range(1, min(self.width, len(words))):
            shingles = shingles[:-1] * HASH_MULTIPLIER + word_hashes[offset:]
        shingles = np.sort(shingles ^ (shingles >> np.uint64(32)))
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )
