"""Bloom filters and Bloom filter cascades with vectorised membership tests."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from gridhaul.llm.kernels.arrays import mix64


def fingerprints(keys: pa.Array) -> np.ndarray:
    """Hash each string to two 64-bit values, from which each filter derives its bit positions."""
    encoded = keys.cast(pa.large_binary()).dictionary_encode()
    digests = b"".join(map(xxhash.xxh3_128_digest, encoded.dictionary.to_pylist()))
    return np.frombuffer(digests, np.uint64).reshape(-1, 2)[encoded.indices.to_numpy()]


@dataclass(frozen=True)
class Shape:
    """Bloom filter parameters: size in 64-bit words, number of hash probes and seed."""

    words: int
    probes: int
    seed: int

    @staticmethod
    def fitting(keys: int, false_positive_rate: float, seed: int) -> "Shape":
        num_probes = max(1, math.ceil(-math.log2(false_positive_rate)))
        return Shape(math.ceil(keys * num_probes / math.log(2) / 64), num_probes, seed)

    def places(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's word index and bitmask for the given probe."""
        salted = hashes[:, 0] ^ np.uint64(self.seed << 32 | probe)
        position = mix64(mix64(salted) + hashes[:, 1]) % np.uint64(64 * self.words)
        return (position >> 6).astype(np.int64), np.uint64(1) << (position & 63)


@dataclass(frozen=True)
class BloomFilter:
    shape: Shape
    bits: np.ndarray

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that the filter might contain."""
        candidates = np.arange(len(hashes))
        for probe in range(self.shape.probes):
            word_indices, masks = self.shape.places(hashes[candidates], probe)
            candidates = candidates[self.bits[word_indices] & masks != 0]
        return candidates


@dataclass(frozen=True)
class BloomFilterCascade:
    """Bloom filter levels that alternate between members and false positives of earlier levels."""

    levels: tuple[BloomFilter, ...]

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a membership mask. Members pass an odd number of levels before any rejection."""
        is_member = np.zeros(len(hashes), bool)
        candidates = np.arange(len(hashes))
        for level in self.levels:
            candidates = candidates[level.passing(hashes[candidates])]
            is_member[candidates] ^= True
        return is_member
