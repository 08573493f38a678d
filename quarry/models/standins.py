"""The encoder used when no trained one is supplied: signed feature hashing of lower-cased words.

Vectors have ``dim`` buckets and length one; a sentence without words gives the zero vector.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash

TOKEN = re.compile(r"\w+", re.UNICODE)


class HashingSentenceEncoder:
    def __init__(self, dim: int = 24, seed: int = 0):
        self.dim = dim
        self.seed = seed

    def _vector(self, sentence: str) -> np.ndarray:
        v = np.zeros(self.dim, dtype=np.float64)
        for tok in TOKEN.findall(sentence.lower()):
            h = xxhash.xxh64_intdigest(tok, seed=self.seed)
            v[h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
        norm = np.linalg.norm(v)
        return v / norm if norm > 0 else v

    def encode(self, sentences: list[str], batch_size: int = 32) -> np.ndarray:
        out = np.zeros((len(sentences), self.dim), dtype=np.float32)
        for start in range(0, len(sentences), batch_size):
            for i, s in enumerate(sentences[start:start + batch_size], start):
                out[i] = self._vector(s or "")
        return out


def hashing_encoder(dim: int = 24):
    """Loader for the hashing encoder (picklable, zero-argument when bound)."""
    return HashingSentenceEncoder(dim)
