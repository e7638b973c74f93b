"""One-bit vector quantisation with a random rotation and error bounds on estimated inner products.

Each vector is centred, randomly rotated and quantised to the signs of its components. Combined with two scalar
correction factors, the signs give an unbiased estimate of any inner product and an error bound that holds
with high probability. See Gao and Long, "RaBitQ: quantizing high-dimensional vectors with a theoretical error
bound for approximate nearest neighbor search" (2024).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Codes(NamedTuple):
    """A batch of quantised vectors. Each field has one row or element per vector."""

    bits: np.ndarray
    """Packed sign bits of the rotated residual (the vector minus the centroid)."""
    scale: np.ndarray
    """Factor that converts the dot product of the signs and a rotated query into an inner product estimate."""
    error: np.ndarray
    """Upper bound on the estimate's standard deviation for a unit-length query."""
    shift: np.ndarray
    """Inner product of the residual and the centroid."""


@dataclass(frozen=True)
class Quantiser:
    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, seed: int) -> Quantiser:
        rotation, upper_triangular = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((len(centre), len(centre)))
        )
        return cls(centre, rotation * np.sign(np.diag(upper_triangular)))

    def stack(self, vectors: list) -> np.ndarray:
        """Stack vectors as matrix rows, zero-padding or truncating each to the quantiser's dimension."""
        matrix = np.zeros((len(vectors), len(self.centre)))
        for row, vector in zip(matrix, vectors, strict=True):
            row[: len(vector)] = vector[: len(row)]
        return matrix

    def encode(self, vectors: np.ndarray) -> Codes:
        residuals = vectors - self.centre
        rotated = residuals @ self.rotation
        dimension = len(self.centre)
        squared_norms = np.square(rotated).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            squared_norms, l1_norms, out=np.zeros(len(vectors)), where=l1_norms > 0
        )
        error = np.sqrt(
            np.maximum(dimension * scale**2 - squared_norms, 0) / max(dimension - 1, 1)
        )
        return Codes(
            np.packbits(rotated > 0, axis=1), scale, error, residuals @ self.centre
        )

    def signs(self, codes: Codes) -> np.ndarray:
        """Unpack the bits to +1 and -1, one column per vector, so estimates can be batched in one matrix product."""
        return (
            np.unpackbits(codes.bits, axis=1, count=len(self.centre)).T.astype(
                np.float32
            )
            * 2
            - 1
        )

    def upper_bounds(
        self, queries: np.ndarray, codes: Codes, signs: np.ndarray, z_score: float
    ) -> np.ndarray:
        """Return the estimated inner product plus `z_score` standard errors for each query-vector pair."""
        residuals = queries - self.centre
        norms = np.linalg.norm(residuals, axis=1, keepdims=True)
        directions = (
            np.divide(residuals, norms, out=np.zeros_like(residuals), where=norms > 0)
            @ self.rotation
        )
        bounds = (
            directions.astype(np.float32) @ signs
        ) * codes.scale + z_score * codes.error
        return bounds * norms + codes.shift + (queries @ self.centre)[:, None]
