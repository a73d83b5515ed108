"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np

# With this slope, the logistic function approximates the standard normal CDF to within 0.01.
_NORMAL_SLOPE = 1.702


def quantize_to_grid(z_scores: np.ndarray, bits: int) -> np.ndarray:
    """Quantize z-scores to ``bits``-bit coordinates, roughly uniform for standard normal input."""
    quantiles = 0.5 + 0.5 * np.tanh(0.5 * _NORMAL_SLOPE * np.nan_to_num(z_scores))
    return np.minimum(quantiles * (1 << bits), (1 << bits) - 1).astype(np.int64)


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each coordinate row. Consecutive keys map to adjacent cells."""
    if coords.shape[1] * bits > 62:
        raise ValueError("A key has room for 62 bits")
    axes = np.array(coords.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflected = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & (low_mask * (1 - reflected))
            axes[0] ^= swap_mask | (low_mask * reflected)
            axis ^= swap_mask

    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    # The interleaved bits are the Gray code of the index, so decode them to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
