"""Co-moments for all column pairs, using pairwise-complete observations. NaN marks a missing value."""

from typing import NamedTuple

import numpy as np

# A centred sum of squares below this fraction of the raw sum is unreliable due to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-3


class Comoments(NamedTuple):
    """Pairwise statistics, stored as matrices indexed by (left column, right column)."""

    n: np.ndarray
    mean_x: np.ndarray
    mean_y: np.ndarray
    xx: np.ndarray
    yy: np.ndarray
    xy: np.ndarray


def measure(xs: np.ndarray, ys: np.ndarray) -> Comoments:
    """Compute one batch's co-moments using matrix products. A constant column's sum of squares is exactly 0."""
    has_x, has_y = ~np.isnan(xs), ~np.isnan(ys)
    shift_x, shift_y = (
        np.nansum(v, axis=0) / np.maximum(mask.sum(axis=0), 1)
        for v, mask in ((xs, has_x), (ys, has_y))
    )
    x = np.where(has_x, xs - shift_x, 0)
    y = np.where(has_y, ys - shift_y, 0)
    left_mask = has_x.T.astype(float)
    right_mask = has_y.astype(float)
    n = left_mask @ right_mask
    raw_xx = (x * x).T @ right_mask
    raw_yy = left_mask @ (y * y)
    mean_x = x.T @ right_mask / np.maximum(n, 1)
    mean_y = left_mask @ y / np.maximum(n, 1)
    centred_sums = (
        raw_xx - n * mean_x**2,
        raw_yy - n * mean_y**2,
        x.T @ y - n * mean_x * mean_y,
    )
    stats = Comoments(n, mean_x + shift_x[:, None], mean_y + shift_y, *centred_sums)

    is_unstable = (n > 0) & ~(
        (stats.xx > _CANCELLATION_THRESHOLD * raw_xx)
        & (stats.yy > _CANCELLATION_THRESHOLD * raw_yy)
    )
    for i, j in np.argwhere(is_unstable):
        has_both = has_x[:, i] & has_y[:, j]
        (stats.mean_x[i, j], dx), (stats.mean_y[i, j], dy) = _centre(
            xs[has_both, i]
        ), _centre(ys[has_both, j])
        stats.xx[i, j], stats.yy[i, j], stats.xy[i, j] = dx @ dx, dy @ dy, dx @ dy
    return stats


def _centre(values: np.ndarray) -> tuple[float, np.ndarray]:
    offsets = values - values[0]
    return values[0] + offsets.mean(), offsets - offsets.mean()


def merge(a: Comoments, b: Comoments) -> Comoments:
    """Merge the co-moments of two batches (Chan, Golub and LeVeque 1979)."""
    n = a.n + b.n
    weight_b = b.n / np.maximum(n, 1)
    dx = b.mean_x - a.mean_x
    dy = b.mean_y - a.mean_y
    return Comoments(
        n,
        np.where(a.n > 0, a.mean_x + weight_b * dx, b.mean_x),
        np.where(a.n > 0, a.mean_y + weight_b * dy, b.mean_y),
        a.xx + b.xx + a.n * weight_b * dx * dx,
        a.yy + b.yy + a.n * weight_b * dy * dy,
        a.xy + b.xy + a.n * weight_b * dx * dy,
    )
