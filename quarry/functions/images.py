"""NumPy image helpers used inside image tasks (one image at a time).

Input pixels follow Spark's image layout: rows top to bottom, channels B, G,
R (and A) interleaved, or a single grey channel.  Outputs are float32,
channel-major (C, H, W), channels R, G, B.
"""

from __future__ import annotations

import math

import numpy as np

# Per-channel mean and standard deviation of the normalisation (R, G, B).
NORM_MEAN = (0.485, 0.456, 0.406)
NORM_STD = (0.229, 0.224, 0.225)
# Grey conversion weights (R, G, B).
GREY_WEIGHTS = (0.2989, 0.587, 0.114)
ROWS_AT_ONCE = 128


def to_rgb_hwc(data: bytes, height: int, width: int, n_channels: int) -> np.ndarray:
    """uint8 (H, W, 3) RGB from Spark's row-major BGR(A) or grey bytes; alpha is ignored."""
    arr = np.frombuffer(data, dtype=np.uint8)
    if n_channels == 1:
        grey = arr[: height * width].reshape(height, width)
        return np.repeat(grey[:, :, None], 3, axis=2)
    px = arr[: height * width * n_channels].reshape(height, width, n_channels)
    return px[:, :, 2::-1] if n_channels >= 3 else np.repeat(px[:, :, :1], 3, axis=2)


def normalize_chw(rgb: np.ndarray, mean=NORM_MEAN, std=NORM_STD) -> np.ndarray:
    """float32 (3, H, W): (value / 255 - mean) / std per channel."""
    x = rgb.astype(np.float32) / np.float32(255.0)
    m = np.asarray(mean, dtype=np.float32)
    s = np.asarray(std, dtype=np.float32)
    return ((x - m) / s).transpose(2, 0, 1).copy()


def _mean_weights(size: int, new_size: int) -> np.ndarray:
    """(new_size, size) matrix: each new pixel is a mean of the old ones around it, weighted by closeness."""
    step = size / new_size
    centres = (np.arange(new_size)[:, None] + 0.5) * step
    weights = np.clip(1 - np.abs(np.arange(size) + 0.5 - centres) / max(step, 1.0), 0, None)
    return weights / weights.sum(axis=1, keepdims=True)


def resize(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Smoothed linear resize of an (H, W, C) image to floats, aspect ratio ignored.

    Rows are converted and summed ``ROWS_AT_ONCE`` at a time, so a large image is never copied whole.
    """
    down, across = _mean_weights(img.shape[0], height), _mean_weights(img.shape[1], width)
    rows = np.zeros((height, img.shape[1] * img.shape[2]))
    for start in range(0, len(img), ROWS_AT_ONCE):
        part = img[start:start + ROWS_AT_ONCE]
        rows += down[:, start:start + len(part)] @ part.reshape(len(part), -1).astype(np.float64)
    return across @ rows.reshape(height, *img.shape[1:])


def draw_crop(height: int, width: int, rng: np.random.Generator, share=(0.08, 1.0), aspect=(3 / 4, 4 / 3)) -> tuple[slice, slice]:
    """Rows and columns of a random part that covers a ``share`` of the image.

    The area comes first; the ratio of width to height is then drawn, evenly on a log scale, from those in ``aspect``
    at which that area fits into the image.  In a very long or tall image the area is at most what some ratio allows.
    """
    roomiest = np.clip(width / height, *aspect)
    area = min(height * width * rng.uniform(*share), width**2 / roomiest, height**2 * roomiest)
    narrowest, widest = np.clip([area / height**2, width**2 / area], *aspect)
    ratio = narrowest * (widest / narrowest) ** rng.random()
    part = []
    for whole, length in ((height, np.sqrt(area / ratio)), (width, np.sqrt(area * ratio))):
        length = int(np.clip(np.rint(length), 1, whole))
        start = int(rng.integers(whole - length, endpoint=True))
        part.append(slice(start, start + length))
    return part[0], part[1]


def rotate_nearest(img: np.ndarray, degrees: float, fill: float = 0.0) -> np.ndarray:
    """Rotate about the centre, same canvas, nearest neighbour, ``fill`` outside."""
    h, w = img.shape[:2]
    theta = math.radians(degrees)
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    yy, xx = np.mgrid[0:h, 0:w]
    cos, sin = math.cos(theta), math.sin(theta)
    # Inverse mapping: for each output pixel, the source pixel (counter-clockwise rotation).
    sx = cos * (xx - cx) - sin * (yy - cy) + cx
    sy = sin * (xx - cx) + cos * (yy - cy) + cy
    ix = np.rint(sx).astype(int)
    iy = np.rint(sy).astype(int)
    inside = (ix >= 0) & (ix < w) & (iy >= 0) & (iy < h)
    out = np.full_like(img, fill)
    out[inside] = img[iy[inside], ix[inside]]
    return out


def grey_three_channels(img: np.ndarray, weights=GREY_WEIGHTS) -> np.ndarray:
    """Luma of an RGB float image, repeated on three channels."""
    g = img[..., 0] * weights[0] + img[..., 1] * weights[1] + img[..., 2] * weights[2]
    return np.repeat(g[..., None], 3, axis=2)
