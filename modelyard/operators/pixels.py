"""Greyscale vectors and colour channel sums for image files, given as ``(path, content)`` rows."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.sources.images import Reduction, decode_images

# Blue, green and red weights for greyscale conversion, scaled to sum to 256.
GREY_WEIGHTS = np.array([29, 150, 77])


def grey_vectors(files: DataFrame, width: int, height: int) -> DataFrame:
    """Return materialized ``(path, grey, problem)`` rows of resized greyscale images (row-major, one byte per pixel).

    Resizing uses nearest-neighbour sampling at pixel centres; the aspect ratio and alpha channel are ignored.
    """

    def resize_to_greyscale(
        strips: Iterable[np.ndarray], source_height: int, source_width: int
    ) -> bytes:
        row_idx = _nearest_neighbour_indices(source_height, height)
        col_idx = _nearest_neighbour_indices(source_width, width)
        sampled = []
        for strip in strips:
            sampled.append(
                strip[row_idx[(row_idx >= 0) & (row_idx < len(strip))]].take(
                    col_idx, axis=1
                )
            )
            row_idx = row_idx - len(strip)
        return (
            ((_to_bgr(np.concatenate(sampled)) @ GREY_WEIGHTS + 128) // 256)
            .astype(np.uint8)
            .tobytes()
        )

    return decode_images(
        files, Reduction("grey", pa.binary(), resize_to_greyscale)
    ).select("path", "grey", "problem")


def colour_totals(files: DataFrame) -> DataFrame:
    """Return each image's dimensions and ``red_sum, green_sum, blue_sum``, with any decode error in ``problem``."""

    def sum_channels(strips: Iterable[np.ndarray], *_: int) -> np.ndarray:
        return sum(_to_bgr(strip).sum(0, np.int64).sum(0) for strip in strips)

    channel_sums = decode_images(
        files, Reduction("sums", pa.list_(pa.int64()), sum_channels)
    )
    blue, green, red = (F.col("sums")[channel] for channel in range(3))
    return channel_sums.withColumns(
        {"red_sum": red, "green_sum": green, "blue_sum": blue}
    ).drop("sums")


def _nearest_neighbour_indices(source_size: int, target_size: int) -> np.ndarray:
    return (2 * np.arange(target_size) + 1) * source_size // (2 * target_size)


def _to_bgr(pixels: np.ndarray) -> np.ndarray:
    """Convert greyscale, BGR or BGRA pixels to a BGR array of shape ``(height, width, 3)``."""
    return np.broadcast_to(pixels[:, :, :3], (*pixels.shape[:2], 3))
