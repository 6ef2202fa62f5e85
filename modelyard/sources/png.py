"""A minimal PNG decoder for images stored in a binary column, which Spark's image source cannot read."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Every PNG file starts with the signature followed by the IHDR chunk header.
FILE_SIGNATURE = b"\x89PNG\r\n\x1a\n\x00\x00\x00\x0dIHDR"
# The header's bit depth, colour type, compression, filter method and interlacing.
FORMAT_SLICE = slice(24, 29)
# Channel count by colour type: greyscale, RGB, greyscale with alpha, and RGBA.
CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}
SUPPORTED_FORMATS = {
    bytes([depth, colour_type, 0, 0, 0])
    for depth in (8, 16)
    for colour_type in CHANNELS
}
CHUNK_HEADER_FORMAT = ">I4s"
CHECKSUM_BYTES = 4
SUB, UP, AVERAGE, PAETH = 1, 2, 3, 4
BAND_BYTES = 2**25


class Header(NamedTuple):
    """An image's dimensions, channel count and bytes per sample."""

    width: int
    height: int
    channels: int
    sample_bytes: int

    @property
    def pixel_bytes(self) -> int:
        """The number of bytes per pixel."""
        return self.channels * self.sample_bytes

    @property
    def n_bytes(self) -> int:
        """The total size of the decompressed scanlines in bytes."""
        return self.height * (1 + self.width * self.pixel_bytes)

    def high_bytes(self, pixels: np.ndarray) -> np.ndarray:
        """Convert decoded pixels to 8 bits per channel by keeping each sample's most significant byte."""
        return pixels[..., :: self.sample_bytes]


def is_supported(content: bytes) -> bool:
    """Return whether the file is a PNG with 8 or 16 bits per channel and no palette or interlacing."""
    return (
        content.startswith(FILE_SIGNATURE)
        and content[FORMAT_SLICE] in SUPPORTED_FORMATS
    )


def read_header(content: bytes | None) -> Header:
    """Parse a PNG header. Like the other readers, raise ``ValueError`` for invalid or unsupported files."""
    if not content:
        raise ValueError("no content")
    if not is_supported(content):
        raise ValueError("not a readable image")
    width, height, depth, colour_type = struct.unpack_from(
        ">IIBB", content, len(FILE_SIGNATURE)
    )
    if not width or not height:
        raise ValueError("implausible size")
    return Header(width, height, CHANNELS[colour_type], depth // 8)


def read_scanlines(content: bytes | None) -> np.ndarray:
    """Return all decompressed scanlines, each prefixed with its filter type byte."""
    (scanlines,) = _inflate(content, read_header(content).n_bytes)
    return scanlines


def read_bands(content: bytes, band_bytes: int = BAND_BYTES) -> Iterator[np.ndarray]:
    """Yield the pixels of an image of any size as ``[y, x, channel]``, a bounded number of rows at a time."""
    header, prev_row = read_header(content), []
    for scanlines in _inflate(content, band_bytes):
        pixels = unfilter(np.vstack([*prev_row, scanlines])[None], header.pixel_bytes)[
            0, len(prev_row) :
        ]
        # The next band depends on this band's last row, so prepend it as a scanline with filter type 0 (None).
        prev_row = [np.insert(pixels[-1].ravel(), 0, 0)]
        yield header.high_bytes(pixels)


def unfilter(scanlines: np.ndarray, pixel_bytes: int) -> np.ndarray:
    """Reverse the scanline filters for a batch of equally sized images, returning ``[image, y, x, byte]``."""
    filters = scanlines[:, :, 0]
    pixels = scanlines[:, :, 1:].reshape(*filters.shape, -1, pixel_bytes).copy()
    uses_avg_or_paeth = filters.max(axis=1) >= AVERAGE
    for unfilter_fn, mask in (
        (_unfilter_by_rows, ~uses_avg_or_paeth),
        (_unfilter_by_diagonals, uses_avg_or_paeth),
    ):
        if mask.any():
            pixels[mask] = unfilter_fn(pixels[mask], filters[mask])
    return pixels


def _inflate(content: bytes, band_bytes: int) -> Iterator[np.ndarray]:
    header = read_header(content)
    row_bytes = header.n_bytes // header.height
    step = max(band_bytes // row_bytes, 1) * row_bytes
    inflater = zlib.decompressobj()
    compressed = b"".join(_iter_idat_chunks(content))
    for remaining_bytes in range(header.n_bytes, 0, -step):
        try:
            inflated = inflater.decompress(
                compressed, step if remaining_bytes > step else remaining_bytes + 1
            )
        except zlib.error as error:
            raise ValueError("damaged pixel data") from error
        if (
            len(inflated) != min(remaining_bytes, step)
            or remaining_bytes <= step
            and not inflater.eof
        ):
            raise ValueError("incomplete pixel data")
        scanlines = np.frombuffer(inflated, np.uint8).reshape(-1, row_bytes)
        compressed = inflater.unconsumed_tail
        if scanlines[:, 0].max() > PAETH:
            raise ValueError("damaged pixel data")
        yield scanlines


def _iter_idat_chunks(content: bytes) -> Iterator[bytes]:
    offset = FORMAT_SLICE.stop + CHECKSUM_BYTES
    while (start := offset + struct.calcsize(CHUNK_HEADER_FORMAT)) <= len(content):
        length, chunk_type = struct.unpack_from(CHUNK_HEADER_FORMAT, content, offset)
        if chunk_type == b"IDAT":
            yield content[start : start + length]
        offset = start + length + CHECKSUM_BYTES


def _unfilter_by_rows(pixels: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Unfilter images that use only the None, Sub and Up filters. Byte arithmetic is modulo 256."""
    pixels[filters == SUB] = pixels[filters == SUB].cumsum(axis=1, dtype=np.uint8)
    for y in range(1, pixels.shape[1]):
        uses_up_filter = filters[:, y] == UP
        pixels[uses_up_filter, y] += pixels[uses_up_filter, y - 1]
    return pixels


def _unfilter_by_diagonals(pixels: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Unfilter images with any filter types, vectorizing over each anti-diagonal since its pixels are independent."""
    n_images, height, width, channels = pixels.shape
    padded = np.zeros((height + 1, width + 1, n_images, channels), np.int16)
    padded[1:, 1:] = pixels.transpose(1, 2, 0, 3)
    cells = padded.reshape(height + 1, width + 1, -1)
    filter_types = np.repeat(filters.T, channels, axis=1)

    for diagonal in range(height + width - 1):
        y = np.arange(max(diagonal - width + 1, 0), min(diagonal + 1, height))
        x = diagonal - y
        left = cells[y + 1, x]
        up = cells[y, x + 1]
        up_left = cells[y, x]
        predictors = {
            SUB: left,
            UP: up,
            AVERAGE: (left + up) >> 1,
            PAETH: _paeth(left, up, up_left),
        }
        prediction = sum(
            (filter_types[y] == filter_type) * value
            for filter_type, value in predictors.items()
        )
        cells[y + 1, x + 1] = (cells[y + 1, x + 1] + prediction) & 0xFF
    return padded[1:, 1:].transpose(2, 0, 1, 3)


def _paeth(left: np.ndarray, up: np.ndarray, up_left: np.ndarray) -> np.ndarray:
    """Return the Paeth predictor: the neighbour closest to ``left + up - up_left``, breaking ties in argument order."""
    dist_left = np.abs(up - up_left)
    dist_up = np.abs(left - up_left)
    dist_up_left = np.abs(left + up - 2 * up_left)
    return np.where(
        dist_left <= np.minimum(dist_up, dist_up_left),
        left,
        np.where(dist_up <= dist_up_left, up, up_left),
    )
