"""Decode image files and apply a per-image reduction in the same step.

The pixel layout matches Spark's image source: row-major, with channels in BGRA order.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from modelyard.plans.frames import repartition_scan
from modelyard.plans.shared import resolve_file_system, materialize, new_scratch_path
from modelyard.sources import png

# Index of each output channel within a PNG pixel, keyed by channel count. Alpha is dropped for greyscale images.
PNG_CHANNEL_ORDER = {1: [0], 2: [0], 3: [2, 1, 0], 4: [2, 1, 0, 3]}
JPEG_START = b"\xff\xd8\xff"
JPEG_SCAN = b"\xff\xda"
JPEG_END = b"\xff\xd9"
# Magic bytes of the formats that Java can decode: JPEG, PNG, GIF, BMP, and TIFF in both byte orders.
JAVA_FORMAT_SIGNATURES = (
    JPEG_START,
    png.FILE_SIGNATURE,
    b"GIF8",
    b"BM",
    b"II*\0",
    b"MM\0*",
)
MAX_PENDING_BYTES = 32 * 2**20


@dataclass(frozen=True)
class Reduction:
    """A per-image reduction: ``reduce(bands, height, width)`` receives bands of rows as ``[y, x, channel]`` arrays."""

    name: str
    data_type: pa.DataType
    reduce: Callable[[Iterable[np.ndarray], int, int], object]

    @property
    def schema(self) -> pa.Schema:
        """The output schema of :func:`decode_images`."""
        dimension_fields = dict.fromkeys(("width", "height", "channels"), pa.int32())
        return pa.schema(
            {
                "path": pa.string(),
                **dimension_fields,
                self.name: self.data_type,
                "problem": pa.string(),
            }
        )

    def row(
        self,
        path: str,
        bands: Iterable[np.ndarray],
        height: int,
        width: int,
        channels: int,
    ) -> dict:
        """Reduce one image and return its output row."""
        reduced = self.reduce(bands, height, width)
        return {
            "path": path,
            "width": width,
            "height": height,
            "channels": channels,
            self.name: reduced,
        }


ALL_PIXELS = Reduction(
    "pixels", pa.binary(), lambda bands, *_: b"".join(band.tobytes() for band in bands)
)


def decode_images(files: DataFrame, reduction: Reduction = ALL_PIXELS) -> DataFrame:
    """Decode ``(path, content)`` into materialized ``reduction.schema`` rows, reporting errors in ``problem``.

    The input is scanned once. Supported PNGs are decoded and reduced directly, in bands if large. Other formats
    are staged in up to 256 subfolders of the shared scratch folder, because Spark's image source reads only files.
    """
    spark = files.sparkSession
    schema = from_arrow_schema(reduction.schema)
    folder = new_scratch_path(spark, "images")
    decode_partition = partial(_decode, reduction=reduction, folder=folder)
    decoded_df = materialize(
        repartition_scan(files.select("path", "content"), "path").mapInArrow(
            decode_partition, schema
        )
    )
    is_staged = F.col("width").isNull() & F.col("problem").isNull()
    if decoded_df.where(is_staged).isEmpty():
        return decoded_df

    images = (
        spark.read.format("image")
        .load(folder, recursiveFileLookup=True, dropInvalid=True)
        .select("image.*")
    )
    reduced_df = images.mapInArrow(
        partial(_reduce_staged, reduction=reduction), schema
    ).withColumnRenamed("path", "key")
    staged_df = (
        decoded_df.where(is_staged)
        .select("path", F.sha2("path", 256).alias("key"))
        .join(reduced_df, "key", "left")
    )
    staged_df = staged_df.drop("key").withColumn(
        "problem", F.when(F.col("width").isNull(), "not a readable image")
    )
    return decoded_df.where(~is_staged).unionByName(materialize(staged_df))


def _decode(
    batches: Iterator[pa.RecordBatch], reduction: Reduction, folder: str
) -> Iterator[pa.RecordBatch]:
    """Decode or stage each image. Small PNGs are grouped by shape in a size-limited buffer and decoded in batches."""
    pending, pending_bytes = defaultdict(list), 0
    for batch in batches:
        rows = []
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"].to_pylist()
        ):
            try:
                if (
                    content
                    and content.startswith(JAVA_FORMAT_SIGNATURES)
                    and not png.is_supported(content)
                ):
                    _stage_file(path, content, folder)
                    rows.append({"path": path})
                elif (header := png.read_header(content)).n_bytes > png.BAND_BYTES:
                    channel_order = PNG_CHANNEL_ORDER[header.channels]
                    bands = (
                        band[..., channel_order] for band in png.read_bands(content)
                    )
                    rows.append(
                        reduction.row(
                            path, bands, header.height, header.width, len(channel_order)
                        )
                    )
                else:
                    scanlines = png.read_scanlines(content)
                    pending[header].append((path, scanlines))
                    pending_bytes += header.n_bytes
            except ValueError as error:
                rows.append({"path": path, "problem": str(error)})
            if pending_bytes > MAX_PENDING_BYTES:
                yield from _decode_png_stacks(pending, reduction)
                pending, pending_bytes = defaultdict(list), 0
        yield pa.RecordBatch.from_pylist(rows, reduction.schema)
    yield from _decode_png_stacks(pending, reduction)


def _decode_png_stacks(
    files_by_header: dict, reduction: Reduction
) -> Iterator[pa.RecordBatch]:
    for header, files in files_by_header.items():
        paths, scanlines = zip(*files)
        pixels = header.high_bytes(
            png.unfilter(np.stack(scanlines), header.pixel_bytes)
        )
        images = np.stack(
            [pixels[..., channel] for channel in PNG_CHANNEL_ORDER[header.channels]],
            axis=-1,
        )
        rows = [
            reduction.row(path, [image], *image.shape)
            for path, image in zip(paths, images)
        ]
        yield pa.RecordBatch.from_pylist(rows, reduction.schema)


def _stage_file(path: str, content: bytes, folder: str) -> None:
    """Stage a file under the hash of its path. Reject truncated JPEGs, which Java would otherwise pad."""
    if content.startswith(JPEG_START) and content.rfind(JPEG_END) <= content.rfind(
        JPEG_SCAN
    ):
        raise ValueError("incomplete pixel data")
    key = hashlib.sha256(path.encode()).hexdigest()
    fs, subfolder = resolve_file_system(f"{folder}/{key[:2]}")
    fs.create_dir(subfolder)
    with fs.open_output_stream(f"{subfolder}/{key}") as file:
        file.write(content)


def _reduce_staged(
    batches: Iterator[pa.RecordBatch], reduction: Reduction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for image in batch.to_pylist():
            pixels = np.frombuffer(image["data"], np.uint8).reshape(
                image["height"], image["width"], -1
            )
            rows.append(
                reduction.row(
                    image["origin"].rpartition("/")[2], [pixels], *pixels.shape
                )
            )
        yield pa.RecordBatch.from_pylist(rows, reduction.schema)
