"""Tables of pictures: decoding, grey conversion, resizing, cropping and measuring.

A picture is either PNG bytes in a ``content`` column or a decoded ``image`` struct. The struct
gives the shape and the element type, and holds the values by row, column and channel as raw bytes,
which cross between Python and the JVM far faster than an array of numbers.

Every operator here is a map over partitions: pixels are never shuffled, and output batches are
bounded in bytes whatever the pictures' size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from sightloom.operators.arrow import to_arrow_array, extend, map_batches
from sightloom.session import pin
from sightloom.sources import storage
from sightloom.sources.png import ImageDecodeError, decode_png

IMAGE_SCHEMA = (
    "image struct<height int, width int, channels int, dtype string, data binary>"
)

# The shares of red, green and blue in a grey value, by method.
GREY_WEIGHTS = {"luma": np.array([0.299, 0.587, 0.114]), "mean": np.full(3, 1 / 3)}

_BATCH_BYTES = 4 << 20

# A group of pictures ends once it has this many pixels or rows.
_MAX_GROUP_PIXELS = 1 << 17
_MAX_GROUP_ROWS = 64


def map_images(
    pictures: DataFrame,
    compute: Callable[..., Sequence],
    added: str,
    arguments: Sequence[str] = (),
) -> DataFrame:
    """Replace each row's picture by the columns ``added`` that ``compute`` returns for it.

    ``compute`` gets the pixels and the row's values of the columns ``arguments``. A picture that
    cannot be decoded never fails the job: its new columns are null and ``defect`` says why.
    """
    source = "image" if "image" in pictures.columns else "content"
    kept = [name for name in pictures.columns if name != source]
    schema = extend(pictures, kept, f"{added}, defect string")
    nothing = (None,) * (len(schema) - len(kept) - 1)

    def expand(batch: pa.RecordBatch) -> Iterator[Sequence]:
        extras = [batch[name].to_pylist() for name in arguments]
        results, size = [], 0
        for index, cell in enumerate(batch[source]):
            try:
                pixels = (
                    _image_struct_to_array(cell)
                    if source == "image"
                    else decode_png(cell.as_py())
                )
                results.append(
                    (*compute(pixels, *(extra[index] for extra in extras)), None)
                )
            except ImageDecodeError as defect:
                results.append((*nothing, str(defect)))
            size += sum(map(_byte_size, results[-1]))
            if size >= _BATCH_BYTES or index == len(batch) - 1:
                rows = batch.select(kept).slice(index + 1 - len(results), len(results))
                yield [*rows.columns, *zip(*results)]
                results, size = [], 0

    return map_batches(pictures, expand, schema)


def map_image_batches(
    pictures: DataFrame, compute: Callable[[Sequence[np.ndarray]], Sequence], added: str
) -> DataFrame:
    """Like ``map_pictures``, but ``compute`` gets a few pictures and returns whole columns.

    This suits work whose fixed cost per call would outweigh that of one small picture.
    """
    source = "image" if "image" in pictures.columns else "content"
    kept = [name for name in pictures.columns if name != source]
    schema = extend(pictures, kept, f"{added}, defect string")
    types = to_arrow_schema(schema).types[len(kept) : -1]

    def columns_of(
        group: list[np.ndarray], defects: list[str | None]
    ) -> list[pa.Array]:
        if not group:
            return [pa.nulls(len(defects), kind) for kind in types]
        columns = [
            to_arrow_array(*column)
            for column in zip(compute(group), types, strict=True)
        ]
        if len(group) == len(defects):
            return columns
        decoded = np.array([defect is None for defect in defects])
        return [
            column.take(pa.array(decoded.cumsum() - 1, mask=~decoded))
            for column in columns
        ]

    def expand(batch: pa.RecordBatch) -> Iterator[Sequence]:
        group, defects, size = [], [], 0
        for end, cell in enumerate(batch[source], 1):
            try:
                group.append(
                    _image_struct_to_array(cell)
                    if source == "image"
                    else decode_png(cell.as_py())
                )
                defects.append(None)
                size += group[-1].shape[0] * group[-1].shape[1]
            except ImageDecodeError as defect:
                defects.append(str(defect))
            if (
                size >= _MAX_GROUP_PIXELS
                or len(defects) == _MAX_GROUP_ROWS
                or end == len(batch)
            ):
                rows = batch.select(kept).slice(end - len(defects), len(defects))
                yield [*rows.columns, *columns_of(group, defects), defects]
                group, defects, size = [], [], 0

    return map_batches(pictures, expand, schema)


def filter_decoded(mapped: DataFrame) -> DataFrame:
    """The rows of a ``map_pictures`` result whose picture could be decoded."""
    return mapped.filter(col("defect").isNull()).drop("defect")


def filter_and_quarantine_corrupt(
    mapped: DataFrame, output_path: str, keys: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Like ``decodable``, but compute the rows once and quarantine the keys of the others."""
    mapped = pin(mapped)
    quarantine_corrupt_images(mapped, output_path, keys)
    return filter_decoded(mapped)


def quarantine_corrupt_images(
    mapped: DataFrame, output_path: str, keys: Sequence[str] = ("file_path",)
) -> None:
    """List the pictures of a stored ``map_pictures`` result that could not be decoded."""
    defects = mapped.filter(col("defect").isNotNull()).select(*keys, "defect")
    storage.quarantine(defects, output_path, "undecodable")


def transform_images(
    pictures: DataFrame,
    change: Callable[..., np.ndarray],
    arguments: Sequence[str] = (),
) -> DataFrame:
    """Replace each picture by the ``image`` that ``change`` makes of it."""
    return map_images(
        pictures, lambda *given: (pack(change(*given)),), IMAGE_SCHEMA, arguments
    )


def extract_grey_features(
    pictures: DataFrame, side: int, method: str = "luma"
) -> DataFrame:
    """Square grey images with values from 0 to 1, by one of the methods in ``GREY_WEIGHTS``."""
    return transform_images(
        pictures, lambda pixels: to_grey_square(pixels, side, method)
    )


def center_crop_or_pad(pictures: DataFrame, height: int, width: int) -> DataFrame:
    """Images of one size, by cutting off or adding black evenly on both ends of each side."""
    return transform_images(
        pictures, lambda pixels: _crop_or_pad(pixels, height, width)
    )


def preprocess_for_evaluation(
    pictures: DataFrame, resized: int = 346, side: int = 299
) -> DataFrame:
    """The central square of each resized picture, with values from -1 to 1."""
    centre = np.arange(side) + (resized - side) // 2

    def prepare(pixels: np.ndarray) -> np.ndarray:
        scaled = pixels.astype(np.float32) * (2 / 255) - 1
        return resize(scaled, resized, resized, centre, centre)

    return transform_images(pictures, prepare)


def _column_sums(pixels: np.ndarray) -> np.ndarray:
    return pixels.sum(axis=0, dtype=np.float64)


def _rms(pixels: np.ndarray) -> float:
    rows = pixels.reshape(len(pixels), -1)
    return np.sqrt(np.einsum("ij,ij->", rows, rows, dtype=np.float64) / pixels.size)


# What can be measured on an image: the column's type and how to get its value.
IMAGE_METRICS = {
    "height": ("int", lambda pixels: pixels.shape[0]),
    "width": ("int", lambda pixels: pixels.shape[1]),
    "channel_sums": (
        "array<bigint>",
        lambda pixels: _column_sums(pixels).sum(0).astype(int),
    ),
    "channel_means": (
        "array<double>",
        lambda pixels: _column_sums(pixels).mean(0) / len(pixels),
    ),
    "column_means": (
        "array<double>",
        lambda pixels: _column_sums(pixels).mean(1) / len(pixels),
    ),
    "row_means": (
        "array<double>",
        lambda pixels: pixels.mean(axis=(1, 2), dtype=np.float64),
    ),
    "diagonal": (
        "array<double>",
        lambda pixels: pixels[:, :, 0].diagonal().astype(np.float64),
    ),
    "center_values": (
        "array<double>",
        lambda pixels: pixels[pixels.shape[0] // 2, pixels.shape[1] // 2].astype(
            np.float64
        ),
    ),
    "mean_grey": ("double", lambda pixels: to_greyscale(pixels).mean()),
    "grey_row_means": (
        "array<double>",
        lambda pixels: to_greyscale(pixels).mean(axis=(1, 2)),
    ),
    "rms": ("double", _rms),
    "pixel_sha1": ("string", lambda pixels: hashlib.sha1(pixels.tobytes()).hexdigest()),
}


def compute_image_metrics(
    pictures: DataFrame, *names: str, with_image: bool = False
) -> DataFrame:
    """Replace each picture by the named ``MEASURES`` of it and, if asked, its decoded ``image``."""
    columns = [f"{name} {IMAGE_METRICS[name][0]}" for name in names] + [
        IMAGE_SCHEMA
    ] * with_image
    measures = [IMAGE_METRICS[name][1] for name in names] + [pack] * with_image
    return map_images(
        pictures,
        lambda pixels: [measure(pixels) for measure in measures],
        ", ".join(columns),
    )


def to_greyscale(pixels: np.ndarray, method: str = "luma") -> np.ndarray:
    """One unrounded grey channel."""
    return (
        pixels / 1.0 if pixels.shape[2] == 1 else pixels @ GREY_WEIGHTS[method][:, None]
    )


def to_grey_square(pixels: np.ndarray, side: int, method: str = "luma") -> np.ndarray:
    """Grey values from 0 to 1, resized to ``side`` x ``side`` x 1."""
    return (resize(to_greyscale(pixels, method), side, side) / 255).astype(np.float32)


def resize(
    values: np.ndarray,
    height: int,
    width: int,
    rows: np.ndarray | None = None,
    columns: np.ndarray | None = None,
) -> np.ndarray:
    """Bilinear resize of floats: output index i reads position ``i * in / out``, clamped.

    Giving ``rows`` and ``columns`` computes only that part of the result, in that order.
    """
    for axis, size, wanted in ((1, width, columns), (0, height, rows)):
        available = values.shape[axis]
        before, rest = np.divmod(
            (np.arange(size) if wanted is None else wanted) * available, size
        )
        near = values.take(before, axis)
        values = values.take(np.minimum(before + 1, available - 1), axis)
        values -= near
        values *= (rest / size).astype(values.dtype).reshape((-1,) + (1,) * (2 - axis))
        values += near
    return values


def pack(pixels: np.ndarray) -> tuple:
    """The value of an ``image`` column."""
    return (*pixels.shape, pixels.dtype.name, pixels.tobytes())


def _image_struct_to_array(cell: pa.StructScalar) -> np.ndarray:
    if not cell.is_valid:
        raise ImageDecodeError("no content")
    shape = [cell[side].as_py() for side in ("height", "width", "channels")]
    return np.frombuffer(cell["data"].as_buffer(), cell["dtype"].as_py()).reshape(shape)


def _crop_or_pad(pixels: np.ndarray, height: int, width: int) -> np.ndarray:
    result = np.zeros((height, width, pixels.shape[2]), pixels.dtype)
    shared = np.minimum(pixels.shape, result.shape)

    def centre(image: np.ndarray) -> np.ndarray:
        top, left, _ = (image.shape - shared) // 2
        return image[top : top + shared[0], left : left + shared[1]]

    centre(result)[...] = centre(pixels)
    return result


def _byte_size(value: object) -> int:
    if isinstance(value, tuple):
        return sum(map(_byte_size, value))
    return len(value) if isinstance(value, bytes) else getattr(value, "nbytes", 8)
