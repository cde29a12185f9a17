"""PNG encoding and decoding on executors.

Spark's image data source only reads files, whereas most images here arrive in a binary column.
"""

from __future__ import annotations

import struct
import sys
import zlib
from collections import defaultdict

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_HEADER = struct.Struct(">IIBBBBB")
# Channel count by PNG colour type: greyscale, RGB, greyscale with alpha, RGBA.
_CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 4: 2, 6: 4}


class ImageDecodeError(ValueError):
    """Raised when bytes cannot be decoded as an image. The message gives the reason."""


def decode_png(content: bytes | None) -> np.ndarray:
    """Decode an 8-bit, non-interlaced PNG to a height x width x 3 uint8 array, dropping alpha."""
    chunks = _read_chunks(content)
    if len(chunks[b"IHDR"]) != _HEADER.size:
        raise ImageDecodeError("damaged header")
    width, height, bit_depth, colour_type, _, _, interlaced = _HEADER.unpack(
        chunks[b"IHDR"]
    )
    if (
        bit_depth != 8
        or interlaced
        or colour_type not in _CHANNELS_BY_COLOUR_TYPE
        or not width * height
    ):
        raise ImageDecodeError("unsupported kind of PNG")
    n_channels = _CHANNELS_BY_COLOUR_TYPE[colour_type]
    scanlines = _inflate(chunks[b"IDAT"], height * (1 + width * n_channels)).reshape(
        height, -1
    )
    pixels = _unfilter(
        scanlines[:, 0], scanlines[:, 1:].reshape(height, width, n_channels)
    )
    if n_channels < 3:
        return np.repeat(pixels[:, :, :1], 3, axis=2)
    return np.ascontiguousarray(pixels[:, :, :3])


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode a height x width x 3 uint8 array as PNG."""
    height, width, _ = pixels.shape
    scanlines = np.pad(pixels.reshape(height, -1), ((0, 0), (1, 0)))
    chunks = (
        b"IHDR" + _HEADER.pack(width, height, 8, 2, 0, 0, 0),
        b"IDAT" + zlib.compress(scanlines.tobytes(), zlib.Z_BEST_SPEED),
        b"IEND",
    )
    return _SIGNATURE + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )


def _read_chunks(content: bytes | None) -> dict[bytes, bytearray]:
    if not content:
        raise ImageDecodeError("no content")
    if not content.startswith(_SIGNATURE):
        raise ImageDecodeError("not a PNG file")
    chunks = defaultdict(bytearray)
    start = len(_SIGNATURE)
    while b"IEND" not in chunks:
        end = start + 8 + int.from_bytes(content[start : start + 4], "big")
        if end + 4 > len(content):
            raise ImageDecodeError("cut off")
        chunk = content[start + 4 : end]
        if zlib.crc32(chunk) != int.from_bytes(content[end : end + 4], "big"):
            raise ImageDecodeError("wrong checksum")
        chunks[chunk[:4]] += chunk[4:]
        start = end + 4
    return chunks


def _inflate(compressed: bytes, expected_size: int) -> np.ndarray:
    try:
        data = zlib.decompressobj().decompress(
            compressed, min(expected_size + 1, sys.maxsize)
        )
    except zlib.error as error:
        raise ImageDecodeError("damaged pixel data") from error
    if len(data) != expected_size:
        raise ImageDecodeError("damaged pixel data")
    return np.frombuffer(data, np.uint8)


def _unfilter(filter_types: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse the scanline filters. Sub and Up are cumulative sums along rows and down columns.

    Average and Paeth are reversed one anti-diagonal at a time, since its pixels are independent.
    """
    if not filter_types.any():
        return residuals
    if filter_types.max() > 4:
        raise ImageDecodeError("damaged pixel data")
    if filter_types.max() <= 2:
        pixels = residuals.copy()
        pixels[filter_types == 1] = residuals[filter_types == 1].cumsum(
            axis=1, dtype=np.uint8
        )
        for filter_type, prev_row, row in zip(
            filter_types[1:].tolist(), pixels, pixels[1:]
        ):
            if filter_type == 2:
                row += prev_row
        return pixels
    height, width, n_channels = residuals.shape
    padded = np.zeros((height + 1, width + 1, n_channels), np.int16)
    padded[1:, 1:] = residuals
    flat = padded.reshape(-1, n_channels)
    stride = width + 1
    for diagonal in range(height + width - 1):
        first_row = max(0, diagonal - width + 1)
        last_row = min(height - 1, diagonal)
        start = stride + 1 + diagonal + first_row * width
        stop = start + (last_row - first_row) * width + 1
        current, left, up, up_left = (
            flat[start - offset : stop - offset : width]
            for offset in (0, 1, stride, stride + 1)
        )
        dist_left, dist_up, dist_up_left = (
            abs(left + up - up_left - neighbour) for neighbour in (left, up, up_left)
        )
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left),
            left,
            np.where(dist_up <= dist_up_left, up, up_left),
        )
        current += filter_types[first_row : last_row + 1, None].choose(
            (0, left, up, (left + up) >> 1, paeth)
        )
        current &= 255
    return padded[1:, 1:].astype(np.uint8)
