"""Naive reference implementations that share no code with the library under test."""

from __future__ import annotations

import hashlib
import math
import re
import struct
import unicodedata
import zlib
from collections.abc import Callable
from fractions import Fraction
from itertools import groupby

import numpy as np


def _predict_png_byte(filter_type: int, left: int, up: int, upper_left: int) -> int:
    paeth = min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]


def _neighbours(
    rows: list[list[int]], y: int, x: int, channels: int
) -> tuple[int, int, int]:
    left = rows[y][x - channels] if x >= channels else 0
    up = rows[y - 1][x] if y else 0
    return left, up, rows[y - 1][x - channels] if y and x >= channels else 0


def encode(pixels: np.ndarray, filters: tuple[int, ...] = (0,)) -> bytes:
    """Encode an image with 1 to 4 channels as PNG, cycling through ``filters`` row by row."""
    height, width, channels = pixels.shape
    scanlines = pixels.reshape(height, -1).tolist()
    data = bytearray()
    for y, row in enumerate(scanlines):
        filter_type = filters[y % len(filters)]
        data.append(filter_type)
        for x, value in enumerate(row):
            data.append(
                (
                    value
                    - _predict_png_byte(
                        filter_type, *_neighbours(scanlines, y, x, channels)
                    )
                )
                % 256
            )
    header = struct.pack(
        ">IIBBBBB", width, height, 8, (0, 4, 2, 6)[channels - 1], 0, 0, 0
    )
    compressed = zlib.compress(data)
    content = b"\x89PNG\r\n\x1a\n"
    for chunk in (
        b"IHDR" + header,
        b"IDAT" + compressed[:5],
        b"IDAT" + compressed[5:],
        b"IEND",
    ):
        content += (
            struct.pack(">I", len(chunk) - 4)
            + chunk
            + struct.pack(">I", zlib.crc32(chunk))
        )
    return content


def decode(content: bytes | None) -> np.ndarray | None:
    if not content or content[:4] != b"\x89PNG" or content[-8:-4] != b"IEND":
        return None
    width, height = struct.unpack(">II", content[16:24])
    offset, compressed = 8, b""
    while offset < len(content):
        size, chunk_type = struct.unpack(">I4s", content[offset : offset + 8])
        compressed += (
            content[offset + 8 : offset + 8 + size] if chunk_type == b"IDAT" else b""
        )
        offset += size + 12
    data = np.frombuffer(zlib.decompress(compressed), np.uint8).reshape(height, -1)
    scanlines = data[:, 1:].tolist()
    channels = (data.shape[1] - 1) // width
    for y, filter_type in enumerate(data[:, 0]):
        for x in range(width * channels if filter_type else 0):
            scanlines[y][x] = (
                scanlines[y][x]
                + _predict_png_byte(
                    filter_type, *_neighbours(scanlines, y, x, channels)
                )
            ) % 256
    pixels = np.array(scanlines, np.uint8).reshape(height, width, channels)
    return np.ascontiguousarray(pixels[:, :, [0, 1, 2] if channels > 2 else [0, 0, 0]])


def to_greyscale(pixels: np.ndarray) -> np.ndarray:
    return (
        0.299 * pixels[:, :, :1] + 0.587 * pixels[:, :, 1:2] + 0.114 * pixels[:, :, 2:]
    )


def resize(values: np.ndarray, height: int, width: int) -> np.ndarray:
    def interpolation_weights(in_size: int, out_size: int) -> np.ndarray:
        positions = np.minimum(np.arange(out_size) * in_size / out_size, in_size - 1)
        return np.maximum(0, 1 - abs(positions[:, None] - np.arange(in_size)))

    planes = values.astype(float).transpose(2, 0, 1).copy()
    resized = (
        interpolation_weights(values.shape[0], height)
        @ planes
        @ interpolation_weights(values.shape[1], width).T
    )
    return resized.transpose(1, 2, 0)


def layer(weights: np.ndarray, inputs) -> np.ndarray:
    return weights @ np.append(inputs, 1)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def embed(pixels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    padded = np.pad(pixels / 255, ((0, 3), (0, 3), (0, 0)))
    outputs = [
        layer(weights, padded[top : top + 4, left : left + 4]).clip(0)
        for top in range(0, pixels.shape[0], 4)
        for left in range(0, pixels.shape[1], 4)
    ]
    return np.mean(outputs, axis=0)


def rank(vector: np.ndarray, head: np.ndarray, labels: list[str]) -> dict[str, float]:
    return dict(
        sorted(zip(labels, softmax(layer(head, vector))), key=lambda item: -item[1])
    )


def convolve_and_pool(feature_maps: np.ndarray, weights: np.ndarray) -> np.ndarray:
    size = len(feature_maps)
    padded = np.pad(feature_maps, ((2, 2), (2, 2), (0, 0)))
    filters = weights[:, :-1].reshape(len(weights), 5, 5, -1)
    convolved = weights[:, -1] + sum(
        padded[dy : dy + size, dx : dx + size] @ filters[:, dy, dx].T
        for dy, dx in np.ndindex(5, 5)
    )
    return convolved.clip(0).reshape(size // 2, 2, size // 2, 2, -1).max(axis=(1, 3))


def label(path: str) -> str | None:
    """Return the class label of a train or test image path, or None for any other path."""
    parts = path.split("/")
    extensions = ("png", "PNG", "jpg", "JPG", "jpeg", "JPEG")
    if (
        len(parts) == 3
        and parts[0] in ("train", "test")
        and path.split(".")[-1] in extensions
    ):
        return re.sub("[^a-z0-9]+", " ", parts[1].lower())
    return None


def stable_split(path: str) -> str:
    digest = int(hashlib.sha1(path.split("_nohash_")[0].encode()).hexdigest(), 16)
    percent = digest % 2**27 * (100 / (2**27 - 1))
    return "validation" if percent < 10 else "testing" if percent < 20 else "training"


def parse_numbers(line: str | None, separator: str, count: int) -> list[float] | None:
    fields = (line or "").removesuffix(separator).split(separator)
    all_numeric = all(
        re.fullmatch(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", f, re.ASCII) for f in fields
    )
    if (
        len(fields) == count
        and all_numeric
        and all(math.isfinite(float(f)) for f in fields)
    ):
        return [float(field) for field in fields]
    return None


def tokens(caption: str) -> list[str]:
    result = ["<S>"]
    for is_word, chars in groupby(
        caption.lower(), lambda c: unicodedata.category(c)[0] in "LN"
    ):
        result += ["".join(chars)] if is_word else [c for c in chars if not c.isspace()]
    return [*result, "</S>"]


def beam_search(
    next_word_probs: Callable[..., dict[int, float]],
    start_id: int,
    end_id: int,
    size: int = 4,
    max_length: int = 20,
    power: float = 0,
    stateful: bool = False,
) -> list[tuple[list[int], float, float]]:
    """Return the token ids, log probability and score of each caption, best first.

    Probabilities are multiplied as fractions so that ties are exact. ``next_word_probs`` receives
    the last token id, or the whole prefix if the model is ``stateful``.
    """

    def top_k(beam: list) -> list:
        return sorted(beam, key=lambda caption: (-caption[2], -caption[3], caption[0]))[
            :size
        ]

    partial, complete = [([start_id], 0.0, 0.0, 0.0, Fraction(1))], []
    for _ in range(max_length - 1):
        extended = []
        for ids, prefix_logprob, _, _, prefix_prob in partial:
            probs = next_word_probs(tuple(ids) if stateful else ids[-1])
            candidates = sorted(probs.items(), key=lambda item: (-item[1], item[0]))
            for word_id, p in (
                candidate for candidate in candidates[:size] if candidate[1] >= 1e-12
            ):
                joint_prob = prefix_prob * Fraction(p)
                logprob = math.log(joint_prob)
                score = (
                    logprob / (len(ids) + 1) ** power if word_id == end_id else logprob
                )
                beam = complete if word_id == end_id else extended
                beam.append(
                    ([*ids, word_id], logprob, score, prefix_logprob, joint_prob)
                )
        partial, complete = top_k(extended), top_k(complete)
    return [caption[:3] for caption in complete or partial]


def nearest(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid index (lowest on ties) and squared distance to it."""
    distances = np.array(
        [((centroids - vector) ** 2).sum(axis=1) for vector in vectors]
    )
    return distances.argmin(axis=1), distances.min(axis=1)


def update_centroids(
    vectors: np.ndarray, assignments: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    clusters = (
        vectors[assignments == cluster_id] for cluster_id in range(len(centroids))
    )
    return np.array(
        [
            members.mean(axis=0) if len(members) else centroid
            for members, centroid in zip(clusters, centroids)
        ]
    )
