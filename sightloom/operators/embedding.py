"""Image embedding with a frozen network, and models built on those embeddings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from importlib import import_module

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sightloom.operators.descent import apply_layer
from sightloom.operators.joins import MAX_MODEL_BYTES
from sightloom.operators.pictures import map_images, resize
from sightloom.operators.softmax import interpret_logits, layer_outputs
from sightloom.sources import storage
from sightloom.sources.weights import Tensor, load_weights, weights_to_dataframe

# Spark's readers skip names with a leading underscore, so this can share the weights directory.
_ONNX_FILE = "_network.onnx"


@dataclass(frozen=True)
class PatchEmbeddingNetwork:
    """A single ReLU layer applied to square patches, mean-pooled over the zero-padded image."""

    layer: np.ndarray

    @property
    def width(self) -> int:
        """The embedding dimension."""
        return len(self.layer)

    def __call__(self, pixels: np.ndarray) -> np.ndarray:
        patch_size = int(np.sqrt(self.layer.shape[1] // 3))
        height, width, _ = pixels.shape
        n_rows = -(-height // patch_size)
        n_cols = -(-width // patch_size)
        padded = np.zeros((n_rows * patch_size, n_cols * patch_size, 3))
        np.divide(pixels, 255, out=padded[:height, :width])
        patches = padded.reshape(n_rows, patch_size, n_cols, patch_size * 3).swapaxes(
            1, 2
        )
        outputs = apply_layer(self.layer, patches.reshape(n_rows * n_cols, -1))
        return np.maximum(outputs, 0, out=outputs).mean(axis=0)


@dataclass(frozen=True)
class OnnxNetwork:
    """An ONNX network that takes one fixed-size image with values from -1 to 1.

    The input layout may be channels-first or channels-last. Requires ``onnxruntime``.
    """

    graph: bytes

    @property
    def width(self) -> int:
        """The embedding dimension."""
        return len(self(np.zeros((1, 1, 3))))

    def __call__(self, pixels: np.ndarray) -> np.ndarray:
        session = _get_onnx_session(self.graph)
        (input_spec,) = session.get_inputs()
        channels_last = input_spec.shape[3] == 3
        size = input_spec.shape[1:3] if channels_last else input_spec.shape[2:]
        image = resize(pixels.astype(np.float32) * (2 / 255) - 1, *size)
        batch = image[None] if channels_last else image.transpose(2, 0, 1)[None]
        return session.run(None, {input_spec.name: batch})[0].ravel().astype(np.float64)


@lru_cache(maxsize=1)
def _get_onnx_session(graph: bytes):
    """Return the worker's cached session, single-threaded because each task has one core."""
    runtime = import_module("onnxruntime")
    options = runtime.SessionOptions()
    options.intra_op_num_threads = 1
    return runtime.InferenceSession(graph, options, providers=["CPUExecutionProvider"])


# Both map a height x width x 3 array of values from 0 to 255 to one embedding vector.
Network = PatchEmbeddingNetwork | OnnxNetwork


def load_model(
    spark: SparkSession, path: str, *names: str, optional: Sequence[str] = ()
) -> tuple[Network, dict[str, Tensor]]:
    """Load a saved model's network (an ONNX file or the ``embed`` tensor) and other tensors."""
    onnx_path = f"{storage.resolve_read_path(spark, path)}/{_ONNX_FILE}"
    if storage.exists(spark, onnx_path):
        return load_network(spark, onnx_path), load_weights(
            spark, path, *names, optional=optional
        )
    tensors = load_weights(spark, path, "embed", *names, optional=optional)
    return PatchEmbeddingNetwork(tensors.pop("embed").values), tensors


def load_network(spark: SparkSession, path: str) -> Network:
    """Load the network from an ``.onnx`` file or a saved model."""
    if path.endswith(".onnx"):
        return OnnxNetwork(storage.read_bytes(spark, path, MAX_MODEL_BYTES))
    return load_model(spark, path)[0]


def save_model(
    spark: SparkSession, path: str, network: Network, tensors: Mapping[str, Tensor]
) -> str:
    """Save tensors together with their embedding network and return the version directory."""
    if isinstance(network, PatchEmbeddingNetwork):
        tensors = {"embed": Tensor(network.layer), **tensors}
    with storage.new_version(spark, path) as version_dir:
        # Suppress the _SUCCESS marker: the version is complete only once the network is written.
        writer = weights_to_dataframe(spark, tensors).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(version_dir)
        if isinstance(network, OnnxNetwork):
            storage.write_bytes(spark, f"{version_dir}/{_ONNX_FILE}", network.graph)
    return version_dir


def embed_images(images_df: DataFrame, network: Network) -> DataFrame:
    """Replace each image with its ``embedding``, or with a ``defect`` on failure."""
    return map_images(
        images_df, lambda pixels: (network(pixels),), "embedding array<double>"
    )


@dataclass(frozen=True)
class ImageClassifier:
    """A frozen network with a softmax head whose output units are named by label."""

    network: Network
    head: Tensor

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> ImageClassifier:
        """Load the network and the ``head`` tensor from a saved model."""
        network, tensors = load_model(spark, model_path, "head")
        return cls(network, tensors["head"])

    def classify(self, images_df: DataFrame) -> DataFrame:
        """Replace each image with its ``logits`` and prediction, or a ``defect`` on failure."""

        def compute_logits(pixels: np.ndarray) -> tuple[np.ndarray]:
            return (layer_outputs(self.head.values, self.network(pixels)),)

        scored_df = map_images(images_df, compute_logits, "logits array<double>")
        return interpret_logits(scored_df, self.head.names)
