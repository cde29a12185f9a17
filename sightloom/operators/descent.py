"""Data-parallel gradient descent: tasks sum gradients over their rows, one job per step.

A layer is a matrix with one row per output unit: the unit's input weights, then its bias.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from sightloom.operators.blocks import Blocks
from sightloom.session import shared_with_tasks

Parameters = dict[str, np.ndarray]


class StepResult(NamedTuple):
    """The parameters after a step, and the mean loss of that step's batch before it."""

    step: int
    loss: float | None
    parameters: Parameters


@dataclass(frozen=True)
class GradientDescent:
    """Steps against the gradient, whose length can be clipped, at a rate that can decay."""

    rate: float
    clip_norm: float | None = None
    halve_every: int | None = None

    def update(
        self, parameters: Parameters, gradient: Parameters, step: int
    ) -> Parameters:
        """The parameters after one step."""
        rate = (
            self.rate * 0.5 ** (step // self.halve_every)
            if self.halve_every
            else self.rate
        )
        if self.clip_norm:
            norm = float(
                np.sqrt(sum(np.vdot(slope, slope) for slope in gradient.values()))
            )
            rate *= self.clip_norm / max(norm, self.clip_norm)
        return {
            name: value - rate * gradient[name] for name, value in parameters.items()
        }


@dataclass
class Adam:
    """Steps scaled by running moments of the gradient (Kingma and Ba, ICLR 2015)."""

    rate: float
    _moments: dict = field(default_factory=dict, init=False, repr=False)

    def update(
        self, parameters: Parameters, gradient: Parameters, step: int
    ) -> Parameters:
        """The parameters after one step."""
        updated = {name: layer.copy() for name, layer in parameters.items()}
        for name, slope in gradient.items():
            self.move(name, updated[name], slope, step)
        return updated

    def move(
        self, name: Hashable, values: np.ndarray, slope: np.ndarray, step: int
    ) -> None:
        """Take one step on the part of a model called ``name``, in place."""
        if name not in self._moments:
            self._moments[name] = np.zeros((2, *values.shape), values.dtype)
        mean, square = self._moments[name]
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope * slope - square)
        rate = self.rate * (1 - 0.999 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
        values -= rate * mean / (np.sqrt(square) + 1e-8)


def descend(
    blocks: Blocks,
    gradient: Callable[..., tuple[float, float, Parameters] | None],
    parameters: Parameters,
    optimiser: GradientDescent | Adam,
    steps: Iterable[int],
) -> Iterator[StepResult]:
    """Run the steps on the batches of ``blocks`` in turn, reporting after each.

    ``gradient(block, parameters, step)`` gives the total weight, loss and gradient of the block's
    rows, or None if it uses none of them. A step without rows changes nothing.
    """
    n_bytes = sum(layer.nbytes for layer in parameters.values())
    for step in steps:
        with shared_with_tasks(blocks.context, parameters, n_bytes) as shared:
            totals = blocks.reduce(
                lambda block: gradient(block, shared.value, step),
                batch=step % blocks.n_batches,
                result_bytes=n_bytes,
            )
        progress = apply_gradient_step(optimiser, parameters, totals, step)
        parameters = progress.parameters
        yield progress


def apply_gradient_step(
    optimiser: GradientDescent | Adam,
    parameters: Parameters,
    totals: tuple[float, float, Parameters] | None,
    step: int,
) -> StepResult:
    """Move against the mean of a batch's total weight, loss and gradient, if it had any rows."""
    if totals is None:
        return StepResult(step, None, parameters)
    weight, loss, slopes = totals
    mean = {name: slope / float(weight) for name, slope in slopes.items()}
    return StepResult(
        step, float(loss / weight), optimiser.update(parameters, mean, step)
    )


def apply_layer(layer: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """The layer's outputs for each row of inputs."""
    return inputs @ layer[:, :-1].T + layer[:, -1]


def compute_layer_gradient(inputs: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """The gradient of a layer, from the gradient ``errors`` of its outputs."""
    return np.column_stack([errors.T @ inputs, errors.sum(axis=0)])


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Natural log probabilities along the last axis."""
    centred = logits - logits.max(axis=-1, keepdims=True)
    return centred - np.log(np.exp(centred).sum(axis=-1, keepdims=True))


def softmax_cross_entropy(
    logits: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's cross-entropy, and its gradient with respect to the logits."""
    rows = np.arange(len(targets))
    errors = logits - logits.max(axis=1, keepdims=True)
    own = errors[rows, targets]
    totals = np.exp(errors, out=errors).sum(axis=1)
    errors /= totals[:, None]
    errors[rows, targets] -= 1
    return np.log(totals) - own, errors
