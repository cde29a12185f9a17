"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 1999).

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Pairs of similar
frequency are replaced in the same pass, with overlaps resolved in favour of the more frequent pair,
so a shard takes about ten passes instead of one per rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from sightloom.llm.texts import lengths_to_offsets

# A rule costs eight bytes and saves two per use.
_MIN_PAIR_COUNT = 5

# Each pass replaces pairs whose count is at least this fraction of the highest count.
_PASS_FRACTION = 1 / 32

# Stop when a pass that considers all eligible pairs shrinks the sequence by less than this fraction.
_MIN_GAIN = 0.01

# Batch size for pair lookups, small enough to fit in the CPU cache.
_CACHED_KEYS = 1 << 15

_CHECKPOINT_INTERVAL = 1024
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Grammar(NamedTuple):
    """A sequence of symbols and the rules that expand it to token ids.

    Symbol ``s`` is either the id ``terminals[s]`` or, for larger ``s``, the pair
    ``rules[s - len(terminals)]``, whose expanded length is stored in ``rule_lengths``. ``marks``
    holds the decoded offset of every 1,024th symbol, which allows random access to any range.
    """

    terminals: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    symbols: np.ndarray
    marks: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        """Compress a sequence of unsigned 32-bit ids into a grammar."""
        is_present = np.zeros(int(ids.max(initial=0)) + 1, bool)
        is_present[ids] = True
        terminals = np.flatnonzero(is_present).astype("<u4")
        dtype = _symbol_dtype(len(terminals))
        symbols = (np.cumsum(is_present) - 1).astype(dtype).take(ids)
        rules = np.empty((0, 2), dtype)
        lengths = np.ones(len(terminals), "<u4")
        while len(symbols) > _MIN_PAIR_COUNT and (
            max_new_rules := np.iinfo(dtype).max - len(lengths)
        ):
            prev_length = len(symbols)
            symbols, new_rules, at_min_threshold = _replace_frequent_pairs(
                symbols, len(lengths), max_new_rules
            )
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules].sum(axis=1, dtype="<u4")]
            )
            if (
                not len(new_rules)
                or at_min_threshold
                and len(symbols) > prev_length * (1 - _MIN_GAIN)
            ):
                break
        checkpoints = lengths_to_offsets(lengths.take(symbols))[
            ::_CHECKPOINT_INTERVAL
        ].astype("<u4")
        return cls(terminals, rules, lengths[len(terminals) :], symbols, checkpoints)

    def to_bytes(self) -> list[bytes]:
        """Serialize each field as a little-endian array."""
        return [field.tobytes() for field in self]

    @classmethod
    def from_bytes(cls, fields: Sequence[bytes]) -> Grammar:
        """Deserialize a grammar from the output of ``to_bytes``."""
        dtype = _symbol_dtype(len(fields[0]) // 4)
        grammar = cls(*map(np.frombuffer, fields, ("<u4", dtype, "<u4", dtype, "<u4")))
        return grammar._replace(rules=grammar.rules.reshape(-1, 2))

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the symbols that overlap the range."""
        n_terminals = len(self.terminals)
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.rule_lengths])
        low, high = np.searchsorted(self.marks, [start, stop], side="right")
        symbols = self.symbols[
            (low - 1) * _CHECKPOINT_INTERVAL : high * _CHECKPOINT_INTERVAL
        ]
        offsets = lengths_to_offsets(lengths.take(symbols)) + int(self.marks[low - 1])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = symbols[first:last]
        positions = offsets[first:last] - offsets[first]
        leaves = np.empty(offsets[last] - offsets[first], symbols.dtype)
        while len(symbols):
            # A nonterminal written here is overwritten by its left child in the next iteration.
            leaves[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= n_terminals)
            left, right = self.rules.take(
                symbols.take(nonterminal_indices) - n_terminals, axis=0
            ).T
            positions = positions.take(nonterminal_indices)
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + lengths.take(left)])
        return self.terminals.take(
            leaves[start - offsets[first] : stop - offsets[first]]
        )


def _symbol_dtype(n_terminals: int) -> np.dtype:
    """Return uint16 if that leaves at least a quarter of the symbols for rules, otherwise uint32."""
    return np.dtype("<u2" if n_terminals <= 3 << 14 else "<u4")


def _replace_frequent_pairs(
    symbols: np.ndarray, next_symbol: int, max_new_rules: int
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Run one replacement pass.

    Returns the shortened sequence, the new rules, and whether the count threshold was at its
    minimum, meaning that it deferred no pair to a later pass.
    """
    # Read each pair of adjacent symbols as one integer key of twice the width.
    pair_dtype = f"<u{2 * symbols.itemsize}"
    keys = np.ndarray(
        len(symbols) - 1, pair_dtype, symbols, strides=symbols.strides
    ).copy()
    pairs, counts = _find_frequent_pairs(keys)
    threshold = max(_MIN_PAIR_COUNT, counts.max(initial=0) * _PASS_FRACTION)
    frequent = np.flatnonzero(counts >= threshold)
    pairs = pairs[
        frequent[np.argsort(counts[frequent], kind="stable")][-max_new_rules:]
    ]

    positions, pair_indices = _drop_overlaps(*_find_pair_occurrences(keys, pairs))
    meets_min_count = np.bincount(pair_indices, minlength=len(pairs)) >= _MIN_PAIR_COUNT
    selected = np.flatnonzero(meets_min_count.take(pair_indices))
    positions = positions.take(selected)
    pair_indices = pair_indices.take(selected)

    replaced = symbols.copy()
    keep_mask = np.ones(len(symbols), bool)
    replaced[positions] = (next_symbol - 1 + np.cumsum(meets_min_count)).take(
        pair_indices
    )
    keep_mask[positions + 1] = False
    rules = pairs[meets_min_count].view(symbols.dtype).reshape(-1, 2)
    return replaced.take(np.flatnonzero(keep_mask)), rules, threshold == _MIN_PAIR_COUNT


def _find_frequent_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys that occur at least ``_MIN_PAIR_COUNT`` times, and their counts."""
    sorted_keys = np.sort(keys)
    lag = _MIN_PAIR_COUNT - 1
    edges = np.flatnonzero(np.diff(np.pad(sorted_keys[lag:] == sorted_keys[:-lag], 1)))
    return sorted_keys[edges[::2]], edges[1::2] - edges[::2] + lag


def _find_pair_occurrences(
    keys: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and pair index of each occurrence of ``pairs``.

    On a hash collision, the less frequent pair is deferred to a later pass.
    """
    key_bits = 8 * keys.itemsize
    hash_bits = min(24, len(pairs).bit_length() + 5)
    multiplier = keys.dtype.type(_HASH_MULTIPLIER >> (64 - key_bits))
    hash_table = np.zeros(1 << hash_bits, np.min_scalar_type(len(pairs)))
    hash_table[pairs * multiplier >> (key_bits - hash_bits)] = np.arange(
        1, len(pairs) + 1
    )
    positions, pair_indices = [], []
    for start in range(0, len(keys), _CACHED_KEYS):
        batch = keys[start : start + _CACHED_KEYS]
        candidates = hash_table.take(batch * multiplier >> (key_bits - hash_bits))
        hits = np.flatnonzero(candidates != 0)
        candidates = candidates.take(hits).astype(np.int64) - 1
        matches = np.flatnonzero(pairs.take(candidates) == batch.take(hits))
        positions.append(hits.take(matches) + start)
        pair_indices.append(candidates.take(matches))
    return np.concatenate(positions), np.concatenate(pair_indices)


def _drop_overlaps(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select non-overlapping occurrences in two greedy rounds, preferring higher ranks."""
    overlaps_next = np.diff(positions) == 1
    # All pairs in a run of one symbol tie, so break ties by position parity to take every other one.
    left_wins = ranks[:-1] - ranks[1:] >= positions[:-1] & 1
    available = np.ones(len(positions), bool)
    selected = np.zeros(len(positions), bool)
    for _ in range(2):
        conflicts = overlaps_next & available[:-1] & available[1:]
        is_local_max = available.copy()
        is_local_max[1:] &= ~(conflicts & left_wins)
        is_local_max[:-1] &= ~(conflicts & ~left_wins)
        selected |= is_local_max
        available[1:] &= ~(overlaps_next & selected[:-1])
        available[:-1] &= ~(overlaps_next & selected[1:])
    selected_indices = np.flatnonzero(selected)
    return positions.take(selected_indices), ranks.take(selected_indices)
