"""Forward-backward algorithm over all segmentations of byte strings into the pieces of a fixed vocabulary."""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from stopwise.llm.texts import to_bytes_and_offsets

# Chunks up to this length are vectorized together, one byte at a time. That would be slow for a long run like
# "aaaa...", so longer chunks are processed individually, with piece lookups done per segment. Both are exact.
_MAX_VECTORIZED_CHUNK_BYTES = 256
_SEGMENT_BYTES = 4096


class _ForwardStep(NamedTuple):
    """State of the forward pass after consuming one more byte of `chunks`.

    `growth` is each chunk's scaling factor, and `shares` is the fraction of it contributed by each path's
    piece. The first axis of both is the model. `ranks` holds each path's index into `chunks`.
    """

    chunks: np.ndarray
    growth: np.ndarray
    ranks: np.ndarray
    nodes: np.ndarray
    shares: np.ndarray


class Vocabulary:
    """A trie of pieces. A model is an array with one probability per node, 0 for non-terminal nodes."""

    def __init__(self, pieces: Sequence[bytes]):
        all_pieces = {*pieces, *(bytes([byte]) for byte in range(256))} - {b""}
        prefixes = sorted(
            {piece[:length] for piece in all_pieces for length in range(len(piece) + 1)}
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        self.is_piece = np.array([prefix in all_pieces for prefix in prefixes])
        self._depths = np.array([len(prefix) for prefix in prefixes], np.int16)
        self._edges = pd.Index(
            [
                -1,
                *(
                    prefix_to_node[prefix[:-1]] << 8 | prefix[-1]
                    for prefix in prefixes[1:]
                ),
            ]
        )
        self._cuts = np.ones(1 << 16, bool)
        self._cuts[
            [prefix[-2] << 8 | prefix[-1] for prefix in prefixes if len(prefix) > 1]
        ] = False

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Read a byte-level vocabulary in which each line holds a base64-encoded piece and its rank."""
        lines = Path(path).read_bytes().splitlines()
        return cls([base64.b64decode(line.split()[0]) for line in lines if line])

    def node(self, piece: bytes) -> int:
        """Return the trie node of a piece, which is its index in a model array."""
        node = 0
        for byte in piece:
            node = self._edges.get_loc(node << 8 | byte)
        return node

    def uniform_model(self) -> np.ndarray:
        """Return the model in which all pieces are equally likely."""
        return self.is_piece / np.float32(self.is_piece.sum())

    def chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts between any two bytes that are never adjacent within a piece.

        Every segmentation shares these boundaries, so a text's probability is exactly the product of its
        chunk probabilities, and duplicate chunks are scored only once. Also returns each text's chunk count.
        """
        raw, offsets = to_bytes_and_offsets(texts)
        data = np.frombuffer(raw, np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(raw)]
        chunks = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        return chunks.dictionary_encode(), np.diff(boundaries.searchsorted(offsets))

    def log_likelihoods(self, chunks: pa.Array, models: np.ndarray) -> np.ndarray:
        """Return the log-likelihood for each model and chunk, marginalized over all segmentations."""
        totals = np.zeros((len(models), len(chunks)))
        for step in self._forward(chunks, models):
            totals[:, step.chunks] += np.log(step.growth)
        for index, chunk in _iter_long_chunks(chunks):
            totals[:, index] = self._log_prefixes(chunk, models)[-1]
        return totals

    def expected_counts(
        self, chunks: pa.Array, counts: np.ndarray, model: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count with a backward pass, weighting the chunks by `counts`."""
        _, offsets = to_bytes_and_offsets(chunks)
        starts = offsets[:-1] + np.arange(len(chunks))
        boundary_counts = np.zeros(offsets[-1] + len(chunks))
        boundary_counts[starts + np.diff(offsets)] = counts
        expected = np.zeros(len(model))
        for end, step in reversed(
            list(enumerate(self._forward(chunks, model[None]), start=1))
        ):
            positions = starts[step.chunks[step.ranks]] + end
            piece_counts = boundary_counts[positions] * step.shares[0]
            np.add.at(expected, step.nodes, piece_counts)
            boundary_counts[positions - self._depths[step.nodes]] += piece_counts
        for index, chunk in _iter_long_chunks(chunks):
            expected += counts[index] * self._uses_in_run(chunk, model)
        return expected

    def _pieces_from(self, chunk: np.ndarray, segment_start: int) -> np.ndarray:
        """Return the trie nodes of the next 1, 2, ... bytes from each position in a segment, or 0 if none."""
        positions = np.arange(
            segment_start, min(segment_start + _SEGMENT_BYTES, len(chunk))
        )
        nodes = np.zeros_like(positions)
        nodes_by_depth = []
        while (nodes >= 0).any():
            edges = nodes << 8 | chunk.take(positions, mode="clip")
            nodes = np.where(
                (nodes >= 0) & (positions < len(chunk)),
                self._edges.get_indexer(edges),
                -1,
            )
            nodes_by_depth.append(nodes)
            positions = positions + 1
        return np.column_stack(nodes_by_depth[:-1]).clip(min=0)

    def _log_prefixes(self, chunk: np.ndarray, models: np.ndarray) -> np.ndarray:
        """Run the forward algorithm on one long chunk, returning log probabilities by prefix length and model."""
        log_alpha = np.full(
            (len(chunk) + 1 + int(self._depths.max()), len(models)), -np.inf
        )
        log_alpha[0] = 0
        for segment_start in range(0, len(chunk), _SEGMENT_BYTES):
            for pos, log_probs in enumerate(
                _log(models.T[self._pieces_from(chunk, segment_start)]),
                start=segment_start,
            ):
                end_log_alpha = log_alpha[pos + 1 : pos + 1 + len(log_probs)]
                np.logaddexp(
                    end_log_alpha, log_alpha[pos] + log_probs, out=end_log_alpha
                )
        return log_alpha[: len(chunk) + 1]

    def _uses_in_run(self, chunk: np.ndarray, model: np.ndarray) -> np.ndarray:
        """Run the backward pass on one long chunk and return the expected count of each piece.

        `boundary_probs` is the posterior probability of a piece boundary at each position.
        """
        log_alpha = np.append(
            self._log_prefixes(chunk, model[None]), np.zeros(self._depths.max())
        )
        boundary_probs = np.zeros_like(log_alpha)
        expected = np.zeros(len(model))
        boundary_probs[len(chunk)] = 1
        for segment_start in reversed(range(0, len(chunk), _SEGMENT_BYTES)):
            nodes = self._pieces_from(chunk, segment_start)
            starts = segment_start + np.arange(len(nodes))[:, None]
            max_length = nodes.shape[1]
            ends = starts + 1 + np.arange(max_length)
            shares = np.exp(log_alpha[starts] + _log(model[nodes]) - log_alpha[ends])
            for pos in reversed(range(segment_start, segment_start + len(nodes))):
                boundary_probs[pos] = (
                    shares[pos - segment_start]
                    @ boundary_probs[pos + 1 : pos + 1 + max_length]
                )
            np.add.at(expected, nodes, shares * boundary_probs[ends])
        return expected

    def _forward(self, chunks: pa.Array, models: np.ndarray) -> Iterator[_ForwardStep]:
        """Run the scaled forward algorithm one byte at a time, vectorized over all but the long chunks.

        A path is a partially matched piece. Its weight is the probability of the prefix before it, relative
        to that of all bytes consumed so far. Rescaling by `growth` at each byte prevents underflow.
        """
        raw, offsets = to_bytes_and_offsets(chunks)
        data = np.frombuffer(raw, np.uint8)
        lengths = np.diff(offsets)
        lengths[lengths > _MAX_VECTORIZED_CHUNK_BYTES] = 0
        longest_first = np.argsort(-lengths, kind="stable")
        starts = offsets[longest_first]
        ranks = nodes = np.empty(0, np.int64)
        weights = np.empty((len(models), 0))
        for pos, n_active in enumerate(
            len(chunks) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            active_paths = np.flatnonzero(ranks < n_active)
            ranks = np.concatenate([ranks[active_paths], np.arange(n_active)])
            nodes = np.concatenate([nodes[active_paths], np.zeros(n_active, np.int64)])
            nodes = self._edges.get_indexer(nodes << 8 | data[starts[ranks] + pos])
            matched_paths = np.flatnonzero(nodes >= 0)
            ranks, nodes = ranks[matched_paths], nodes[matched_paths]
            previous_weights = weights.take(
                active_paths[matched_paths[:-n_active]], axis=1
            )
            weights = np.concatenate(
                [previous_weights, np.ones((len(models), n_active))], axis=1
            )
            probabilities = models.take(nodes, axis=1)
            growth = np.array(
                [
                    np.bincount(ranks, path_probs)
                    for path_probs in weights * probabilities
                ]
            )
            weights /= growth.take(ranks, axis=1)
            yield _ForwardStep(
                longest_first[:n_active], growth, ranks, nodes, weights * probabilities
            )


def _iter_long_chunks(chunks: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for index in np.flatnonzero(
        pc.binary_length(chunks).to_numpy() > _MAX_VECTORIZED_CHUNK_BYTES
    ):
        yield index, np.frombuffer(chunks[index].as_buffer(), np.uint8)


def _log(probabilities: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(probabilities, dtype=float)
