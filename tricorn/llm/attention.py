"""A small causal self-attention language model in NumPy, as one task runs it.

One attention head with a learned bias per distance feeds a tanh layer, and a hierarchical softmax
predicts the next subword. Texts are cut into *blocks* of ``STRIDE`` tokens. A block attends to
itself and the block before, so context windows overlap by half and each token is scored in exactly
one. Logarithms of probabilities are to base 2.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

from tricorn.llm.batches import sizes_to_offsets, segment_sums, run_starts

STRIDE = 8
WINDOW = 2 * STRIDE

_BRANCHES = 32
_BATCH_BLOCKS = 1536
_FIRST_BATCH_BLOCKS = 128
_WORKING_BYTES = 20 << 20
_LEARNING_RATE = 0.25

# Tall matrices are multiplied this many rows at a time, which stay in the processor's cache.
_PIECE_ROWS = 1024

# Attention scores and logits stay within these, so that sums of their powers fit single precision.
_LARGEST_SCORE = 40.0
_LARGEST_LOGIT = 120.0

# How far each place of a window lies behind each token of its block; negative is the future.
_DISTANCE = STRIDE + np.arange(STRIDE)[:, None] - np.arange(WINDOW)


@dataclass(frozen=True)
class TokenBlocks:
    """Texts as one row of tokens, each padded to whole blocks, after one block of padding."""

    tokens: np.ndarray
    scored: np.ndarray
    """Whether each place after the leading block holds a subword or a text's end."""
    opens: np.ndarray
    """Whether each block after the leading one is the first of its text."""
    bounds: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, lengths: np.ndarray, end: int) -> TokenBlocks:
        """Lay out consecutive texts of these ``lengths``. The id ``end`` closes and pads each."""
        bounds = sizes_to_offsets((lengths // STRIDE + 1) * STRIDE)
        sizes = np.column_stack([lengths, np.diff(bounds) - lengths]).ravel()
        scored = np.repeat(np.tile([True, False], len(lengths)), sizes)
        tokens = np.full(STRIDE + bounds[-1], end, dtype=ids.dtype)
        tokens[STRIDE:][scored] = ids
        scored[bounds[:-1] + lengths] = True
        opens = np.zeros(bounds[-1] // STRIDE, dtype=bool)
        opens[bounds[:-1] // STRIDE] = True
        return cls(tokens, scored, opens, bounds)


@dataclass(frozen=True)
class HuffmanTree:
    """A Huffman tree of all ids, so that a frequent one costs a single small softmax.

    Leaves are numbered depth first, which makes those below any branch a range.
    """

    leaf_of: np.ndarray
    edges: np.ndarray
    """For each node, root first, the leaf at which each branch starts and the last one ends."""
    shares: np.ndarray
    """For each node, the share of its tokens that take each branch."""

    @classmethod
    def of(cls, counts: np.ndarray) -> HuffmanTree:
        """The tree for these counts. A few unused leaves fill it up."""
        weights = [
            *(counts + 0.1).tolist(),
            *[1e-9] * (-(len(counts) - 1) % (_BRANCHES - 1)),
        ]
        leaves = len(weights)
        sizes = [1] * len(weights)
        children = []
        heap = sorted(zip(weights, range(leaves)))
        while len(heap) > 1:
            children.append([heapq.heappop(heap)[1] for _ in range(_BRANCHES)])
            weights.append(sum(weights[child] for child in children[-1]))
            sizes.append(sum(sizes[child] for child in children[-1]))
            heapq.heappush(heap, (weights[-1], len(weights) - 1))
        first = np.zeros(len(weights), dtype=np.int64)
        edges = []
        for node in reversed(range(len(children))):
            edges.append(
                first[leaves + node]
                + sizes_to_offsets([sizes[c] for c in children[node]])
            )
            first[children[node]] = edges[-1][:-1]
        branches = np.array(weights)[children[::-1]]
        leaf_of = first[: len(counts)].astype(np.min_scalar_type(leaves))
        return cls(
            leaf_of, np.array(edges), branches / branches.sum(axis=1, keepdims=True)
        )


class AttentionModel:
    """The model and its optimiser's state. Both lie in ``state``, which tasks can average."""

    def __init__(self, tree: HuffmanTree, width: int, state: np.ndarray | None = None):
        if width < 2 or width % 2:
            raise ValueError(f"width must be a positive even number, not {width}")
        self.tree, self.width = tree, width
        sizes = [len(tree.leaf_of), width, width, -(-WINDOW // width), tree.shares.size]
        self._first_row = sizes_to_offsets(sizes)
        rows = sum(sizes)
        self.state = (
            np.zeros(rows * (width + 1), dtype=np.float32) if state is None else state
        )
        self._squares, self._weights = self.state[:rows], self.state[rows:].reshape(
            rows, width
        )
        parts = np.split(self._weights, self._first_row[1:-1])
        self._embeddings, self._query, self._value, bias, output = parts
        self._bias = bias.ravel()
        self._output = output.reshape(-1, _BRANCHES, width)
        if state is None:
            self._initialise()
        # Once it has freed a block this large, glibc keeps a batch's working memory for the next
        # batch. Handing it back to the system each time can double the cost of training.
        np.empty(_WORKING_BYTES, dtype=np.uint8)

    def _initialise(self) -> None:
        """Start close to the model that knows only how frequent each subword is."""
        random = np.random.default_rng(0)
        self._weights[:] = 0.1 * random.standard_normal(
            self._weights.shape, dtype=np.float32
        )
        self._bias[:] = -2 * np.log(1 + np.abs(np.arange(len(self._bias)) - 1))
        self._output[:, :, -1] = np.log2(self.tree.shares)

    def log_probabilities(self, blocks: TokenBlocks) -> np.ndarray:
        """The logarithm of each text's probability, its end included."""
        scores = np.zeros(len(blocks.scored), dtype=np.float32)
        for start in range(0, len(blocks.opens), _BATCH_BLOCKS):
            context = self._attend(blocks, start, _BATCH_BLOCKS)
            choices = self._choose(context)
            logs = np.log2(choices.powers.take(choices.taken)) - np.log2(choices.totals)
            scores[start * STRIDE + choices.places] = np.bincount(choices.rows, logs)
        return segment_sums(scores, blocks.bounds)

    def learn(self, blocks: TokenBlocks, blocks_seen: int) -> None:
        """Take one pass over ``blocks`` with row-wise AdaGrad. Batches grow as the model ages."""
        start = 0
        while start < len(blocks.opens):
            size = min(
                _BATCH_BLOCKS, _FIRST_BATCH_BLOCKS + (blocks_seen + start) // 256
            )
            rows, gradient = self.gradient(blocks, start, size)
            self._squares[rows] += (
                np.einsum("ij,ij->i", gradient, gradient) / self.width
            )
            gradient *= (_LEARNING_RATE / np.sqrt(1 + self._squares[rows]))[:, None]
            self._weights[rows] = self._weights.take(rows, axis=0) - gradient
            start += size

    def gradient(
        self, blocks: TokenBlocks, start: int, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The rows of weights that a batch of blocks uses, and the gradient of its loss in each."""
        context = self._attend(blocks, start, size)
        choices = self._choose(context)
        output, hidden = self._output_gradients(choices, len(context.hidden))
        inputs, dense = self._attention_gradients(context, hidden)

        order = np.argsort(context.ids, kind="stable")
        ids = context.ids[order]
        starts = run_starts(ids)
        # ``reduceat`` goes down one column at a time; as complex numbers it takes two.
        paired = inputs.take(order, axis=0).view(np.complex64)
        embeddings = np.add.reduceat(paired, starts).view(np.float32)
        branches = _BRANCHES * choices.nodes[:, None] + np.arange(_BRANCHES)
        dense_rows = np.arange(self._first_row[1], self._first_row[4])
        rows = np.concatenate(
            [ids[starts], dense_rows, self._first_row[4] + branches.ravel()]
        )
        return rows, np.concatenate([embeddings, dense, output.reshape(-1, self.width)])

    def _attend(self, blocks: TokenBlocks, start: int, size: int) -> _AttentionOutput:
        stop = min(start + size, len(blocks.opens))
        tokens = blocks.tokens[start * STRIDE : (stop + 1) * STRIDE]
        # The input at each place is the token before it. No window reaches the very first place.
        ids = np.concatenate([tokens[:1], tokens[:-1]])
        inputs = self._embeddings.take(ids, axis=0)
        queries = _matmul(inputs[STRIDE:], self._query).reshape(-1, STRIDE, self.width)
        keys = _sliding_windows(_to_column_major(inputs)).swapaxes(1, 2)

        weights = _exp_in_place(queries @ keys)
        visible = (_DISTANCE >= 0) & (np.arange(WINDOW) > 0)
        weights *= _exp_in_place(self._bias[_DISTANCE]) * visible
        weights[blocks.opens[start:stop], :, :STRIDE] = 0
        weights *= (1 / _row_sums(weights))[..., None]
        mixed = (weights @ _sliding_windows(inputs)).reshape(-1, self.width)

        hidden = _matmul(mixed, self._value)
        hidden += inputs[STRIDE:]
        np.tanh(hidden, out=hidden)
        hidden[:, -1] = 1
        scored = np.flatnonzero(blocks.scored[start * STRIDE : stop * STRIDE])
        targets = tokens[STRIDE:][scored]
        return _AttentionOutput(
            ids, inputs, queries, keys, weights, mixed, hidden, scored, targets
        )

    def _choose(self, context: _AttentionOutput) -> _TreeSoftmaxOutput:
        """Evaluate every node above the targets. Sorted by leaf, a node's targets are a range."""
        leaves = self.tree.leaf_of.take(context.targets)
        order = np.argsort(leaves, kind="stable")
        leaves = leaves[order].astype(np.int64)
        places = context.scored[order]
        hidden = context.hidden.take(places, axis=0)
        low, high = np.searchsorted(leaves, self.tree.edges[:, [0, -1]].T)
        nodes = np.flatnonzero(low < high)
        low, high = low[nodes], high[nodes]
        bounds = sizes_to_offsets(high - low)
        shifts = bounds[:-1] - low
        ranges = np.column_stack([low, high, shifts]).tolist()
        parts = [
            (node, targets, slice(targets.start + shift, targets.stop + shift))
            for node, (first, stop, shift) in enumerate(ranges)
            for targets in _chunk_slices(first, stop)
        ]

        logits = np.empty((bounds[-1], _BRANCHES), dtype=np.float32)
        weights = self._output[nodes].swapaxes(1, 2).copy()
        for node, targets, part in parts:
            np.matmul(hidden[targets], weights[node], out=logits[part])
        per_branch = np.diff(np.searchsorted(leaves, self.tree.edges[nodes])).ravel()
        branch = np.repeat(np.tile(np.arange(_BRANCHES), len(nodes)), per_branch)
        choice = np.arange(bounds[-1])
        rows = choice - np.repeat(shifts, high - low)
        # No hidden value exceeds 1, so small weights prove that there is nothing to clip.
        if np.abs(weights).sum(axis=1).max() > _LARGEST_LOGIT:
            np.clip(logits, -_LARGEST_LOGIT, _LARGEST_LOGIT, out=logits)
        powers = np.exp2(logits, out=logits)
        taken = _BRANCHES * choice + branch
        return _TreeSoftmaxOutput(
            places, hidden, nodes, parts, rows, powers, _row_sums(powers), taken
        )

    def _output_gradients(
        self, choices: _TreeSoftmaxOutput, places: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradients in the visited nodes' weights, and in the hidden vector of each place."""
        errors = choices.powers
        errors *= (1 / choices.totals)[:, None]
        errors.ravel()[choices.taken] -= 1
        weights = self._output[choices.nodes]
        output = np.zeros_like(weights)
        by_leaf = np.zeros((len(choices.places) + 1, self.width), dtype=np.float32)
        for node, targets, part in choices.parts:
            output[node] += errors[part].T @ choices.hidden[targets]
            by_leaf[targets] += errors[part] @ weights[node]
        row_of_place = np.full(places, len(choices.places))
        row_of_place[choices.places] = np.arange(len(choices.places))
        return output, by_leaf.take(row_of_place, axis=0)

    def _attention_gradients(
        self, context: _AttentionOutput, hidden: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradients in the input vectors, and in the query, value and distance weights."""
        inputs = context.inputs
        weights = context.weights
        windows = _sliding_windows(context.inputs)
        slopes = np.square(context.hidden, out=context.hidden)
        hidden *= np.subtract(1, slopes, out=slopes)
        value = _transposed_matmul(context.mixed, hidden)
        mixed = _matmul(hidden, self._value.T).reshape(-1, STRIDE, self.width)

        scores = mixed @ context.keys
        scores -= np.einsum("bpw,bpw->bp", scores, weights)[..., None]
        scores *= weights
        by_distance = scores.sum(axis=0).ravel()
        bias = np.bincount(
            np.maximum(_DISTANCE, 0).ravel(), by_distance, len(self._bias)
        )

        queries = (scores @ windows).reshape(-1, self.width)
        query = _transposed_matmul(inputs[STRIDE:], queries)
        spread = scores.swapaxes(1, 2) @ context.queries
        spread += weights.swapaxes(1, 2) @ mixed
        hidden += _matmul(queries, self._query.T)

        gradient = np.zeros((len(mixed) + 1, STRIDE, self.width), dtype=np.float32)
        np.add(hidden.reshape(mixed.shape), spread[:, STRIDE:], out=gradient[1:])
        gradient[:-1] += spread[:, :STRIDE]
        dense = np.concatenate(
            [query, value, bias.astype(np.float32).reshape(-1, self.width)]
        )
        return gradient.reshape(-1, self.width), dense


@dataclass(frozen=True)
class _AttentionOutput:
    """A batch after attention. ``ids`` and ``inputs`` begin one block before the rest."""

    ids: np.ndarray
    inputs: np.ndarray
    queries: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray
    scored: np.ndarray
    targets: np.ndarray


@dataclass(frozen=True)
class _TreeSoftmaxOutput:
    """A batch's targets, sorted by leaf, and one softmax for each node above each of them."""

    places: np.ndarray
    hidden: np.ndarray
    nodes: np.ndarray
    parts: list[tuple[int, slice, slice]]
    """A place in ``nodes``, a range of that node's targets, and the range of their softmaxes."""
    rows: np.ndarray
    """The target of each softmax."""
    powers: np.ndarray
    totals: np.ndarray
    taken: np.ndarray
    """Where in the flattened ``powers`` each softmax has its target's branch."""


def _sliding_windows(vectors: np.ndarray) -> np.ndarray:
    """A view of one vector per place as overlapping ``(block, place in window, vector)``."""
    shape = len(vectors) // STRIDE - 1, WINDOW, vectors.shape[1]
    strides = STRIDE * vectors.strides[0], *vectors.strides
    return np.ndarray(shape, vectors.dtype, vectors.ravel("K"), strides=strides)


def _chunk_slices(start: int, stop: int) -> list[slice]:
    return [
        slice(at, min(at + _PIECE_ROWS, stop)) for at in range(start, stop, _PIECE_ROWS)
    ]


def _matmul(tall: np.ndarray, square: np.ndarray) -> np.ndarray:
    """``tall @ square``."""
    result = np.empty_like(tall)
    square = np.ascontiguousarray(square)
    for piece in _chunk_slices(0, len(tall)):
        np.matmul(tall[piece], square, out=result[piece])
    return result


def _to_column_major(tall: np.ndarray) -> np.ndarray:
    """A copy whose columns are contiguous."""
    result = np.empty_like(tall, order="F")
    for piece in _chunk_slices(0, len(tall)):
        result[piece] = tall[piece]
    return result


def _transposed_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left.T @ right``."""
    return sum(left[piece].T @ right[piece] for piece in _chunk_slices(0, len(left)))


def _exp_in_place(scores: np.ndarray) -> np.ndarray:
    np.clip(scores, -_LARGEST_SCORE, _LARGEST_SCORE, out=scores)
    return np.exp(scores, out=scores)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sums over the last axis. For short rows a product is several times faster than ``sum``."""
    *shape, length = values.shape
    return (values.reshape(-1, length) @ np.ones(length, dtype=values.dtype)).reshape(
        shape
    )
