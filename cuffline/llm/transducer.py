"""A SentencePiece vocabulary as a weighted finite-state transducer from bytes to piece ids.

The lexicon is a trie of the pieces that returns to its root whenever it emits one, with a byte
fallback for out-of-vocabulary characters. Composing it with an input gives a lattice, whose
shortest path in the tropical semiring (min, +) is the encoding. Weights are negated piece scores.

On its own, this yields unigram encoding. A BPE encoding is instead the unique path on which every
pair of adjacent pieces is unchanged when re-encoded in isolation (Berglund, Martens and van der
Merwe, "Constructing a BPE Tokenization DFA", 2024). For BPE models the lattice is therefore also
composed with a pair filter, whose state is the last piece and which gives all other pairs infinite
weight.
"""

from typing import NamedTuple

import numpy as np

from cuffline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
)
from cuffline.llm.piece_model import NORMAL, PieceModel

NO_PIECE = -1
# SentencePiece scores an unknown character this much below its lowest-scoring piece.
FALLBACK_PENALTY = 10.0
PAIR_CACHE_BITS = 21


class _Lattice(NamedTuple):
    """Arcs between byte positions, with the piece that each emits and its weight."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    weights: np.ndarray


class PairFilter:
    """Checks whether BPE would merge across the boundary between two adjacent pieces.

    Each piece is compiled to its merge sequence: the rank of every step, and the first and last
    symbols before that step. The filter's arcs are computed lazily and cached.
    """

    def __init__(self, model: PieceModel):
        ids = model.ids(NORMAL)
        self._size = len(model.pieces) + 1
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("every character of a BPE piece must be a piece itself")
        shape = self._size, max(map(len, ids))
        self._ranks = np.full(shape, np.inf)
        self._firsts, self._lasts = np.full((2, *shape), self._size - 1)
        rank_by_piece = {piece: -model.scores[i] for piece, i in ids.items()}
        self.buildable = {}
        for piece, i in ids.items():
            symbols = list(piece)
            for step in range(len(piece)):
                self._firsts[i, step], self._lasts[i, step] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                ranks = [
                    rank_by_piece.get(a + b, np.inf)
                    for a, b in zip(symbols, symbols[1:])
                ]
                self._ranks[i, step] = best_rank = min(ranks, default=np.inf)
                if best_rank == np.inf:
                    break
                pos = ranks.index(best_rank)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            if len(symbols) == 1:
                self.buildable[piece] = i

        merges = {
            ids[piece[:split]] * self._size + ids[piece[split:]]: rank
            for piece, rank in rank_by_piece.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        merges[self._size**2] = np.inf
        self._merge_keys = np.array(sorted(merges))
        self._merge_ranks = np.array([merges[key] for key in self._merge_keys.tolist()])
        self._remembered = np.full(1 << PAIR_CACHE_BITS, -2)

    def forbids(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * self._size + right
        slots = pairs.view(np.uint64) * GOLDEN_GAMMA >> (64 - PAIR_CACHE_BITS)
        entries = self._remembered[slots]
        if (cache_miss := entries >> 1 != pairs).any():
            new_pairs, inverse = np.unique(pairs[cache_miss], return_inverse=True)
            new_entries = (
                2 * new_pairs + self._merge_across(*np.divmod(new_pairs, self._size))
            )[inverse]
            entries[cache_miss] = self._remembered[slots[cache_miss]] = new_entries
        return entries & 1 == 1

    def _merge_across(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Detect cross-boundary merges by replaying merges in rank order, leftmost on ties."""
        crossed, pending = np.zeros(len(left), bool), np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pending):
            left_rank = self._ranks[left, left_step]
            right_rank = self._ranks[right, right_step]
            boundary_key = (
                self._lasts[left, left_step] * self._size
                + self._firsts[right, right_step]
            )
            idx = np.searchsorted(self._merge_keys, boundary_key)
            rank = np.where(
                self._merge_keys[idx] == boundary_key, self._merge_ranks[idx], np.inf
            )
            crosses = (rank < left_rank) & (rank <= right_rank)
            crossed[pending[crosses]] = True
            active = ~crosses & (np.minimum(left_rank, right_rank) < np.inf)
            left_step, right_step = left_step + (
                left_rank <= right_rank
            ), right_step + (left_rank > right_rank)
            pending, left, right, left_step, right_step = (
                values[active]
                for values in (pending, left, right, left_step, right_step)
            )
        return crossed


class Transducer:
    """The compiled lexicon, byte fallback and, for BPE, pair filter of a model."""

    def __init__(self, model: PieceModel):
        self._filter = PairFilter(model) if model.merges_pairs else None
        normal_ids = model.ids(NORMAL)
        usable_ids = self._filter.buildable if self._filter else normal_ids
        vocab = {piece.encode(): i for piece, i in usable_ids.items()}
        self._nothing = len(model.pieces)
        self._weights = -np.array(model.scores)
        self._fallback_weight = (
            self._weights[list(normal_ids.values())].max() + FALLBACK_PENALTY
        )
        self._byte_ids = np.array(model.byte_ids(), np.int32)

        # States are numbered breadth first, so a child is addressed by its offset among siblings.
        prefixes = {
            piece_bytes[:end]
            for piece_bytes in vocab
            for end in range(len(piece_bytes) + 1)
        }
        states = {
            p: n for n, p in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self._emits = np.array(
            [vocab.get(prefix, NO_PIECE) for prefix in states], np.int32
        )
        parents = np.array([states[prefix[:-1]] for prefix in states if prefix])
        labels = np.array([prefix[-1] for prefix in states if prefix])
        self._before_children = np.searchsorted(parents, np.arange(len(states))).astype(
            np.int32
        )
        self._child_places = np.zeros((len(states), 256), np.uint8)
        children = np.arange(1, len(states))
        self._child_places[parents, labels] = children - self._before_children[parents]

        self._joins = np.zeros((256, 256), bool)
        self._joins[:, 0x80:0xC0] = True
        self._joins[labels[parents[parents > 0] - 1], labels[parents > 0]] = True

    def rests(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: positions that no piece or character can span."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joins.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_boundary

    def transduce(
        self, offsets: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best paths' offsets and piece ids. Inputs must be non-empty, valid UTF-8."""
        row_indices = offsets_to_row_indices(offsets)
        lattice = self._compose(data, offsets[1:][row_indices])
        depths = lattice.ends - offsets[row_indices[lattice.starts]]
        # An input's end and the next input's start share a position but need distinct states.
        shift = row_indices[lattice.starts]
        lattice = lattice._replace(
            starts=lattice.starts + shift, ends=lattice.ends + shift
        )
        return self._shortest_paths(lattice, depths, offsets + np.arange(len(offsets)))

    def _compose(self, data: np.ndarray, limits: np.ndarray) -> _Lattice:
        """Traverse the trie from each character to its input's end, listing shorter arcs first."""
        is_char_start = data & 0xC0 != 0x80
        char_starts = np.flatnonzero(is_char_start)
        starts = char_starts
        pos = char_starts
        state = np.zeros(len(char_starts), np.int32)
        arcs = []
        while len(pos):
            child_offset = self._child_places[state, data[pos]]
            active = np.flatnonzero(child_offset)
            starts, pos = starts[active], pos[active] + 1
            state = self._before_children[state[active]] + child_offset[active]
            emitted = self._emits[state]
            accepting = np.flatnonzero(emitted != NO_PIECE)
            arcs.append((starts[accepting], pos[accepting], emitted[accepting]))
            in_bounds = np.flatnonzero(pos < limits[starts])
            starts = starts[in_bounds]
            pos = pos[in_bounds]
            state = state[in_bounds]
        starts, ends, pieces = map(np.concatenate, zip(*arcs))

        char_index = np.cumsum(is_char_start) - 1
        is_piece = np.zeros(len(char_starts), bool)
        is_piece[char_index[starts[char_index[starts] == char_index[ends - 1]]]] = True
        fallback_starts = np.flatnonzero(~is_piece[char_index])
        fallback_weights = is_char_start[fallback_starts] * self._fallback_weight
        return _Lattice(
            np.concatenate([fallback_starts, starts]),
            np.concatenate([fallback_starts + 1, ends]),
            np.concatenate([self._byte_ids[data[fallback_starts]], pieces]),
            np.concatenate([fallback_weights, self._weights[pieces]]),
        )

    def _shortest_paths(
        self, lattice: _Lattice, depths: np.ndarray, start_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Relax all inputs' arcs in order of end position, then backtrack. Ties go to longer arcs.

        The pair filter leaves one path into each position, so a position needs only one state.
        """
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        bounds = [*np.flatnonzero(run_start_mask(depths[order])).tolist(), len(order)]
        distance = np.full(start_states[-1], np.inf)
        distance[start_states[:-1]] = 0
        last_piece = np.full(len(distance), self._nothing, np.int32)
        backpointers = np.full(len(distance), -1)
        for low, high in zip(bounds, bounds[1:]):
            starts, ends, pieces, weights = (
                column[order[low:high]] for column in lattice
            )
            path_costs = distance[starts] + weights
            if self._filter:
                path_costs[self._filter.forbids(last_piece[starts], pieces)] = np.inf
            np.minimum.at(distance, ends, path_costs)
            best = np.flatnonzero(path_costs == distance[ends])
            last_piece[ends[best]], backpointers[ends[best]] = (
                pieces[best],
                starts[best],
            )

        on_path = np.zeros(len(distance), bool)
        states = start_states[1:] - 1
        while len(states := states[backpointers[states] >= 0]):
            on_path[states] = True
            states = backpointers[states]
        return lengths_to_offsets(on_path)[start_states], last_piece[on_path]
