"""Subword segmentation lattices with Viterbi decoding and n-best search."""

from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pandas as pd
import sentencepiece

from gridcast.llm import arrays

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
# Scores are rounded to multiples of this step, so sums are exact regardless of order.
_SCORE_STEP = 2.0**-16


@dataclass(frozen=True)
class Pieces:
    """A SentencePiece vocabulary: the bytes and score of each id, and a trie of the regular pieces.

    ``branches`` stores trie transitions as ``256 * node + byte``; an entry's position plus 1 is
    the child node. ``joined`` flags the byte pairs that can be adjacent within a piece or character.
    """

    spellings: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    branches: pd.Index
    node_ids: np.ndarray
    joined: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> "Pieces":
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        id_to_bytes = []
        byte_ids = np.full(256, model.unk_id(), np.int32)
        transitions: dict[int, int] = {}
        terminal_ids: dict[int, int] = {}
        adjacency = np.zeros((256, 256), bool)
        adjacency[:, 0x80:0xC0] = True
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            piece_bytes = b""
            if model.is_byte(piece_id):
                piece_bytes = bytes.fromhex(piece[3:5])
                byte_ids[piece_bytes[0]] = piece_id
            elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
                piece_bytes, node = piece.replace(_WORD_START, " ").encode(), 0
                for byte in piece_bytes:
                    node = transitions.setdefault(
                        node << 8 | byte, len(transitions) + 1
                    )
                terminal_ids[node] = piece_id
                adjacency[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True
            id_to_bytes.append(piece_bytes)
        node_ids = np.array(
            [terminal_ids.get(node, -1) for node in range(len(transitions) + 1)],
            np.int32,
        )
        scores = np.array([model.get_score(piece_id) for piece_id in range(len(model))])
        scores = np.rint(scores / _SCORE_STEP) * _SCORE_STEP
        return cls(
            id_to_bytes,
            scores,
            byte_ids,
            pd.Index(list(transitions)),
            node_ids,
            adjacency.ravel(),
        )

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every piece that occurs in ``data``.

        ``max_lengths`` limits the byte length of a match at each start position. Out-of-vocabulary
        characters fall back to one piece per byte.
        """
        starts = np.flatnonzero((max_lengths > 0) & (data & 0xC0 != 0x80)).astype(
            np.int32
        )
        nodes, length = np.zeros(len(starts), np.int64), 0
        utf8_widths = (
            np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), side="right") + 1
        )
        needs_fallback, spans = max_lengths > 0, []
        while len(starts):
            nodes = self.branches.get_indexer(nodes << 8 | data[starts + length]) + 1
            length += 1
            ids = self.node_ids[nodes]
            match_starts = starts[ids >= 0]
            spans.append((match_starts, match_starts + length, ids[ids >= 0]))
            char_starts = match_starts[utf8_widths[data[match_starts]] == length]
            needs_fallback[char_starts[:, None] + np.arange(length)] = False
            can_extend = (nodes > 0) & (max_lengths[starts] > length)
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        fallback_starts = np.flatnonzero(needs_fallback).astype(np.int32)
        spans.append(
            (fallback_starts, fallback_starts + 1, self.byte_ids[data[fallback_starts]])
        )
        return tuple(map(np.concatenate, zip(*spans)))


class Lattice:
    """Lattices for a batch of text chunks, with the forward Viterbi score of every node.

    A chunk of ``n`` bytes has ``n + 1`` nodes and one edge per matching piece. For each chunk,
    ``paths`` holds the piece ids of the best path, ``scores`` its score, and ``margins`` the score
    gap to the second-best path.
    """

    def __init__(self, pieces: Pieces, chunks: arrays.ArrowColumn):
        data, offsets = arrays.unpack(chunks)
        sizes = np.diff(offsets)
        self._firsts = offsets[:-1] + np.arange(len(sizes))
        self._lasts = self._firsts + sizes
        depths = arrays.concat_ranges(np.zeros_like(sizes), sizes + 1)
        remaining_bytes = np.repeat(sizes, sizes + 1) - depths
        starts, ends, ids = pieces.matches(
            np.insert(data, offsets[1:], 0), remaining_bytes
        )
        order = np.argsort(ends, kind="stable")
        self._starts = starts[order]
        ends = ends[order]
        self._ids = ids[order]
        self._weights = pieces.scores[self._ids]
        self._entering = arrays.sizes_to_offsets(
            np.bincount(ends, minlength=len(depths))
        )

        self._forward = np.where(depths == 0, 0.0, -np.inf)
        end_depths = depths[ends].astype(np.min_scalar_type(sizes.max(initial=0)))
        depth_order = np.argsort(end_depths, kind="stable")
        for edges in np.split(depth_order, np.cumsum(np.bincount(end_depths))[:-1]):
            candidate_scores = self._forward[self._starts[edges]] + self._weights[edges]
            np.maximum.at(self._forward, ends[edges], candidate_scores)
        self.scores = self._forward[self._lasts]
        self._trace_back(ends)

    def _trace_back(self, ends: np.ndarray) -> None:
        slack = self._forward[ends] - self._forward[self._starts] - self._weights
        optimal_edges = np.flatnonzero(slack == 0)
        selected_edges = optimal_edges[arrays.run_offsets(ends[optimal_edges])[:-1]]
        best_edges = np.zeros(len(self._forward), np.int64)
        best_edges[ends[selected_edges]] = selected_edges
        slack[selected_edges] = np.inf
        node_margins = np.full(len(self._forward), np.inf)
        np.minimum.at(node_margins, ends, slack)

        on_path = np.zeros(len(self._forward), bool)
        nodes, first_nodes = self._lasts, self._firsts
        while len(nodes):
            on_path[nodes] = True
            nodes = self._starts[best_edges[nodes]]
            nodes, first_nodes = (
                nodes[nodes > first_nodes],
                first_nodes[nodes > first_nodes],
            )
        path_nodes = np.flatnonzero(on_path)
        offsets = np.append(np.searchsorted(path_nodes, self._firsts), len(path_nodes))
        self.paths = arrays.pack(self._ids[best_edges[path_nodes]], offsets)
        self.margins = np.minimum.reduceat(node_margins[path_nodes], offsets[:-1])

    def n_best(
        self, chunk_indices: list[int], n: int
    ) -> list[tuple[float, list[list[int]]]]:
        """Return the ``n`` best paths through a sequence of chunks as (score, piece ids per chunk).

        Runs A* search backward from the last node. A node's forward score is an exact heuristic, so
        paths are completed in descending score order with no wasted expansions.
        """
        first_nodes = self._firsts[chunk_indices].tolist()
        last_nodes = self._lasts[chunk_indices].tolist()
        prefix_scores = [0.0, *np.cumsum(self.scores[chunk_indices]).tolist()]
        forward = memoryview(self._forward)
        incoming_offsets = memoryview(self._entering)
        starts, ids, weights = map(memoryview, (self._starts, self._ids, self._weights))
        # Break ties in LIFO order, so equally scored paths are completed one at a time.
        tiebreaker = count(0, -1)
        queue = [
            (
                -prefix_scores[-1],
                next(tiebreaker),
                len(chunk_indices) - 1,
                last_nodes[-1],
                0.0,
                None,
            )
        ]
        paths = []
        while queue and len(paths) < n:
            _, _, chunk_pos, node, suffix_score, suffix = heappop(queue)
            if node == first_nodes[chunk_pos] and chunk_pos == 0:
                ids_by_chunk = [[] for _ in chunk_indices]
                while suffix:
                    chunk_pos, piece_id, suffix = suffix
                    ids_by_chunk[chunk_pos].append(piece_id)
                paths.append((suffix_score, ids_by_chunk))
                continue
            if node == first_nodes[chunk_pos]:
                chunk_pos, node = chunk_pos - 1, last_nodes[chunk_pos - 1]
            for edge in reversed(
                range(incoming_offsets[node], incoming_offsets[node + 1])
            ):
                start = starts[edge]
                new_score = suffix_score + weights[edge]
                priority = new_score + forward[start] + prefix_scores[chunk_pos]
                new_suffix = (chunk_pos, ids[edge], suffix)
                heappush(
                    queue,
                    (
                        -priority,
                        next(tiebreaker),
                        chunk_pos,
                        start,
                        new_score,
                        new_suffix,
                    ),
                )
        return paths
