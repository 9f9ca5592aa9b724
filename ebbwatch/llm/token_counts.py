"""Count tokens under a unigram model using the Viterbi algorithm over a trie of pre-tokens.

The best segmentation of a prefix does not depend on what follows it, so each trie node is scored
once, regardless of how many pre-tokens share it. A pre-token's terminal node holds its token
count. Each batch builds its own trie, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, replace, when

from ebbwatch.llm.arrays import (
    sizes_to_offsets,
    expand_counts,
    run_starts,
    from_utf8_buffer,
    to_utf8_buffer,
)
from ebbwatch.llm.rows import valid_text
from ebbwatch.llm.tasks import with_udf_columns

MAX_PIECES = 1_000_000
# SentencePiece's space marker, and its penalty for unknown characters relative to the rarest piece.
SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_NODES_PER_BATCH = 1 << 15
_CONTINUATION_BYTES = slice(0x80, 0xC0)


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary of pieces and their log-probabilities.

    Out-of-vocabulary characters fall back to one token per UTF-8 byte.
    """

    scores: Mapping[str, float]

    def __post_init__(self) -> None:
        if not 0 < len(self.scores) <= MAX_PIECES:
            raise ValueError(
                f"a model has 1 to {MAX_PIECES} pieces, not {len(self.scores)}"
            )

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load the non-special pieces from a SentencePiece model file.

        Unigram scores are used as is. BPE models store integer merge ranks instead, which are
        converted to log-probabilities using Zipf's law. Token counts then reflect the most likely
        segmentation, which closely approximates BPE merging but is not identical to it.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            id_
            for id_ in range(len(model))
            if not any(check(id_) for check in special_checks)
        ]
        scores = np.array([model.get_score(id_) for id_ in ids])
        if (scores == np.round(scores)).all():
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        pieces = [model.id_to_piece(id_).replace(SPACE_MARKER, " ") for id_ in ids]
        return cls(dict(zip(pieces, scores.tolist())))

    @cached_property
    def unknown_score(self) -> float:
        """The score of an out-of-vocabulary character."""
        return min(self.scores.values()) - _UNKNOWN_PENALTY


class ReversePieceTrie:
    """A trie of a model's pieces that matches bytes backwards from the end of a prefix.

    State ``s`` represents a suffix of some piece, and ``scores[s]`` is ``-inf`` unless that suffix
    is itself a piece. In the sorted transition table ``steps``, entry ``s - 1`` leads to ``s``.
    """

    def __init__(self, model: UnigramModel) -> None:
        # Score an unknown character only once, on its leading byte.
        fallback_scores = np.full(256, model.unknown_score)
        fallback_scores[_CONTINUATION_BYTES] = 0
        pieces = {bytes([byte]): score for byte, score in enumerate(fallback_scores)}
        pieces |= {piece.encode()[::-1]: score for piece, score in model.scores.items()}
        suffixes = {piece[:size] for piece in pieces for size in range(len(piece) + 1)}
        suffixes = sorted(suffixes, key=lambda suffix: (len(suffix), suffix))
        states = {suffix: state for state, suffix in enumerate(suffixes)}
        self.steps = np.array(
            [states[suffix[:-1]] << 8 | suffix[-1] for suffix in suffixes[1:]]
        )
        self.scores = np.array([pieces.get(suffix, -np.inf) for suffix in suffixes])

        # Whether a token can span two adjacent bytes.
        self.inseparable = np.zeros((256, 256), bool)
        self.inseparable[:, _CONTINUATION_BYTES] = True
        for second, first in {pair for piece in pieces for pair in pairwise(piece)}:
            self.inseparable[first, second] = True


class PrefixTrie:
    """A byte-level trie of non-empty pre-tokens, numbered breadth-first from root node 0.

    In sorted order, each pre-token shares the nodes of its common prefix with the previous one
    and adds a node for each remaining byte.
    """

    def __init__(self, pre_tokens: pa.Array) -> None:
        order = pc.sort_indices(pre_tokens).to_numpy()
        data, offsets = to_utf8_buffer(pre_tokens.take(order))
        token_idx, depth = expand_counts(np.diff(offsets))
        prev_length = np.diff(offsets, prepend=0)[token_idx]
        is_mismatch = (depth >= prev_length) | (
            data != data[np.arange(len(data)) - prev_length]
        )
        n_mismatches = sizes_to_offsets(is_mismatch)
        is_new = n_mismatches[1:] > n_mismatches[offsets[token_idx]]

        depth_order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        nodes = np.empty(len(data), np.int64)
        nodes[depth_order] = np.cumsum(is_new[depth_order])
        new_idx = depth_order[is_new[depth_order]]
        self.labels = np.append(0, data[new_idx])
        self.parents = np.append(0, np.where(depth[new_idx] > 0, nodes[new_idx - 1], 0))
        self.depths = np.append(0, depth[new_idx] + 1)
        self.terminals = np.empty(len(order), np.int64)
        self.terminals[order] = nodes[offsets[1:] - 1]

    def forward(self, piece_trie: ReversePieceTrie) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-probability and token count of the best segmentation at each node.

        Scoring is vectorized over nodes of the same depth. Ties prefer the longer final piece.
        """
        n_nodes = len(self.parents)
        scores = np.zeros(n_nodes)
        counts = np.zeros(n_nodes, np.int64)
        for offset in range(1, n_nodes, _NODES_PER_BATCH):
            nodes = np.arange(offset, min(n_nodes, offset + _NODES_PER_BATCH))
            sources, piece_scores = self._last_pieces(nodes, piece_trie)
            for start, end in pairwise(
                [*run_starts(self.depths[nodes]).tolist(), len(nodes)]
            ):
                path_scores = scores[sources[start:end]] + piece_scores[start:end]
                best = np.arange(end - start), path_scores.argmax(axis=1)
                scores[offset + start : offset + end] = path_scores[best]
                counts[offset + start : offset + end] = (
                    counts[sources[start:end][best]] + 1
                )
        return scores, counts

    def _last_pieces(
        self, nodes: np.ndarray, piece_trie: ReversePieceTrie
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the source nodes and scores of the pieces ending at each node, longest first."""
        rows = np.arange(len(nodes))
        sources = nodes
        states = np.zeros(len(nodes), np.int64)
        n_matches = np.zeros(len(nodes), np.int64)
        matches = []
        while len(rows):
            transitions = states << 8 | self.labels[sources]
            states = np.searchsorted(piece_trie.steps, transitions, "right")
            active = (piece_trie.steps[states - 1] == transitions) & (sources > 0)
            rows = rows[active]
            sources = self.parents[sources[active]]
            states = states[active]
            match_idx = np.flatnonzero(piece_trie.scores[states] > -np.inf)
            n_matches[rows[match_idx]] += 1
            matches.append(
                (
                    rows[match_idx],
                    -n_matches[rows[match_idx]],
                    sources[match_idx],
                    states[match_idx],
                )
            )

        rows, columns, sources, states = map(np.concatenate, zip(*matches))
        shape = len(nodes), n_matches.max()
        source_table = np.zeros(shape, np.int64)
        score_table = np.full(shape, -np.inf)
        source_table[rows, columns], score_table[rows, columns] = (
            sources,
            piece_trie.scores[states],
        )
        return source_table, score_table


def _count_batch_tokens(shared: Broadcast, texts: pa.Array) -> tuple:
    piece_trie: ReversePieceTrie = shared.value
    data, offsets = to_utf8_buffer(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~piece_trie.inseparable.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = from_utf8_buffer(data, boundaries).dictionary_encode()

    prefix_trie = PrefixTrie(pre_tokens.dictionary)
    terminals = prefix_trie.terminals[pre_tokens.indices.to_numpy()]
    n_pre_tokens = np.diff(np.searchsorted(boundaries, offsets))
    text_idx = np.repeat(np.arange(len(texts)), n_pre_tokens)
    node_stats = prefix_trie.forward(piece_trie)
    scores, counts = (
        np.bincount(text_idx, values[terminals], len(texts)) for values in node_stats
    )
    return n_pre_tokens, counts.astype(np.int64), scores


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_pre_tokens``, ``n_tokens`` and the tokens' total ``log_probability`` to ``docs``.

    As in SentencePiece, a space is prepended to each text. Texts are split into pre-tokens only
    where no piece can span the boundary, so counts match tokenizing the full text. No special
    tokens are added. Null or empty text has no tokens and a log-probability of 0. Rows are
    processed independently.
    """
    count_batch = partial(
        _count_batch_tokens,
        docs.sparkSession.sparkContext.broadcast(ReversePieceTrie(model)),
    )
    text = concat(lit(" "), replace(valid_text(), lit(SPACE_MARKER), lit(" ")))
    schema = "n_pre_tokens bigint, n_tokens bigint, log_probability double"
    return with_udf_columns(docs, count_batch, schema, when(col("text") != "", text))
