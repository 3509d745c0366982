"""Linear-time token counting by greedy longest match, without materializing the tokens.

Implements LinMaxMatch (Song et al., "Fast WordPiece tokenization", 2021). Each word is matched against a trie of the
vocabulary. When no edge matches, the node's failure link points to the suffix that remains after popping the longest
matching pieces from the front. Only the number of popped pieces is stored.
"""

import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tallyworks.llm.arrays import (
    GOLDEN_GAMMA,
    KeyIndex,
    lengths_to_offsets,
    struct_array,
)
from tallyworks.llm.columns import make_text_udf, with_struct_fields
from tallyworks.llm.words import find_word_spans

DEFAULT_VOCABULARY = "piece_bpe_32k.model"

# Node 0 is the dead state for words that cannot be tokenized. Word-initial pieces are stored with a leading space.
UNKNOWN, ROOT = 0, 1
WORD_START = b" "

# Below this many active words, a vectorized NumPy step is slower than processing each word in a loop.
MIN_VECTORIZED_WORDS = 32


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Read pieces from a SentencePiece ``.model``, or a text file with one per line and ``##`` marking continuations.

    Word-initial pieces get a leading space. By default, ``DEFAULT_VOCABULARY`` is read from ``TOKENIZER_DIR``.
    """
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    if vocab_path.suffix != ".model":
        lines = vocab_path.read_bytes().split()
        return [
            line[2:] if line.startswith(b"##") and line[2:] else WORD_START + line
            for line in lines
        ]
    model = sentencepiece.SentencePieceProcessor(model_file=str(vocab_path))
    pieces = []
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            pieces.append(bytes([int(piece.strip("<>"), 16)]))
        elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
            pieces.append(piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode())
    return pieces


class LongestMatchAutomaton:
    """Vocabulary trie with a failure link and a failure pop count for each node."""

    def __init__(self, pieces: Iterable[bytes]):
        pieces = set(pieces)
        prefixes = {
            piece[:end]
            for piece in (*pieces, WORD_START)
            for end in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(sorted(prefixes), key=len), ROOT)
        }
        self.edges = {
            nodes[prefix[:-1]] << 8 | prefix[-1]: node
            for prefix, node in nodes.items()
            if prefix
        }
        self.start = nodes[WORD_START]

        # Nodes are visited in breadth-first order, so every failure link followed here has already been computed.
        links = [UNKNOWN, UNKNOWN]
        pops = [0, 0]
        final_pops = [-1, 0]
        for prefix in list(nodes)[1:]:
            link, pop_count = ROOT, 1
            if prefix not in pieces:
                parent = nodes[prefix[:-1]]
                link, pop_count = self._advance(links[parent], prefix[-1], links, pops)
                pop_count += pops[parent]
            links.append(link)
            pops.append(pop_count)
            final_pops.append(
                pop_count + final_pops[link] if final_pops[link] >= 0 else -1
            )
        self.links = np.array(links)
        self.pops = np.array(pops)
        self.closing = np.array(final_pops)

        keys = np.array(list(self.edges), np.uint64) * GOLDEN_GAMMA
        order = np.argsort(keys)
        self.edge_index, self.edge_targets = (
            KeyIndex(keys[order]),
            np.array(list(self.edges.values()))[order],
        )

    def _advance(
        self, node: int, byte: int, links: Sequence[int], pops: Sequence[int]
    ) -> tuple[int, int]:
        """Consume one byte and return the next node and the number of pieces popped."""
        pop_count = 0
        while node != UNKNOWN and node << 8 | byte not in self.edges:
            node, pop_count = links[node], pop_count + pops[node]
        return self.edges.get(node << 8 | byte, UNKNOWN), pop_count

    def count(self, texts: Sequence[bytes]) -> pa.StructArray:
        data, starts, lengths = find_word_spans(texts)
        nodes, pop_counts = self._walk(data, starts.values, starts.values + lengths)
        is_unknown = self.closing[nodes] < 0
        token_counts = np.where(is_unknown, 1, pop_counts + self.closing[nodes])
        n_tokens, n_unknown = (
            np.diff(lengths_to_offsets(per_word)[starts.bounds])
            for per_word in (token_counts, is_unknown)
        )
        return struct_array(
            n_words=starts.lengths, n_tokens=n_tokens, n_unknown=n_unknown
        )

    def _walk(
        self, data: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie for all words in lockstep and return each word's final node and number of popped pieces."""
        last_nodes = np.zeros(len(positions), np.int64)
        pop_counts = np.zeros(len(positions), np.int64)
        word_indices = np.arange(len(positions))
        nodes = np.full(len(positions), self.start)
        while len(word_indices) >= MIN_VECTORIZED_WORDS:
            edges = self.edge_index.find(
                (nodes << 8 | data[positions]).view(np.uint64) * GOLDEN_GAMMA
            )
            failed = np.flatnonzero(edges < 0)
            failed_nodes = nodes[failed]
            nodes = self.edge_targets[edges]
            positions = positions + (edges >= 0)
            nodes[failed] = self.links[failed_nodes]
            pop_counts[word_indices[failed]] += self.pops[failed_nodes]
            last_nodes[word_indices] = nodes
            active = np.flatnonzero((positions < ends) & (nodes != UNKNOWN))
            word_indices = word_indices[active]
            nodes = nodes[active]
            positions = positions[active]
            ends = ends[active]

        links = memoryview(self.links)
        pops = memoryview(self.pops)
        for word_index, node, start, end in zip(
            word_indices, nodes.tolist(), positions, ends
        ):
            total_pops = 0
            for byte in data[start:end].tobytes():
                node, pop_count = self._advance(node, byte, links, pops)
                total_pops += pop_count
            last_nodes[word_index], pop_counts[word_index] = (
                node,
                pop_counts[word_index] + total_pops,
            )
        return last_nodes, pop_counts


def count_tokens(docs: DataFrame, automaton: LongestMatchAutomaton) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for the full ``text``. All are 0 if it is null or empty.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized counts as one unknown
    token, which never happens if the vocabulary covers all bytes. Rows are processed independently, without a shuffle.
    Existing columns with these three names are overwritten.
    """
    return with_struct_fields(
        docs,
        make_text_udf(automaton.count, "n_words long, n_tokens long, n_unknown long")(
            "text"
        ),
    )
