"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

The automaton is LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021), with each state's list of popped
tokens replaced by its length.
"""

import json
from collections import deque
from collections.abc import Callable, Collection
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from tallyforge.llm.words import map_text_batches, tokenize_whitespace

WORD_CACHE_SIZE = 1 << 19

# As in BERT, each punctuation mark, ASCII symbol and Chinese character is treated as a separate word.
_STANDALONE_CHARS = r"\p{P}\p{Han}!-/:-@\[-`{-~"
WORD_PATTERN = rf"[{_STANDALONE_CHARS}]|[^\p{{White_Space}}{_STANDALONE_CHARS}]+"

_WORD_START, _IN_WORD, _DEAD = 0, 1, -1


@dataclass(frozen=True)
class Vocabulary:
    """Word-initial and continuation pieces, both with their prefix markers stripped."""

    starts: Collection[str]
    continuations: Collection[str]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a SentencePiece `.model`, a WordPiece `.json`, or a text file with one piece per line."""
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = [
            model.id_to_piece(i)
            for i in range(model.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        # SentencePiece can start a word with any single character by first emitting a standalone word boundary marker.
        starts = [
            piece.removeprefix("▁")
            for piece in pieces
            if piece.startswith("▁") or len(piece) == 1
        ]
        return Vocabulary(
            starts, [piece for piece in pieces if not piece.startswith("▁")]
        )
    content, prefix = Path(path).read_text(encoding="utf-8"), "##"
    if path.endswith(".json"):
        model = json.loads(content)["model"]
        pieces, prefix = model["vocab"], model.get("continuing_subword_prefix")
        if not prefix:
            raise ValueError(f"{path} does not mark the pieces that continue a word")
    else:
        pieces = content.split("\n")
    continuations = [
        piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)
    ]
    return Vocabulary(
        [piece for piece in pieces if not piece.startswith(prefix)], continuations
    )


class PieceCounter:
    """A vocabulary trie with failure links that counts pieces without backtracking.

    When a state has no edge for the next character, `pops[state]` longest-match pieces are popped from the front of
    the string it represents, and `failure[state]` is the state for the remaining suffix.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_states = {
            self._insert(_WORD_START, piece) for piece in vocabulary.starts
        }
        terminal_states |= {
            self._insert(_IN_WORD, piece) for piece in vocabulary.continuations
        }
        self.failure, self.pops = [_DEAD] * len(self.edges), [0] * len(self.edges)
        queue = deque([_WORD_START, _IN_WORD])
        while queue:
            parent = queue.popleft()
            for character, state in self.edges[parent].items():
                fallback = (
                    (_IN_WORD, 1)
                    if state in terminal_states
                    else self._fall_back(parent, character)
                )
                self.failure[state], self.pops[state] = fallback
                queue.append(state)

    def _insert(self, state: int, piece: str) -> int:
        for character in piece:
            if character not in self.edges[state]:
                self.edges[state][character] = len(self.edges)
                self.edges.append({})
            state = self.edges[state][character]
        return state

    def _fall_back(self, state: int, character: str) -> tuple[int, int]:
        """Follow failure links until `character` matches, and return the next state and the number of pieces popped."""
        num_popped = 0
        while True:
            num_popped = num_popped + self.pops[state]
            state = self.failure[state]
            if state == _DEAD:
                return _DEAD, 0
            if character in self.edges[state]:
                return self.edges[state][character], num_popped

    def count(self, word: str) -> int:
        """Return the number of pieces in `word`, or 0 if greedy longest-match tokenization fails."""
        edges = self.edges
        state = _WORD_START
        num_pieces = 0
        for character in word:
            next_state = edges[state].get(character)
            if next_state is None:
                next_state, num_popped = self._fall_back(state, character)
                if next_state == _DEAD:
                    return 0
                num_pieces += num_popped
            state = next_state
        while state not in (_IN_WORD, _DEAD):
            num_pieces = num_pieces + self.pops[state]
            state = self.failure[state]
        return 0 if state == _DEAD else num_pieces


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for the full `text` of each row, without a shuffle.

    A word that cannot be tokenized counts as one unknown token, and there is no word length limit. Null or empty text
    yields zero counts. Duplicate rows are preserved, and other columns are ignored.
    """

    def make_batch_counter() -> Callable[[pa.Array], pa.Array]:
        counter = PieceCounter(vocabulary)
        split_words = regex.compile(WORD_PATTERN).findall
        cache = {}

        def count_chunk(chunk: str) -> tuple[int, int, int]:
            counts = [counter.count(word) for word in split_words(chunk)]
            cache[chunk] = len(counts), sum(counts) + counts.count(0), counts.count(0)
            return cache[chunk]

        def count_batch(texts: pa.Array) -> pa.Array:
            if len(cache) > WORD_CACHE_SIZE:
                cache.clear()
            chunks = tokenize_whitespace(texts)
            unique_chunks = chunks.vocabulary.to_numpy(zero_copy_only=False)
            counts = np.array(
                [cache.get(chunk) or count_chunk(chunk) for chunk in unique_chunks],
                np.int64,
            ).reshape(-1, 3)
            return pa.StructArray.from_arrays(
                list(map(chunks.totals, counts.T)), ["n_words", "n_tokens", "n_unknown"]
            )

        return count_batch

    counts = map_text_batches(
        make_batch_counter, "n_words BIGINT, n_tokens BIGINT, n_unknown BIGINT"
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
