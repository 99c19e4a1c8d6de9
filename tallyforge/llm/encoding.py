"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
from collections.abc import Callable
from functools import cached_property, partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyforge.llm.words import TokenizedTexts, lengths_to_offsets, tokenize_whitespace

REMEMBERED_BYTES = 20 << 20

_DIVIDER = " ~ "
_PLAIN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
# Covers uppercase, punctuation and all ASCII whitespace characters, to detect whether a tokenizer distinguishes them.
_PROBE = (
    " Of the\tof THE  it 's Été, end. 1 2.\n\n. ,\r\n\u0301e ΑΣ Σα\v中 文\fnew york, "
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text, without adding special tokens."""
    lengths, chunks = [], [np.empty(0, np.int32)]
    for batch in batched(texts.to_numpy(zero_copy_only=False), 256):
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]
        lengths.extend(map(len, ids))
        chunks.append(np.fromiter(chain.from_iterable(ids), np.int32))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.array(lengths, np.int64)), np.concatenate(chunks)
    )


def _concat_token_ids(words: TokenizedTexts, ids: pa.ListArray) -> pa.ListArray:
    """Build each text's token ids by concatenating the `ids` of its vocabulary entries."""
    ids_by_word = ids.take(words.codes)
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(words.bounds), ids_by_word.values
    )


class WordEncoder:
    """A caching, faster `encode_whole` for case-insensitive tokenizers that split on whitespace and punctuation.

    Each word is encoded once, regardless of capitalization or a trailing comma or period.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._divider_ids = tokenizer.encode(_DIVIDER, add_special_tokens=False).ids
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = tokenize_whitespace(texts.cast(pa.string()))
        normalized = pc.replace_substring(
            pc.replace_substring(pc.ascii_lower(words.vocabulary), ".", " ."), ",", " ,"
        )
        parts = tokenize_whitespace(
            pc.if_else(
                pc.match_substring_regex(words.vocabulary, _PLAIN),
                normalized,
                words.vocabulary,
            )
        )
        return _concat_token_ids(
            words, _concat_token_ids(parts, self._recall(parts.vocabulary))
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up or encode distinct words. A full cache evicts its newer half, as common words tend to come early."""
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._words, self._ids = (
                self._words[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        word_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null()] = pc.indices_nonzero(
            word_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        batch_starts = range(0, len(cache_misses), 512)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, *(self._encode(new_words[i : i + 512]) for i in batch_starts)]
        )
        return self._ids.take(cache_indices)

    def _encode(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one delimited text for speed, or separately if any of them yields the delimiter's id."""
        ids = encode_whole(
            self._tokenizer,
            pa.array([_DIVIDER.join(words.to_numpy(zero_copy_only=False))]),
        ).values
        delimiter_indices = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(self._divider_ids) != 1 or len(delimiter_indices) != len(words) - 1:
            return encode_whole(self._tokenizer, words)
        end_offsets = np.append(delimiter_indices, len(ids)) - np.arange(len(words))
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), np.delete(ids, delimiter_indices)
        )


class Encoder:
    """A tokenizer whose file is read on the driver and deserialized lazily where it is first used."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    @cached_property
    def encode(self) -> Callable[[pa.Array], pa.ListArray]:
        """The fastest encoding function that produces correct token ids for this tokenizer."""
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE, *added_tokens, *map(str.upper, added_tokens)])
        word_encoder = WordEncoder(tokenizer)
        return (
            word_encoder
            if word_encoder(probe) == encode_whole(tokenizer, probe)
            else partial(encode_whole, tokenizer)
        )
