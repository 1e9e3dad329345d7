"""Batch text tokenization using a ``tokenizers`` library tokenizer file."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tilltrip.llm.batches import get_bytes_and_offsets
from tilltrip.tasks import lengths_to_offsets, concat_ranges

# Above this size the cache evicts its newer half, since the older half holds the common pieces.
_MEMO_BYTES = 20 << 20
_WORDS_PER_STRING = 256
_STRINGS_PER_CALL = 64


class TextEncoder:
    """Encodes texts to the same ids as the underlying tokenizer, appending ``end_id`` to each.

    A byte-level tokenizer splits on words and punctuation before applying merges. Texts are
    therefore split into pieces at guaranteed pre-tokenization boundaries, and only uncached pieces
    are sent to the tokenizer. Other tokenizer types receive whole texts.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self._definition = Path(tokenizer_file).read_text("utf-8")
        config = json.loads(self._definition)
        self._may_cut = _splits_on_word_boundaries(config)
        vocabulary = config["model"]["vocab"]
        vocab_ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        max_id = max(
            end_id, *vocab_ids, *(token["id"] for token in config["added_tokens"])
        )
        self.id_type = np.min_scalar_type(max_id)
        # Cache of pieces and their ids. Real pieces are never empty, so "" marks the end of a text.
        self._pieces = pa.array([""], pa.large_string())
        self._ids = np.array([end_id], self.id_type)
        self._offsets = np.array([0, 1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls count as empty."""
        if not self._may_cut:
            encoded = [
                [*ids, self._ids[0]]
                for ids in self._ask(texts.fill_null("").to_pylist())
            ]
            return np.fromiter(chain(*encoded), self.id_type), np.array(
                [*map(len, encoded)]
            )
        pieces, text_ends = _split_texts(texts.fill_null(""))
        cache_indices = np.insert(self._entries(pieces), text_ends, 0)
        lengths = np.diff(self._offsets).take(cache_indices)
        ids = self._ids.take(concat_ranges(self._offsets.take(cache_indices), lengths))
        return ids, np.diff(
            np.cumsum(lengths)[text_ends + np.arange(len(texts))], prepend=0
        )

    def _entries(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any misses."""
        while self._pieces.nbytes > _MEMO_BYTES:
            self._pieces = self._pieces[: len(self._pieces) // 2]
        num_cached = len(self._pieces)
        dict_array = pieces.dictionary_encode()
        # Build the hash table on the batch and probe it with the cache, which is much larger.
        positions = (
            pc.index_in(self._pieces, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.zeros(len(dict_array.dictionary), np.int64)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = dict_array.dictionary.filter(cache_indices == 0)
        cache_indices[cache_indices == 0] = num_cached + np.arange(len(misses))

        ids, lengths = self._encode_new(misses)
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids = np.append(self._ids[: self._offsets[num_cached]], ids)
        self._offsets = np.append(
            self._offsets[:num_cached],
            self._offsets[num_cached] + lengths_to_offsets(lengths),
        )
        return cache_indices.take(dict_array.indices.to_numpy())

    def _encode_new(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode uncached pieces, joining space-prefixed words into longer strings for speed."""
        is_word = pc.match_substring_regex(pieces, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        words = pieces.filter(is_word).to_pylist()
        non_words = pieces.filter(~is_word).to_pylist()
        strings = [*map("".join, _chunk_list(words, _WORDS_PER_STRING)), *non_words]
        ids = np.fromiter(chain.from_iterable(self._ask(strings)), self.id_type)

        # Tokens cover the bytes without gaps, so byte offsets locate each piece's first token.
        order = np.argsort(~is_word, kind="stable")
        piece_offsets = lengths_to_offsets(pc.binary_length(pieces).to_numpy()[order])
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), piece_offsets
        )
        inverse_order = np.argsort(order, kind="stable")
        lengths = np.diff(token_offsets)[inverse_order]
        return ids[concat_ranges(token_offsets[inverse_order], lengths)], lengths

    def _ask(self, strings: list[str]) -> Iterator[list[int]]:
        for chunk in _chunk_list(strings, _STRINGS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            )
            yield from (encoding.ids for encoding in encodings)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, by id. The vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths


def _split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the pieces of all texts (zero-copy) and the cumulative piece count per text."""
    data, text_offsets = get_bytes_and_offsets(texts)
    is_newline = data == ord("\n")
    is_lower_case = (data >= ord("a")) & (data <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    # Printable ASCII and two-byte characters from U+00C0 onwards are never whitespace.
    is_printable = (data > ord(" ")) & (data <= ord("~"))
    ends_non_space = is_printable.copy()
    ends_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_non_space[:-1] & (is_newline | (data == ord(" ")))[1:]
    is_boundary[1:-1] |= is_lower_case[:-1] & is_punctuation[1:]
    is_boundary[2:-1] |= ends_non_space[:-2] & is_newline[1:-1] & is_printable[2:]
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_string(), len(piece_offsets) - 1, buffers)
    return pieces, np.searchsorted(piece_offsets, text_offsets[1:])


def _chunk_list(items: list[str], length: int) -> list[list[str]]:
    return [items[start : start + length] for start in range(0, len(items), length)]


def _splits_on_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
            for token in config["added_tokens"]
        )
    )
