"""Tokenize text with a ``tokenizers`` vocabulary.

Byte-level BPE never merges across word boundaries, so each batch is split into segments at those
boundaries, each distinct segment is encoded once, and the token IDs are reassembled. The result is
identical to encoding the full texts, at a fraction of the cost. Other tokenizer types fall back to
encoding full texts.
"""

import json
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from ledgerdock.errors import ConfigurationError
from ledgerdock.llm.arrays import (
    texts_to_buffers,
    lengths_to_offsets,
    slice_by_size,
    iter_batch_slices,
    buffers_to_texts,
)
from ledgerdock.llm.columns import sanitize_text

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Text size limits per segment dictionary, per split/gather slice, and per tokenizer call.
_BYTES_PER_DICTIONARY = 1 << 25
_BYTES_AT_ONCE = 1 << 19
_BYTES_PER_CALL = 1 << 9

# Capacity of the LRU cache of token IDs shared across batches, in bytes of segment text.
_BYTES_REMEMBERED = 1 << 22

_SPACE, _LINE_FEED = 0x20, 0x0A

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = {
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0xC2,
    0xE1,
    0xE2,
    0xE3,
}
_DELIMITER_BYTES = {*string.punctuation.replace("_", "").encode(), *b"\t\n\r"}
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer JSON, read once and sent to executors so they do not need the file."""

    definition: str


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read the tokenizer file at ``path``, or the default file in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            "Give the path of a tokenizer file or set TOKENIZER_DIR."
        )
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    return Vocabulary(file.read_text(encoding="utf-8"))


class Encoder:
    """Encode text batches within Spark tasks, without adding special tokens or truncating."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        definition = json.loads(vocabulary.definition)
        self._token_bytes = _token_bytes(definition)
        self._cutter = _TextSplitter(
            [token["content"] for token in definition.get("added_tokens", [])]
        )
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.int32()))

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each size-bounded slice with its flattened token IDs and per-text offsets."""
        for slices in _group_batch_slices(texts):
            if self._token_bytes is None:
                encoded = (
                    self._encode_each(texts[span].to_pylist()) for span in slices
                )
            else:
                encoded = self._encode_by_pieces([texts[span] for span in slices])
            yield from ((span, *result) for span, result in zip(slices, encoded))

    def count(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield per-text token counts for each size-bounded slice, skipping the ID gather step."""
        if self._token_bytes is None:
            yield from (np.diff(offsets) for _, _, offsets in self.encode(texts))
            return
        for slices in _group_batch_slices(texts):
            encoded, batch_mappings = self._encode_pieces(
                [texts[span] for span in slices]
            )
            lengths = np.diff(encoded.offsets.to_numpy()).astype(np.int32)
            for indices, text_offsets in batch_mappings:
                yield np.diff(lengths_to_offsets(lengths.take(indices))[text_offsets])

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = list(map(self._ids, texts))
        return np.concatenate([np.empty(0, np.int32), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )

    def _ids(self, text: str | list[str]) -> np.ndarray:
        """Return a text's token IDs, or the concatenated IDs of separately encoded segments."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)

    def _encode_by_pieces(
        self, batches: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        encoded, batch_mappings = self._encode_pieces(batches)
        for indices, text_offsets in batch_mappings:
            gathered = _gather(encoded, indices)
            yield gathered.values.to_numpy(), gathered.offsets.to_numpy()[text_offsets]

    def _encode_pieces(
        self, batches: list[pa.Array]
    ) -> tuple[pa.LargeListArray, Iterator[tuple]]:
        """Return token IDs per distinct segment, and segment indices and text offsets per batch."""
        segments, text_offsets = zip(*map(self._cutter.cut, batches))
        batch_offsets = lengths_to_offsets(list(map(len, segments)))
        distinct_segments, indices = _dictionary_encode(segments)
        del segments
        pa.default_memory_pool().release_unused()
        encoded = self._look_up(distinct_segments)
        pa.default_memory_pool().release_unused()
        return encoded, zip(np.split(indices, batch_offsets[1:-1]), text_offsets)

    def _look_up(self, segments: pa.Array) -> pa.LargeListArray:
        """Return token IDs for distinct segments, encoding only cache misses."""
        positions = pc.index_in(self._known, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        cache_misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._known, self._known_ids = (
            pa.concat_arrays([self._known, cache_misses]),
            pa.concat_arrays([self._known_ids, self._encode_distinct(cache_misses)]),
        )
        ids = _gather(self._known_ids, cache_indices)
        self._forget_oldest(
            np.append(cache_indices, np.flatnonzero(positions < 0)[::-1])
        )
        return ids

    def _forget_oldest(self, newest_first: np.ndarray) -> None:
        sizes = np.diff(texts_to_buffers(self._known)[1])
        mask = np.empty(len(sizes), bool)
        mask[newest_first] = np.cumsum(sizes[newest_first]) <= _BYTES_REMEMBERED
        if not mask.all():
            self._known, self._known_ids = self._known.filter(
                mask
            ), self._known_ids.filter(mask)

    def _encode_distinct(self, segments: pa.Array) -> pa.LargeListArray:
        """Encode segments in bulk, then recover their boundaries from token byte lengths."""
        data, offsets = texts_to_buffers(segments)
        call_offsets = [
            0,
            *(span.stop for span in slice_by_size(np.diff(offsets), _BYTES_PER_CALL)),
        ]
        # The tokenizer already splits before each word, which is cheaper than splitting here.
        needs_split = np.append(~self._cutter.are_words(segments), True)
        needs_split[call_offsets] = True
        texts = buffers_to_texts(data, offsets[needs_split])
        bounds = np.searchsorted(offsets[needs_split], offsets[call_offsets])
        ids = [
            self._ids(texts[start:stop].to_pylist()) for start, stop in pairwise(bounds)
        ]
        ids = np.concatenate([np.empty(0, np.int32), *ids])
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return the Python worker's encoder, reused across tasks to keep its cache warm."""
    return Encoder(vocabulary)


def token_count(vocabulary: Vocabulary, column: str = "text") -> Column:
    """Count the tokens in the full text, returning 0 for null or empty text."""

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_encoder(vocabulary)
        for texts in batches:
            yield from map(pa.array, encoder.count(texts))

    return count_tokens(sanitize_text(column))


def token_ids(vocabulary: Vocabulary, column: str = "text") -> Column:
    """Encode the full text as an array of token IDs, which is empty for null or empty text."""

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_encoder(vocabulary)
        for texts in batches:
            for _, ids, offsets in encoder.encode(texts):
                yield pa.ListArray.from_arrays(offsets, ids)

    return encode(sanitize_text(column))


class _TextSplitter:
    """Split text only where the byte-level pre-tokenizer would, regardless of wider context.

    Splits occur before a space or around a line feed when no whitespace follows, and between an
    ASCII letter or digit and a delimiter. The tokenizer matches added tokens first, so they stay
    in the same segment as their leading whitespace.
    """

    def __init__(self, added_tokens: list[str]):
        added_bytes = [token.encode() for token in added_tokens if token]
        self._opens_word = ~np.isin(
            np.arange(256), [*_WHITESPACE_LEAD_BYTES, *(t[0] for t in added_bytes)]
        )
        self._is_mark = np.isin(
            np.arange(256), list(_DELIMITER_BYTES.difference(*added_bytes))
        )

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat segment array and return it with per-text offsets."""
        data, text_offsets = texts_to_buffers(texts)
        # Look ahead one byte within each text, using a space as the end-of-text sentinel.
        next_bytes = np.roll(data, -1)
        next_bytes[text_offsets[text_offsets > 0] - 1] = _SPACE
        spaces = np.flatnonzero(data == _SPACE)
        delimiters = np.flatnonzero(self._is_mark.take(data[1:])) + 1
        newlines = delimiters[
            (data[delimiters] == _LINE_FEED) & self._opens_word[next_bytes[delimiters]]
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = self._opens_word.take(next_bytes[spaces])
        is_boundary[delimiters] = _IS_ALPHANUMERIC.take(data[delimiters - 1])
        is_boundary[newlines] = is_boundary[newlines + 1] = is_boundary[
            text_offsets
        ] = True
        bounds = np.flatnonzero(is_boundary)
        return buffers_to_texts(data, bounds).cast(pa.string()), np.searchsorted(
            bounds, text_offsets
        )

    def are_words(self, segments: pa.Array) -> np.ndarray:
        """Return a mask of segments that start with a space that is always a split point."""
        data, offsets = texts_to_buffers(segments)
        second_byte_offsets = np.minimum(offsets[:-1] + 1, offsets[1:] - 1)
        return (data[offsets[:-1]] == _SPACE) & self._opens_word[
            data[second_byte_offsets]
        ]


def _group_batch_slices(texts: pa.Array) -> Iterator[list[slice]]:
    """Yield groups of size-bounded slices, each group sharing one segment dictionary."""
    for group in iter_batch_slices(texts, _BYTES_PER_DICTIONARY):
        yield [
            slice(group.start + span.start, group.start + span.stop)
            for span in iter_batch_slices(texts[group], _BYTES_AT_ONCE)
        ]


def _dictionary_encode(batches: tuple[pa.Array, ...]) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct segments across all batches and each segment's dictionary index."""
    chunks = pa.chunked_array(batches).dictionary_encode().chunks or [
        batches[0].dictionary_encode()
    ]
    indices = np.concatenate([chunk.indices.to_numpy() for chunk in chunks])
    return chunks[-1].dictionary.cast(pa.large_string()), indices


def _gather(lists: pa.LargeListArray, rows: np.ndarray) -> pa.LargeListArray:
    """Select lists by index, replacing ``lists.take(rows)``, which is slow for many short lists."""
    bounds = lists.offsets.to_numpy()
    starts = bounds.take(rows)
    lengths = bounds[1:].take(rows) - starts
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(len(positions))
    return pa.LargeListArray.from_arrays(
        offsets, lists.values.to_numpy().take(positions)
    )


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return byte lengths by token ID, or None unless words are encoded independently."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition.get("added_tokens", [])
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "dropout",
        "unk_token",
    )
    is_splittable = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            t["lstrip"] or t["rstrip"] or " " in t["content"] for t in added_tokens
        )
    )
    if not is_splittable:
        return None
    ids, lengths = zip(
        *chain(
            ((token_id, len(token)) for token, token_id in model["vocab"].items()),
            ((token["id"], len(token["content"].encode())) for token in added_tokens),
        )
    )
    lengths_by_id = np.zeros(max(ids) + 1, np.int64)
    lengths_by_id[list(ids)] = lengths
    return lengths_by_id
