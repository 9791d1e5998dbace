"""Picklable tokenizers that process Arrow batches inside Spark tasks."""

import hashlib
import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tuneloom.defaults import UNKNOWN_ID
from tuneloom.functions.text import WHITESPACE
from tuneloom.models.lists import list_lengths, parent_indices, to_lists
from tuneloom.runtime import files
from tuneloom.runtime.session import (
    MAX_MODEL_BYTES,
    MAX_VOCABULARY_PIECES,
    require_within_limit,
    size_limit,
)

# Characters per call to the `tokenizers` library. Limits memory use, which is about 100 bytes per token.
_CHUNK_CHARS = 1 << 20
_CACHE_BYTES = 16 << 20

_EncodeFn = Callable[[list[str]], Iterable[list[int]]]


def collect_vocabulary(vocab: DataFrame) -> pa.Table:
    """Collect a vocabulary table to the driver, ordered by `token_id`."""
    table = (
        vocab.orderBy("token_id")
        .limit(size_limit(vocab.sparkSession, MAX_VOCABULARY_PIECES) + 1)
        .toArrow()
    )
    require_within_limit(
        vocab.sparkSession, MAX_VOCABULARY_PIECES, len(table), "the vocabulary"
    )
    return table


class Tokenizer(ABC):
    """Tokenizer interface used by the jobs. Subclass it to add a custom tokenizer; instances must be picklable."""

    def __init__(
        self, ids: Mapping[str, int], special_ids: Collection[int], definition: str
    ):
        self.ids = dict(ids)
        self.special_ids = sorted(special_ids)
        #: Hash of the definition, which lets restartable jobs detect tokenizer changes.
        self.fingerprint = hashlib.sha256(definition.encode()).hexdigest()

    @abstractmethod
    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each non-null text as token ids, without truncating or adding tokens."""

    @abstractmethod
    def encode_with_starts(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the same ids as `encode`, plus each token's start offset in code points."""

    @abstractmethod
    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list to text, skipping special and unknown ids. A null list decodes to an empty string."""


class VocabularyTokenizer(Tokenizer):
    """Greedy left-to-right tokenizer that always takes the longest exactly matching piece.

    Unmatched code points map to `unknown_id`. Special pieces are matched like any other.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        special_ids: Collection[int] = (),
        unknown_id: int = UNKNOWN_ID,
    ):
        super().__init__(
            ids,
            special_ids,
            repr((sorted(ids.items()), sorted(special_ids), unknown_id)),
        )
        # Pieces are identified by their index in `ids`; one extra index represents an unmatched code point.
        self._places = {piece: index for index, piece in enumerate(ids)}
        self._id_at = np.array([*ids.values(), unknown_id], np.int64)
        self._width_at = np.array([*map(len, ids), 1], np.int64)
        self._longest_from = {piece[:2]: len(piece) for piece in sorted(ids, key=len)}
        # For each pair of adjacent UTF-8 bytes, whether there is always a token boundary between them.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        piece_byte_pairs = {
            pair for piece in map(str.encode, ids) for pair in zip(piece, piece[1:])
        }
        self._separable[
            [left for left, _ in piece_byte_pairs],
            [right for _, right in piece_byte_pairs],
        ] = False
        self._cache = _FragmentCache()

    @classmethod
    def from_table(
        cls, vocab: DataFrame, unknown_id: int = UNKNOWN_ID
    ) -> "VocabularyTokenizer":
        """Build a tokenizer from a table with `token_id`, `piece` and `is_special` columns."""
        table = collect_vocabulary(vocab)
        ids = dict(zip(table["piece"].to_pylist(), table["token_id"].to_pylist()))
        return cls(
            ids, table["token_id"].filter(table["is_special"]).to_pylist(), unknown_id
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        piece_indices, lengths = _encode_by_fragment(
            texts, self._separable, partial(map, self._match), self._cache
        )
        return to_lists(self._id_at[piece_indices], lengths)

    def encode_with_starts(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        piece_indices, lengths = _encode_by_fragment(
            texts, self._separable, partial(map, self._match), self._cache
        )
        batch_offsets = np.append(0, np.cumsum(self._width_at[piece_indices]))
        starts = batch_offsets[:-1] - np.repeat(
            batch_offsets[np.cumsum(lengths) - lengths], lengths
        )
        return to_lists(self._id_at[piece_indices], lengths), to_lists(
            starts.astype(np.int32), lengths
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        non_special_mask = ~np.isin(self._id_at[:-1], self.special_ids)
        piece_indices = pc.index_in(
            ids.flatten(), pa.array(self._id_at[:-1][non_special_mask])
        )
        pieces = (
            pa.array(self.ids, pa.string())
            .filter(non_special_mask)
            .take(piece_indices)
            .fill_null("")
        )
        return pc.binary_join(to_lists(pieces, list_lengths(ids)), "")

    def _match(self, text: str) -> list[int]:
        piece_indices, start = [], 0
        while start < len(text):
            end = min(
                start + self._longest_from.get(text[start : start + 2], 1), len(text)
            )
            while end > start + 1 and text[start:end] not in self._places:
                end -= 1
            piece_indices.append(self._places.get(text[start:end], len(self._places)))
            start = end
        return piece_indices


class FileTokenizer(Tokenizer):
    """A tokenizer defined by a `tokenizers` library JSON file, as published with most chat models.

    `markers` are added as special tokens, for files that do not already define the chat template's markers.
    """

    def __init__(self, definition: str, markers: Sequence[str] = ()):
        import tokenizers

        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.add_special_tokens(list(markers))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        definition = self._tokenizer.to_str()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        special_ids = [
            token_id for token_id, token in added_tokens.items() if token.special
        ]
        super().__init__(self._tokenizer.get_vocab(), special_ids, definition)
        self._separable = np.zeros((256, 256), bool)
        if _splits_before_spaces(json.loads(definition)):
            self._separable[:, ord(" ")] = True
            self._separable[
                [character.encode()[-1] for character in WHITESPACE], ord(" ")
            ] = False
        self._cache = _FragmentCache()

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, markers: Sequence[str] = ()
    ) -> "FileTokenizer":
        require_within_limit(
            spark,
            MAX_MODEL_BYTES,
            files.file_size(spark, path),
            f"the tokenizer file {path}",
        )
        return cls(spark.read.text(path, wholetext=True).first()[0], markers)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        def encode_fragments(fragments: list[str]) -> Iterator[list[int]]:
            for chunk in _chunk_texts(fragments):
                yield from (
                    enc.ids
                    for enc in self._tokenizer.encode_batch_fast(
                        chunk, add_special_tokens=False
                    )
                )

        return to_lists(
            *_encode_by_fragment(texts, self._separable, encode_fragments, self._cache)
        )

    def encode_with_starts(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        ids, starts = [], []
        for chunk in _chunk_texts(texts.to_pylist()):
            for enc in self._tokenizer.encode_batch(chunk, add_special_tokens=False):
                ids.append(np.array(enc.ids, np.int64))
                starts.append(np.array([start for start, _ in enc.offsets], np.int32))
        return pa.array(ids, pa.list_(pa.int64())), pa.array(
            starts, pa.list_(pa.int32())
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().to_numpy()
        in_vocab = np.isin(flat_ids, list(self.ids.values()))
        id_lists = to_lists(
            flat_ids[in_vocab],
            np.bincount(parent_indices(ids)[in_vocab], minlength=len(ids)),
        )
        return pa.array(
            self._tokenizer.decode_batch(
                id_lists.to_pylist(), skip_special_tokens=True
            ),
            pa.string(),
        )


class _FragmentCache:
    """Caches tokenized fragments up to `_CACHE_BYTES`, without eviction, to avoid re-encoding common words."""

    def __init__(self):
        schema = pa.schema(
            {"fragment": pa.large_string(), "tokens": pa.list_(pa.int64())}
        )
        self.known = pa.RecordBatch.from_pylist([], schema)

    def tokens_of(
        self, fragments: pa.DictionaryArray, encode: _EncodeFn
    ) -> pa.ListArray:
        cache, distinct = self.known, fragments.dictionary
        hits = cache.filter(pc.is_in(cache["fragment"], distinct))
        misses = distinct.filter(pc.invert(pc.is_in(distinct, hits["fragment"])))
        new = pa.record_batch(
            [misses, pa.array(encode(misses.to_pylist()), cache["tokens"].type)],
            schema=cache.schema,
        )
        if cache.nbytes + new.nbytes <= _CACHE_BYTES:
            self.known = pa.concat_batches([cache, new])
        lookup = pa.concat_batches([hits, new])
        return (
            lookup["tokens"]
            .take(pc.index_in(distinct, lookup["fragment"]))
            .take(fragments.indices)
        )


def _encode_by_fragment(
    texts: pa.Array, separable: np.ndarray, encode: _EncodeFn, cache: _FragmentCache
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize a batch, returning a flat array of tokens and the token count of each text.

    Texts are split between `separable` bytes, roughly at word boundaries. Since words repeat, fragments
    are deduplicated before calling `encode`; the remaining work is vectorized.
    """
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = separable.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    fragments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )

    tokens = cache.tokens_of(fragments.dictionary_encode(), encode)
    return tokens.values.to_numpy(), np.diff(
        tokens.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
    )


def _splits_before_spaces(definition: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, which always splits before a space that follows a word."""
    config = definition["pre_tokenizer"] or {}
    is_plain = (
        config.get("type") == "ByteLevel"
        and config.get("use_regex", True)
        and not config["add_prefix_space"]
    )
    spans_spaces = any(
        " " in token["content"] or token["rstrip"]
        for token in definition["added_tokens"]
    )
    return is_plain and not spans_spaces and definition["normalizer"] is None


def _chunk_texts(texts: list[str]) -> Iterator[list[str]]:
    chunk, n_chars = [], 0
    for text in texts:
        chunk.append(text)
        n_chars += len(text)
        if n_chars >= _CHUNK_CHARS:
            yield chunk
            chunk, n_chars = [], 0
    yield chunk
