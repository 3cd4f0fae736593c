"""Broadcast a tokenizer file to the executors and cache encoded pre-tokens in each worker.

Byte-level BPE first splits a text into pre-tokens (roughly: words with their leading space, numbers
and runs of punctuation) and never merges across them. A few pre-tokens make up most of a corpus, so
each worker encodes a pre-token with the tokenizer library once and caches the result.
"""

import json
import os
import re
import string
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from branchwise.llm.arrays import ByteReader, Ragged, lengths_to_offsets
from branchwise.llm.words import WHITE_SPACE, build_class_table, classify_bytes
from branchwise.llm.workers import prepare_session

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A worker's cache is cleared once it exceeds this many entries. Long pre-tokens are not cached.
CACHE_ENTRIES = 600_000
CACHED_BYTES = 64

_SPACE, _LETTER, _DIGIT, _APOSTROPHE, _NON_ASCII, _MARK = range(6)
_BYTE_CLASSES = build_class_table(
    WHITE_SPACE,
    string.ascii_letters.encode(),
    string.digits.encode(),
    b"'",
    bytes(range(128, 256)),
)
_WIDE_SPACES = [
    chr(code).encode() for code in range(0x80, 0x3001) if chr(code).isspace()
]


def _always_splits(left: int, right: int) -> bool:
    """Return whether these adjacent byte classes mark a pre-token boundary in any context."""
    if left in (_SPACE, right):
        return False
    if _NON_ASCII in (left, right) or left == _APOSTROPHE:
        return right == _SPACE
    return (left, right) != (_MARK, _APOSTROPHE)


_SPLIT_TABLE = bytes(_always_splits(*divmod(pair, 8)) for pair in range(256))


def get_default_tokenizer_path() -> str:
    """Return the path of the 50k byte-level BPE file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Encodes texts without added special tokens, truncation or padding."""

    size: int

    def __init__(self) -> None:
        self._cache: dict[bytes, bytes] = {}

    def pre_tokens(self, texts: Ragged) -> Ragged:
        """Split texts into independently encodable segments. The default leaves them unsplit."""
        return texts

    def encode(self, texts: Ragged) -> Ragged:
        """Return the 32-bit token ids of each text."""
        segments = self.pre_tokens(texts)
        ids = self.encode_parts(segments.as_binary())
        return Ragged(
            ids.values, ids.bounds[np.searchsorted(segments.bounds, texts.bounds)]
        )

    def encode_parts(self, segments: pa.Array) -> Ragged:
        """Return the token ids of each segment, using the cache where possible."""
        if len(self._cache) > CACHE_ENTRIES:
            self._cache.clear()
        dict_encoded = segments.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._cache.get, distinct))
        if cache_misses := [i for i, ids in enumerate(packed) if ids is None]:
            encoded_misses = self._ask_library(
                [distinct[i].decode() for i in cache_misses]
            )
            for i, ids in zip(cache_misses, encoded_misses.rows(), strict=True):
                packed[i] = ids.tobytes()
                if len(distinct[i]) <= CACHED_BYTES:
                    self._cache[distinct[i]] = packed[i]
        ids = Ragged.of_bytes(
            pa.array(packed, pa.large_binary()).take(dict_encoded.indices)
        )
        return Ragged(ids.values.view(np.int32), ids.bounds // 4)

    def _ask_library(self, texts: list[str]) -> Ragged:
        raise NotImplementedError


class SentencePieceEncoder(Encoder):
    """Encoder for any SentencePiece ``.model`` file."""

    def __init__(self, content: bytes) -> None:
        super().__init__()
        self._model = SentencePieceProcessor(model_proto=content)
        self.size = self._model.get_piece_size()

    def _ask_library(self, texts: list[str]) -> Ragged:
        ids = self._model.encode(texts, num_threads=1)
        return Ragged.of_lists(pa.array(ids, pa.list_(pa.int32())))


class JsonEncoder(Encoder):
    """Encoder for any Hugging Face tokenizers ``.json`` file."""

    def __init__(self, content: bytes) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()

    def _ask_library(self, texts: list[str]) -> Ragged:
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )
        return Ragged(np.array(encoding.ids, np.int32), lengths_to_offsets(counts))


class ByteLevelEncoder(JsonEncoder):
    """Lossless byte-level BPE encoder that uses the standard pre-tokenization pattern."""

    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        added = self._tokenizer.get_added_tokens_decoder()
        self.specials = {
            token_id: token.content.encode() for token_id, token in added.items()
        }

    def pre_tokens(self, texts: Ragged) -> Ragged:
        """Split where two adjacent bytes guarantee a boundary. The tokenizer splits the rest."""
        classes = classify_bytes(texts.values, _BYTE_CLASSES)
        is_boundary = np.ones(len(classes) + 1, bool)
        pairs = classes[:-1] * 8 + classes[1:]
        is_boundary[1:-1] = classify_bytes(pairs, _SPLIT_TABLE).view(bool)
        # Non-ASCII whitespace forms a single run with the ASCII whitespace that follows it.
        ambiguous = np.flatnonzero(pairs == _NON_ASCII * 8 + _SPACE) + 1
        reader = ByteReader(texts.values)
        for space in _WIDE_SPACES:
            preceding_bytes = reader.read(
                np.maximum(ambiguous - len(space), 0), len(space)
            )
            is_boundary[
                ambiguous[preceding_bytes == int.from_bytes(space, "little")]
            ] = False
        for special_token in self.specials.values():
            for match in re.finditer(re.escape(special_token), texts.values.data):
                is_boundary[match.start() + 1 : match.end()] = False
        is_boundary[texts.bounds] = True
        return Ragged(texts.values, np.flatnonzero(is_boundary))

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids to bytes, skipping unknown and null ids."""
        in_vocab = (ids.values >= 0) & (ids.values < self.size)
        indices = np.where(in_vocab, ids.values, self.size).astype(np.int32)
        decoded = Ragged.of_bytes(self._spellings.take(indices))
        return Ragged(decoded.values, decoded.bounds[ids.bounds])

    @cached_property
    def inside_character(self) -> np.ndarray:
        """Boolean mask, by token id, of the tokens that start with a UTF-8 continuation byte."""
        return np.array(
            [b"\x80" <= token[:1] < b"\xc0" for token in self._spellings.to_pylist()]
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        # The vocabulary maps printable bytes to themselves and others to code points after U+00FF.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        unicode_to_byte = dict(enumerate(remapped_bytes, 256))
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self.size + 1)
        )
        token_bytes = [
            self.specials.get(token_id)
            or token.translate(unicode_to_byte).encode("latin-1")
            for token_id, token in enumerate(tokens)
        ]
        return pa.array(token_bytes, pa.large_binary())


def _is_plain_byte_level(content: bytes) -> bool:
    spec = json.loads(content)
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or spec.get("normalizer"))
        and not any(map(model.get, model_options))
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )


@lru_cache(maxsize=2)
def _load(content: bytes, suffix: str) -> Encoder:
    if suffix == ".model":
        return SentencePieceEncoder(content)
    return (
        ByteLevelEncoder(content)
        if _is_plain_byte_level(content)
        else JsonEncoder(content)
    )


class Vocabulary:
    """A tokenizer file, broadcast so that it only needs to exist on the driver."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        prepare_session(spark)
        file = Path(path or get_default_tokenizer_path())
        self._content = spark.sparkContext.broadcast(file.read_bytes())
        self._suffix = file.suffix

    def encoder(self) -> Encoder:
        """Return the current process's encoder, whose cache persists across tasks."""
        return _load(self._content.value, self._suffix)
