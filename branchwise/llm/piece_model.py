"""Run a byte-level BPE rank file by serialising it directly as a sentencepiece model.

Both tokenizers repeatedly merge the leftmost adjacent pair that forms the best-ranked token, so the
conversion needs no training or merge list: every token becomes a piece whose score is its negated
rank. Pieces are text, so each byte is mapped to a distinct character, and the model's input
normalisation is disabled.
"""

import base64
import codecs
import struct
from collections.abc import Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from branchwise.llm.arrays import Ragged, lengths_to_offsets
from branchwise.llm.pre_tokens import SPLIT_PATTERN, split
from branchwise.llm.vocabulary import Encoder

# Scores are float32, which represents integers exactly up to this value.
MAX_RANK = 1 << 24

# Byte b maps to U+0100 + b. None of these letters is whitespace or special to sentencepiece.
_ALPHABET = "".join(map(chr, range(0x100, 0x200)))
_INVERSE_ALPHABET = codecs.charmap_build(_ALPHABET)

# Field numbers and enum values from sentencepiece's protobuf model schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_UNKNOWN = 2
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse and validate a ``.tiktoken`` file, which has one base64 token and its rank per line."""
    lines = filter(None, map(bytes.split, content.splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    ranks.pop(b"", None)
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(
            f"a byte-level vocabulary needs every byte, and lacks {missing[0]:#04x}"
        )
    if len({rank for rank in ranks.values() if 0 <= rank <= MAX_RANK}) < len(ranks):
        raise ValueError(f"ranks must all differ, and lie between 0 and {MAX_RANK}")
    return ranks


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a ``.model`` file: the tokens in rank order, then an unused ``<unk>`` piece."""
    pieces = [
        _encode_protobuf_message(
            {_PIECE_TEXT: to_piece(token).encode(), _PIECE_SCORE: -float(ranks[token])}
        )
        for token in sorted(ranks, key=ranks.get)
    ]
    pieces.append(
        _encode_protobuf_message({_PIECE_TEXT: b"<unk>", _PIECE_TYPE: _UNKNOWN})
    )
    trainer = _encode_protobuf_message({_MODEL_TYPE: _BPE})
    disabled_options = dict.fromkeys(
        [_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES], 0
    )
    normalizer = _encode_protobuf_message({_NAME: b"identity", **disabled_options})
    encoded_pieces = b"".join(
        _encode_protobuf_message({_PIECES: piece}) for piece in pieces
    )
    return encoded_pieces + _encode_protobuf_message(
        {_TRAINER: trainer, _NORMALIZER: normalizer}
    )


def to_piece(content: bytes) -> str:
    return codecs.charmap_decode(content, "strict", _ALPHABET)[0]


def from_piece(piece: str) -> bytes:
    return codecs.charmap_encode(piece, "strict", _INVERSE_ALPHABET)[0]


class PieceEncoder(Encoder):
    """Encodes each match of ``pattern`` independently, using ranks as token ids."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN) -> None:
        super().__init__()
        self._model = SentencePieceProcessor(model_proto=model)
        self._splitter = Split(Regex(pattern), "removed", invert=True)
        self._is_usual = pattern == SPLIT_PATTERN
        piece_ids = list(range(self._model.get_piece_size() - 1))
        pieces = self._model.id_to_piece(piece_ids)
        self._numbers = dict(zip(pieces, piece_ids, strict=True))
        self._ranks = -np.array(self._model.get_score(piece_ids)).astype(np.int32)
        self.size = int(self._ranks[-1]) + 1
        token_bytes = np.full(self.size + 1, b"", object)
        token_bytes[self._ranks] = np.array(list(map(from_piece, pieces)), object)
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def pre_tokens(self, texts: Ragged) -> Ragged:
        """Return the default pattern's matches (mostly cache hits), or whole texts otherwise."""
        return split(texts) if self._is_usual else texts

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids to bytes, skipping unknown and null ids."""
        in_range = (ids.values >= 0) & (ids.values < self.size)
        indices = np.where(in_range, ids.values, self.size).astype(np.int32)
        decoded = Ragged.of_bytes(self._spellings.take(indices))
        return Ragged(decoded.values, decoded.bounds[ids.bounds])

    def _ask_library(self, texts: list[str]) -> Ragged:
        if self._is_usual:
            return self._merged(texts)
        matches = list(map(self._splitter.pre_tokenize_str, texts))
        ids = self._merged([match for match, _ in chain.from_iterable(matches)])
        return Ragged(
            ids.values, ids.bounds[lengths_to_offsets(list(map(len, matches)))]
        )

    def _merged(self, pre_tokens: list[str]) -> Ragged:
        words = [to_piece(pre_token.encode()) for pre_token in pre_tokens]
        # A pre-token found in the vocabulary stays a single token, even if no merges produce it.
        merged = [
            [self._numbers[word]] if word in self._numbers else piece_ids
            for word, piece_ids in zip(
                words, self._model.encode(words, num_threads=1), strict=True
            )
        ]
        piece_ids, offsets = Ragged.of_lists(pa.array(merged, pa.list_(pa.int32())))
        return Ragged(self._ranks[piece_ids], offsets)


def _encode_protobuf_message(fields: Mapping[int, bytes | float | int]) -> bytes:
    """Encode a mapping of field numbers to values in the protobuf wire format."""
    encoded = []
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            encoded += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            encoded += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            encoded += [_encode_varint(field_number << 3), _encode_varint(value)]
    return b"".join(encoded)


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 0x80)
    return (
        bytes([low_bits | 0x80]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )
