"""Byte-level BPE from a rank file, producing the same token ids as tiktoken.

The file is serialised once as a sentencepiece model and broadcast; its size depends only on the
vocabulary. Encoding and decoding are then narrow transformations, with no shuffle.
"""

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.arrays import Ragged, iter_text_slices
from branchwise.llm.piece_model import PieceEncoder, parse_ranks, serialise_model
from branchwise.llm.pre_tokens import SPLIT_PATTERN
from branchwise.llm.workers import prepare_session, sanitised_text

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

_encoder = lru_cache(maxsize=2)(PieceEncoder)


@dataclass(frozen=True)
class RankTokenizer:
    """Encodes texts and decodes token ids row by row, without special tokens.

    All rows are preserved, regardless of id or duplicates, and empty input gives empty output.
    Other columns pass through, except that an existing column with the output name is overwritten.
    """

    model: Broadcast
    pattern: str

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "RankTokenizer":
        """Load a ``.tiktoken`` file, defaulting to the multilingual one in ``TOKENIZER_DIR``."""
        prepare_session(spark)
        rank_file = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        )
        model = serialise_model(parse_ranks(rank_file.read_bytes()))
        return cls(spark.sparkContext.broadcast(model), pattern)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` into ``ids`` without truncation; null or empty text gives no ids."""

        @F.arrow_udf("array<int>")
        def encode_batch(texts: pa.Array) -> pa.Array:
            chunks = (Ragged.of_bytes(texts[rows]) for rows in iter_text_slices(texts))
            return pa.concat_arrays(
                [self._encoder().encode(chunk).as_lists() for chunk in chunks]
            )

        return docs.withColumn("ids", encode_batch(sanitised_text()))

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids`` into a binary ``decoded`` column, which may end mid-character.

        Null or empty arrays decode to empty bytes. Unknown and null ids are skipped.
        """

        @F.arrow_udf("binary")
        def decode_batch(ids: pa.Array) -> pa.Array:
            return (
                self._encoder()
                .decode(Ragged.of_lists(ids))
                .as_binary()
                .cast(pa.binary())
            )

        return encoded.withColumn("decoded", decode_batch("ids"))

    def _encoder(self) -> PieceEncoder:
        """Return the per-process encoder, whose cache is reused across tasks."""
        return _encoder(self.model.value, self.pattern)
