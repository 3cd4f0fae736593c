"""Store token ids as fixed-length sequences in Arrow stream files, for zero-copy random access.

A token folder contains two files for each ``doc_id`` range partition:

* ``<name>.tokens.arrows``: the documents' token ids, concatenated and packed into sequences. The
  columns ``input_ids``, ``attention_mask`` and ``document_start`` are fixed-size lists. Only a
  file's last sequence is padded. All batches but the last have the same size in bytes, so the
  offset of any sequence can be computed.
* ``<name>.documents.arrows``: ``doc_id`` and ``n_tokens`` of these documents, in order.

The Parquet table ``manifest`` lists the files in order. Every task attempt uses a unique file name
and Spark commits the manifest last, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyarrow import parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.arrays import Ragged, lengths_to_offsets, slice_batches
from branchwise.llm.vocabulary import Vocabulary
from branchwise.llm.workers import Batches, select_id_and_text, map_batches
from branchwise.operators.ordered import global_sort, with_running_aggregates
from branchwise.scratch import spool
from branchwise.sources import files

BATCH_TOKENS = 1 << 19
# Bytes of text to encode per batch. Each distinct pre-token in a batch costs one cache lookup.
ENCODED_BYTES = 4 << 20

_FILE_COLUMNS = (
    "part long, name string, n_documents long, n_tokens long, n_sequences long, "
    "batch_sequences long, header_bytes long, batch_bytes long"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    eos_id: int,
    tokenizer: str | None = None,
    sequence_length: int = 2048,
) -> None:
    """Tokenize each text in full, append ``eos_id``, and write in ascending ``doc_id`` order.

    ``folder`` must be new, and on a file system that all executors can access through Arrow. Token
    ids use 16 bits if the vocabulary allows, otherwise 32. Every row is a document: a null or empty
    text yields only ``eos_id``, a null ``doc_id`` sorts last, and ties are broken by text hash.
    Other columns are ignored, and empty input produces a folder that reads back as no rows.
    """
    spark = docs.sparkSession
    folder = files.qualified(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    vocabulary = Vocabulary(spark, tokenizer)

    def write_partition(batches: Batches) -> Batches:
        batches = slice_batches(batches, ENCODED_BYTES)
        if (first_batch := next(batches, None)) is None:
            return
        encoder = vocabulary.encoder()
        partition_id = TaskContext.get().partitionId()
        id_dtype = np.uint16 if max(encoder.size - 1, eos_id) < 1 << 16 else np.uint32
        with _PartWriter(folder, partition_id, sequence_length, id_dtype) as writer:
            for batch in chain([first_batch], batches):
                ids = encoder.encode(Ragged.of_bytes(batch["text"]))
                with_eos = np.insert(ids.values, ids.bounds[1:], eos_id)
                writer.add(
                    batch["doc_id"],
                    Ragged(with_eos, lengths_to_offsets(ids.lengths + 1)),
                )
        yield pa.RecordBatch.from_pylist([writer.entry])

    sorted_docs = global_sort(
        select_id_and_text(docs), F.asc_nulls_last("doc_id"), F.xxhash64("text")
    )
    entries = spool(map_batches(sorted_docs, write_partition, _FILE_COLUMNS))
    running_totals = with_running_aggregates(
        entries, [], ["part"], {"start": "n_tokens"}
    )
    manifest = running_totals.withColumn("start", F.col("start") - F.col("n_tokens"))
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids`` and global token offset ``start``."""
    folder = files.qualified(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_documents(f"{folder}/{entry['name']}", entry["start"])

    manifest = spark.read.parquet(f"{folder}/manifest").select("name", "start")
    entries = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    return map_batches(
        entries, read_partition, "doc_id long, start long, ids array<int>"
    )


class TokenSequenceReader:
    """Random access to a token folder's sequences by index, for data loaders without Spark.

    On a mounted file system, the arrays are zero-copy views of the memory-mapped file.
    """

    def __init__(self, folder: str) -> None:
        filesystem, path = _resolve_filesystem(folder)
        self._folder = folder
        manifest = pq.read_table(f"{path}/manifest", filesystem=filesystem).sort_by(
            "part"
        )
        self._files = manifest.to_pylist()
        self._bounds = lengths_to_offsets(manifest["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        if not 0 <= index < len(self):
            raise IndexError(index)
        file_index = np.searchsorted(self._bounds, index, "right") - 1
        entry = self._files[file_index]
        batch_index, row = divmod(
            int(index - self._bounds[file_index]), entry["batch_sequences"]
        )
        with _open(f"{self._folder}/{entry['name']}.tokens.arrows") as source:
            schema = pa.ipc.read_schema(pa.ipc.read_message(source))
            source.seek(entry["header_bytes"] + batch_index * entry["batch_bytes"])
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
        return {name: batch[name][row].values for name in schema.names}


class _PartWriter:
    """Streams documents to a partition's two files, buffering less than one batch of token ids."""

    def __init__(self, folder: str, part: int, length: int, id_dtype: type) -> None:
        filesystem, path = _resolve_filesystem(folder)
        filesystem.create_dir(path)
        name = f"{part:06d}-{uuid.uuid4().hex}"
        self._length = length
        self._batch_tokens = max(BATCH_TOKENS // length, 1) * length
        self._ids = np.zeros(0, id_dtype)
        self._firsts = np.zeros(0, bool)
        kinds = ("tokens", "documents")
        self._sinks = [
            filesystem.open_output_stream(f"{path}/{name}.{kind}.arrows")
            for kind in kinds
        ]
        schema = self._sequences(0).schema
        self._tokens = pa.ipc.new_stream(self._sinks[0], schema)
        index_schema = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})
        self._index = pa.ipc.new_stream(self._sinks[1], index_schema)
        self.entry = {
            "part": part,
            "name": name,
            "n_documents": 0,
            "n_tokens": 0,
            "n_sequences": 0,
            "batch_sequences": self._batch_tokens // length,
            "header_bytes": schema.serialize().size,
            "batch_bytes": 0,
        }

    def __enter__(self) -> "_PartWriter":
        return self

    def __exit__(self, *exc_info: object) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        for stream in (self._tokens, self._index, *self._sinks):
            stream.close()

    def add(self, doc_ids: pa.Array, ids: Ragged) -> None:
        self._index.write_batch(
            pa.record_batch({"doc_id": doc_ids, "n_tokens": ids.lengths})
        )
        self.entry["n_documents"] += len(doc_ids)
        is_document_start = np.zeros(len(ids.values), bool)
        is_document_start[ids.bounds[:-1]] = True
        self._ids = np.concatenate([self._ids, ids.values.astype(self._ids.dtype)])
        self._firsts = np.concatenate([self._firsts, is_document_start])
        while len(self._ids) >= self._batch_tokens:
            self._write(self._batch_tokens)

    def _write(self, n_tokens: int) -> None:
        batch = self._sequences(n_tokens)
        self._tokens.write_batch(batch)
        if not self.entry["n_tokens"]:
            self.entry["batch_bytes"] = (
                self._sinks[0].tell() - self.entry["header_bytes"]
            )
        self.entry["n_tokens"] += n_tokens
        self.entry["n_sequences"] += len(batch)
        self._ids, self._firsts = self._ids[n_tokens:], self._firsts[n_tokens:]

    def _sequences(self, n_tokens: int) -> pa.RecordBatch:
        def pad_and_split(values: np.ndarray) -> pa.Array:
            padded = np.pad(values[:n_tokens], (0, -n_tokens % self._length))
            return pa.FixedSizeListArray.from_arrays(pa.array(padded), self._length)

        columns = [
            pad_and_split(self._ids),
            pad_and_split(np.ones(n_tokens, bool)),
            pad_and_split(self._firsts),
        ]
        return pa.record_batch(
            columns, ["input_ids", "attention_mask", "document_start"]
        )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, colon, path = uri.partition(":")
    if scheme == "file" or not colon:
        return fs.LocalFileSystem(), path or uri
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else filesystem.open_input_file(path)


def _read_documents(stem: str, start: int) -> Iterator[pa.RecordBatch]:
    with _open(f"{stem}.tokens.arrows") as tokens, _open(
        f"{stem}.documents.arrows"
    ) as index:
        sequences = pa.ipc.open_stream(tokens)
        buffered_ids = np.zeros(0, np.int32)
        for documents in pa.ipc.open_stream(index):
            offsets = lengths_to_offsets(documents["n_tokens"].to_numpy())
            chunks = [buffered_ids]
            while sum(map(len, chunks)) < offsets[-1]:
                chunks.append(
                    sequences.read_next_batch()["input_ids"].flatten().to_numpy()
                )
            ids, buffered_ids = np.split(
                np.concatenate(chunks, dtype=np.int32), [offsets[-1]]
            )
            columns = [
                documents["doc_id"],
                start + offsets[:-1],
                Ragged(ids, offsets).as_lists(),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "ids"])
            start += len(ids)
