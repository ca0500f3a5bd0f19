"""Binary storage for a corpus's token ids, with random access to any token.

A store is a folder with `files` and a Parquet `manifest` that records each file's `start`, its
global token offset. A file contains the magic bytes `DAC1`, a 32-bit document count, a table of
document ids and lengths, and the token ids as directly addressable codes. Each task attempt writes
uniquely named files and only those in the manifest are read, so failed or retried tasks are safe.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, sequence, xxhash64
from tokenizers import Tokenizer, models, pre_tokenizers

from dealprism.files import ManagedFolder, get_qualified_uri
from dealprism.llm import addressable_codes, wordwise
from dealprism.llm.columns import text_or_empty
from dealprism.llm.offsets import with_offsets
from dealprism.llm.tasks import slice_by_bytes, lengths_to_offsets
from dealprism.operators.joins import join_skewed
from dealprism.scratch import materialize
from dealprism.session import add_library_to_worker_path, get_shuffle_partitions

_MAGIC = b"DAC1"
_FILE_HEADER = struct.Struct("<4sI")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("lacks_id", "?"), ("n_tokens", "<u4")])
_WRITTEN_FILES_SCHEMA = "file string, task long, number long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
# Positions are bucketed into chunks of this many tokens so an equi-join can match them to files.
_CHUNK_TOKENS = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """A token store in a folder shared by all executors, on a file system PyArrow supports."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        file_tokens: int = 1 << 21,
    ) -> None:
        """Tokenize each row's `text`, append `end_id`, and write in ascending `doc_id` order.

        Files roll over at the first batch boundary after `file_tokens` ids, so a document is never
        split. Null or empty text is stored as just `end_id`. Rows with a null `doc_id` sort first,
        and rows with duplicate ids are all kept in a deterministic order. Empty input produces a
        store with no token files. Other columns are ignored. Fails if the folder already exists.
        """
        add_library_to_worker_path(self.spark)
        encoder = _LazyEncoder(wordwise.read_tokenizer_file(tokenizer_file))
        encoder_bc = self.spark.sparkContext.broadcast(encoder)
        for path in (self.folder, f"{self.folder}/files"):
            ManagedFolder(self.spark, path)
        files_uri = self._files_uri()
        sort_keys = ["doc_id", xxhash64("text")]
        written_files = materialize(
            docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
            .repartitionByRange(get_shuffle_partitions(self.spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                lambda batches: _write_files(
                    files_uri, encoder_bc.value.encode(batches, end_id), file_tokens
                ),
                _WRITTEN_FILES_SCHEMA,
            )
        )
        manifest = with_offsets(
            written_files, "start", col("n_tokens"), ["task", "number"]
        )
        manifest.select("file", "start", "n_tokens").write.parquet(
            f"{self.folder}/manifest"
        )

    def manifest(self) -> DataFrame:
        """Return each `file` with its `start` and `n_tokens`."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Read each document's `doc_id`, `start`, `n_tokens`, `ids_crc32` and optionally `ids`.

        The checksum is computed over the ids as little-endian unsigned 32-bit integers.
        """
        add_library_to_worker_path(self.spark)
        files_uri = self._files_uri()
        schema = (
            f"{_DOCUMENTS_SCHEMA}, ids array<int>" if with_ids else _DOCUMENTS_SCHEMA
        )
        manifest = self.manifest().repartition(get_shuffle_partitions(self.spark))
        return manifest.mapInArrow(
            lambda batches: _read_documents(files_uri, batches, with_ids), schema
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return `position` and `token_id` for each row whose `position` is in range."""
        add_library_to_worker_path(self.spark)
        files_uri = self._files_uri()
        first_pos = col("start")
        last_pos = col("start") + col("n_tokens") - 1
        chunk_ids = sequence(
            floor(first_pos / _CHUNK_TOKENS), floor(last_pos / _CHUNK_TOKENS)
        )
        file_chunks = self.manifest().withColumn("stretch", explode(chunk_ids))
        position = col("position").cast("long")
        lookups = positions.select(
            position, floor(position / _CHUNK_TOKENS).alias("stretch")
        )
        return (
            join_skewed(lookups, file_chunks, "stretch")
            .filter(position.between(first_pos, last_pos))
            .sortWithinPartitions("position")
            .mapInArrow(
                lambda batches: _read_tokens(files_uri, batches),
                "position long, token_id long",
            )
        )

    def _files_uri(self) -> str:
        """Return the URI of `files`, mapping Hadoop's s3a scheme to s3 since tasks use PyArrow."""
        return get_qualified_uri(self.spark, f"{self.folder}/files").replace(
            "s3a://", "s3://", 1
        )


class _LazyEncoder:
    """A tokenizer wrapper that initializes lazily in the process that uses it."""

    def __init__(self, definition: bytes):
        self._definition = definition

    def encode(self, batches: Iterable[pa.RecordBatch], end_id: int) -> Iterator[tuple]:
        """Tokenize documents and yield batches of (document table, token ids)."""
        wordwise.set_tokenizer_threads(TaskContext.get().cpus())
        for batch in batches:
            row_offset = 0
            for texts in slice_by_bytes(batch["text"], wordwise.TEXT_SLICE_BYTES):
                doc_ids = batch["doc_id"][row_offset : row_offset + len(texts)]
                id_lists = self._ids_of(texts)
                offsets = id_lists.offsets.to_numpy()
                columns = [
                    doc_ids.fill_null(0),
                    doc_ids.is_null(),
                    np.diff(offsets) + 1,
                ]
                ids = np.insert(id_lists.values.to_numpy(), offsets[1:], end_id)
                yield np.rec.fromarrays(columns, _DOCUMENT_DTYPE), ids
                row_offset += len(texts)

    def _ids_of(self, texts: pa.Array) -> pa.ListArray:
        if not self._keeps_words_apart:
            return self._encode_whole(texts.to_pylist())
        words = wordwise.split_before_spaces(texts)
        return wordwise.concat_word_ids(words, self._memo(words.values))

    def _encode_whole(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            wordwise.encode_batch(self._tokenizer, texts), wordwise.ID_LIST_TYPE
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words as a few long texts for speed, then split the ids by byte offset."""
        text_starts = [
            i
            for i, word in enumerate(words)
            if i == 0 or word[0] != " " or words[i - 1][-1].isspace()
        ]
        texts = [
            "".join(words[start:end])
            for start, end in pairwise([*text_starts, len(words)])
        ]
        ids = self._encode_whole(texts).values
        token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, map(str.encode, words)), int)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, word_offsets), ids
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length by token id: one byte per character, or the UTF-8 length for added tokens."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, int)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return sizes

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> wordwise.WordCache:
        return wordwise.WordCache(self._encode_words)

    @cached_property
    def _keeps_words_apart(self) -> bool:
        """Whether this is plain byte-level BPE, which is lossless and splits at spaces after words."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and None not in map(model.token_to_id, pre_tokenizer.alphabet())
            and not any(
                token.lstrip or token.rstrip or " " in token.content
                for token in added_tokens
            )
        )


def _write_files(
    folder: str, batches: Iterable[tuple], file_tokens: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for file_index, (documents, ids) in enumerate(
        _group_into_files(batches, file_tokens)
    ):
        file_name = f"{partition_id:06d}-{file_index:05d}-{uuid4().hex}.dac"
        file_system, path = FileSystem.from_uri(f"{folder}/{file_name}")
        with file_system.open_output_stream(path) as file:
            file.write(_FILE_HEADER.pack(_MAGIC, len(documents)) + documents.tobytes())
            file.write(addressable_codes.encode(ids))
        entry = {
            "file": file_name,
            "task": partition_id,
            "number": file_index,
            "n_tokens": len(ids),
        }
        yield pa.RecordBatch.from_pylist([entry])


def _group_into_files(batches: Iterable[tuple], file_tokens: int) -> Iterator[tuple]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(len(ids) for _, ids in buffer) >= file_tokens:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _open_file(folder: str, file_name: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(f"{folder}/{file_name}")
    return file_system.open_input_file(path)


def _read_layout(file: pa.NativeFile) -> tuple[int, addressable_codes.AddressableCodes]:
    """Return the size in bytes of a file's document table and a reader for its token ids."""
    magic, num_documents = _FILE_HEADER.unpack(file.read_at(_FILE_HEADER.size, 0))
    if magic != _MAGIC:
        raise ValueError("not a file of token ids")
    table_size = num_documents * _DOCUMENT_DTYPE.itemsize
    return table_size, addressable_codes.AddressableCodes(
        file.read_at, _FILE_HEADER.size + table_size
    )


def _read_documents(
    folder: str, manifest: Iterable[pa.RecordBatch], with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for entry in (row for batch in manifest for row in batch.to_pylist()):
        with _open_file(folder, entry["file"]) as file:
            table_size, codes = _read_layout(file)
            documents = np.frombuffer(
                file.read_at(table_size, _FILE_HEADER.size), _DOCUMENT_DTYPE
            )
            ids = codes.read_all().astype("<u4", copy=False)
        offsets = lengths_to_offsets(documents["n_tokens"])
        columns = {
            "doc_id": pa.array(
                documents["doc_id"].copy(), mask=documents["lacks_id"].copy()
            ),
            "start": entry["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.view(np.int32)
            )
        yield pa.record_batch(columns)


def _read_tokens(
    folder: str, lookups: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in lookups:
        ids = []
        for file_name, rows in groupby(batch.to_pylist(), itemgetter("file")):
            with _open_file(folder, file_name) as file:
                _, codes = _read_layout(file)
                ids += [codes[row["position"] - row["start"]] for row in rows]
        yield batch.select(["position"]).append_column(
            "token_id", pa.array(ids, pa.int64())
        )
