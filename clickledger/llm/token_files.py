"""Store token ids as flat binary shards with Elias-Fano encoded document boundaries.

A store is a directory containing ``shards``, one file per range of consecutive documents, and a
Parquet ``manifest`` with one row per shard. The shard layout is little-endian throughout:

    header       the fields of ``HEADER``, 32 bytes
    ids          the concatenated token ids, 2 bytes each or 4 for a large vocabulary
    boundaries   Elias-Fano: each document's start offset in ids, plus the final end offset
    doc_ids      Elias-Fano: each ``doc_id`` minus the first
    a line feed

Shards are written with Spark's text writer, which leaves the bytes unchanged. It appends the line
feed, names the files, supports every file system, and commits output only from successful tasks.
"""

from __future__ import annotations

import codecs
import struct
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickledger.llm.documents import (
    estimate_partition_count,
    select_texts_with_id,
    deduplicate_by_id,
)
from clickledger.llm.elias_fano import EliasFano
from clickledger.llm.ragged import Ragged, bounded_slices
from clickledger.llm.texts import BATCH_BYTES, limit_arrow_batches
from clickledger.llm.tokenizing import (
    BYTE_ALPHABET,
    CachingEncoder,
    TokenizerFile,
    WordRule,
)
from clickledger.operators.large_groups import with_running_totals
from clickledger.sources.tables import materialize

MAGIC = b"TOKENEF1"
# Fields: magic number, bytes per id, boundaries size in bytes, number of ids, first doc_id.
HEADER = "<8sIIQq"
TASK_BYTES = 64 << 20
DOCUMENTS_PER_READ = 2_048


@dataclass(frozen=True)
class Shard:
    """A single file in a token store. ``from_buffer`` also accepts a memory-mapped file."""

    ids: np.ndarray
    boundaries: EliasFano
    first_doc_id: int
    doc_id_offsets: EliasFano

    @classmethod
    def of(cls, doc_ids: np.ndarray, tokens: Ragged) -> Shard:
        """Build a shard from one or more documents sorted by ascending ``doc_id``."""
        offsets = EliasFano.encode((doc_ids - doc_ids[0]).view(np.uint64))
        return cls(
            tokens.values, EliasFano.encode(tokens.offsets), int(doc_ids[0]), offsets
        )

    @classmethod
    def from_buffer(cls, buffer: bytes | memoryview) -> Shard:
        """Open a shard without copying or decoding it."""
        magic, bytes_per_id, boundary_bytes, n_ids, first_doc_id = struct.unpack_from(
            HEADER, buffer
        )
        if magic != MAGIC:
            raise ValueError("not a token shard")
        ids = np.frombuffer(buffer, f"<u{bytes_per_id}", n_ids, struct.calcsize(HEADER))
        index = memoryview(buffer)[struct.calcsize(HEADER) + ids.nbytes :]
        offsets = EliasFano.from_buffer(index[boundary_bytes:])
        return cls(ids, EliasFano.from_buffer(index), first_doc_id, offsets)

    def to_bytes(self) -> bytes:
        """Serialize the shard, excluding the trailing line feed."""
        boundaries = self.boundaries.to_bytes()
        fields = (
            MAGIC,
            self.ids.itemsize,
            len(boundaries),
            len(self.ids),
            self.first_doc_id,
        )
        parts = (
            struct.pack(HEADER, *fields),
            self.ids,
            boundaries,
            self.doc_id_offsets.to_bytes(),
        )
        return b"".join(parts)

    def __len__(self) -> int:
        return len(self.doc_id_offsets)

    def documents(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``doc_id`` values and boundaries of documents ``start`` to ``stop - 1``."""
        doc_ids = self.doc_id_offsets.select(np.arange(start, stop)).view(np.int64)
        boundaries = self.boundaries.select(np.arange(start, stop + 1)).view(np.int64)
        return doc_ids + self.first_doc_id, boundaries

    def find(self, doc_id: int) -> np.ndarray:
        """Look up a document's token ids."""
        index = bisect_left(self.doc_id_offsets, doc_id - self.first_doc_id)
        if (
            index == len(self)
            or self.doc_id_offsets[index] != doc_id - self.first_doc_id
        ):
            raise KeyError(doc_id)
        return self.ids[self.boundaries[index] : self.boundaries[index + 1]]


@dataclass(frozen=True)
class TokenStore:
    """A directory written by ``write_token_store``."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one row per shard.

        Columns: ``file``, ``first_doc_id``, ``last_doc_id``, ``n_ids`` and ``ids_before``.
        """
        return self.spark.read.parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, ``n_tokens`` and ``ids`` (32-bit little-endian integers).

        ``first_doc_id`` identifies its shard, and ``offset`` is its start within that shard's ids.
        """
        schema = (
            "doc_id long, first_doc_id long, offset long, n_tokens long, ids binary"
        )
        return self._files().mapInArrow(_read_documents, schema)

    def with_start(self, documents: DataFrame) -> DataFrame:
        """Add ``start``, the document's global token offset in the store.

        This performs a join, so drop or hash ``ids`` first.
        """
        shards = self.manifest().select("first_doc_id", "ids_before")
        start = F.col("ids_before") + F.col("offset")
        return (
            documents.join(shards, "first_doc_id")
            .withColumn("start", start)
            .drop("ids_before")
        )

    def find(self, doc_id: int) -> np.ndarray:
        """Look up a document's token ids, reading only the shard whose range covers ``doc_id``."""
        in_range = F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
        entry = self.manifest().where(in_range).first()
        if entry is None:
            raise KeyError(doc_id)
        return Shard.from_buffer(self._files(entry["file"]).first()["content"]).find(
            doc_id
        )

    def write_manifest(self) -> None:
        """Write the shard manifest. It is written last, so a store without one is incomplete."""
        schema = "file string, first_doc_id long, last_doc_id long, n_ids long"
        shards = materialize(self._files().mapInArrow(_describe_shards, schema))
        totals = with_running_totals(
            shards, [], [F.col("first_doc_id")], {"ids": F.col("n_ids")}
        )
        ids_before = (F.col("running_ids") - F.col("n_ids")).alias("ids_before")
        totals.select(*shards.columns, ids_before).write.parquet(
            f"{self.path}/manifest"
        )

    def _files(self, file_name: str = "") -> DataFrame:
        files = self.spark.read.format("binaryFile").load(
            f"{self.path}/shards/{file_name}"
        )
        return files.select(F.col("_metadata.file_name").alias("file"), "content")


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 2,
    shard_ids: int = 1 << 22,
) -> TokenStore:
    """Tokenize all texts, append ``end_id`` to each, and write them in ascending ``doc_id`` order.

    ``path`` must not already contain a store. A shard is flushed once it reaches ``shard_ids`` ids,
    and documents are never split or truncated. Texts are shuffled once, to range-partition by id.

    Null or empty texts are encoded as just ``end_id``. Rows are deduplicated by ``doc_id``, keeping
    the maximum text. Rows with a null ``doc_id`` are dropped because they cannot be looked up.
    Other columns are ignored, and empty input produces an empty store.
    """
    file = TokenizerFile.read(tokenizer_path)
    rule = file.word_rule()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _build_shards(
            _encode_documents(batches, file, rule, end_id), shard_ids
        ):
            yield pa.record_batch(
                {"content": pa.array([shard.to_bytes()], pa.binary())}
            )

    limit_arrow_batches(docs.sparkSession)
    texts = select_texts_with_id(docs)
    partitioned = deduplicate_by_id(
        texts.repartitionByRange(estimate_partition_count(texts, TASK_BYTES), "doc_id")
    )
    (
        partitioned.sortWithinPartitions("doc_id")
        .mapInArrow(encode_partition, "content binary")
        .select(F.col("content").cast("string"))
        .write.options(maxRecordsPerFile=1, compression="none")
        .text(f"{path}/shards")
    )
    store = TokenStore(docs.sparkSession, path)
    store.write_manifest()
    return store


class _LibraryEncoder:
    """Encodes pieces with the ``tokenizers`` library."""

    def __init__(self, file: TokenizerFile) -> None:
        self._tokenizer = Tokenizer.from_str(file.content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode_strings(self, strings: list[str]) -> Ragged:
        encode = self._tokenizer.encode
        return _to_ragged_ids(
            encode(string, add_special_tokens=False).ids for string in strings
        )

    def encode_pre_tokens(self, pre_tokens: Ragged) -> Ragged:
        byte_chars, _ = codecs.charmap_decode(
            pre_tokens.values, "strict", BYTE_ALPHABET
        )
        tokenize = self._tokenizer.model.tokenize
        words = (
            byte_chars[start:end]
            for start, end in pairwise(pre_tokens.offsets.tolist())
        )
        return _to_ragged_ids([token.id for token in tokenize(word)] for word in words)


def _to_ragged_ids(rows: Iterable[list[int]]) -> Ragged:
    ids, offsets = [], [0]
    for row in rows:
        ids += row
        offsets.append(len(ids))
    return Ragged(np.array(ids, np.int32), np.array(offsets))


def _encode_documents(
    batches: Iterable[pa.RecordBatch],
    file: TokenizerFile,
    rule: WordRule | None,
    end_id: int,
) -> Iterator[tuple[np.ndarray, Ragged]]:
    """Yield ``doc_id`` values and their token ids in batches of bounded size."""
    base_encoder = _LibraryEncoder(file)
    id_dtype = "<u2" if max(end_id, base_encoder.largest_id) < 1 << 16 else "<u4"
    encoder = CachingEncoder(base_encoder, rule)
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy().copy()
        texts = Ragged.from_binary(batch["text"])
        for rows in bounded_slices(texts.offsets, BATCH_BYTES):
            tokens = encoder.encode(texts[rows])
            ids_with_eos = np.insert(
                tokens.values.astype(id_dtype), tokens.offsets[1:], end_id
            )
            yield doc_ids[rows], Ragged.from_sizes(ids_with_eos, tokens.sizes + 1)


def _build_shards(
    encoded: Iterable[tuple[np.ndarray, Ragged]], shard_ids: int
) -> Iterator[Shard]:
    doc_ids, tokens = [], []
    for batch_doc_ids, batch_tokens in encoded:
        doc_ids.append(batch_doc_ids)
        tokens.append(batch_tokens)
        if sum(len(part.values) for part in tokens) >= shard_ids:
            yield Shard.of(np.concatenate(doc_ids), Ragged.concat(tokens))
            doc_ids, tokens = [], []
    if doc_ids:
        yield Shard.of(np.concatenate(doc_ids), Ragged.concat(tokens))


def _open_shards(files: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Shard]]:
    for batch in files:
        for file_name, content in zip(batch["file"], batch["content"]):
            yield file_name.as_py(), Shard.from_buffer(memoryview(content.as_buffer()))


def _describe_shards(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_name, shard in _open_shards(files):
        entry = {
            "file": file_name,
            "first_doc_id": shard.first_doc_id,
            "last_doc_id": shard.first_doc_id + shard.doc_id_offsets[len(shard) - 1],
            "n_ids": len(shard.ids),
        }
        yield pa.RecordBatch.from_pylist([entry])


def _read_documents(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, shard in _open_shards(files):
        for start in range(0, len(shard), DOCUMENTS_PER_READ):
            doc_ids, bounds = shard.documents(
                start, min(start + DOCUMENTS_PER_READ, len(shard))
            )
            tokens = Ragged(
                shard.ids[bounds[0] : bounds[-1]].astype("<u4"), bounds - bounds[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "first_doc_id": np.full(len(doc_ids), shard.first_doc_id),
                    "offset": bounds[:-1],
                    "n_tokens": tokens.sizes,
                    "ids": tokens.to_binary(),
                }
            )
