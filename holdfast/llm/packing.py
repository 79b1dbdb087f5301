"""Harmonic bin packing of tokenised documents into fixed-capacity sequences.

A piece is in size class ``k`` when ``k`` such pieces fit in a sequence and ``k + 1`` do not. Each
class fills its own sequences with exactly ``k`` pieces (Lee and Lee, 1985). This needs no sort by
length and no coordination between workers: each task packs its own partition, without a shuffle.
"""

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm.batches import batch_by_weight, iter_utf8_bytes
from holdfast.llm.tokens import ID_TYPE, Encoder

PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("token_ids", pa.binary()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)

# Low bits of a sequence id reserved for the per-task counter. The high bits hold the partition id.
_SEQUENCE_BITS = 33
_TOKENS_PER_BATCH = 1_000_000


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    eos_id: int = 2,
    max_waste: float = 0.02,
) -> DataFrame:
    """Tokenise and pack documents, returning one ``PIECE_SCHEMA`` row per piece.

    Each document's tokens end with ``eos_id``. A piece stores ``length`` tokens beginning at
    ``start`` as little-endian 32-bit ``token_ids``, and is placed at ``offset`` in its sequence.
    A document is split only if it exceeds ``capacity`` or would leave more than the fraction
    ``max_waste`` of its slot empty. At 0.5, documents that fit in a sequence are never split.

    Null or empty text yields only the EOS token. Null ids are preserved, and rows are not
    deduplicated. Empty input yields no rows, and other columns are ignored. Each partition is
    sorted by id and text, so a retried task produces the same sequences.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    # Safe to broadcast: the tokenizer file does not grow with the corpus.
    tokenizer_config = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        # Disable tokenizer threading because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_config.value)
            encoded = encoder.encode(iter_utf8_bytes(batch["text"]))
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                yield from split_document(doc_id, ids + eos_bytes, capacity, max_waste)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        rows = _assign_offsets(fill_sequences(iter_pieces(batches), capacity), first_id)
        for chunk in batch_by_weight(rows, lambda row: row[2] + 16, _TOKENS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=PIECE_SCHEMA)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    )
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return sorted_texts.mapInArrow(pack_partition, from_arrow_schema(PIECE_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Build a training row per sequence: padded ``token_ids``, ``length`` and piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.rpad(token_ids, capacity * ID_TYPE.itemsize, padding).alias("token_ids"),
        "length",
        F.col("pieces.offset").alias("offsets"),
    )


def split_document(
    doc_id: int | None, token_ids: bytes, capacity: int, max_waste: float
) -> Iterator[Piece]:
    """Split a document into pieces, using the next smaller slot if waste exceeds ``max_waste``."""
    doc_tokens = len(token_ids) // ID_TYPE.itemsize
    start = 0
    while start < doc_tokens:
        length = min(doc_tokens - start, capacity)
        size_class = capacity // length
        if length < (1 - max_waste) * (capacity // size_class):
            length = capacity // (size_class + 1)
        ids = token_ids[start * ID_TYPE.itemsize : (start + length) * ID_TYPE.itemsize]
        yield Piece(doc_id, start, length, doc_tokens, ids)
        start += length


def fill_sequences(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Group pieces by size class, emitting a sequence whenever class ``k`` has ``k`` pieces.

    At most one sequence per class is open, and there are under ``2 * sqrt(capacity)`` classes.
    Leftover pieces are packed first-fit, starting with the class of the longest pieces.
    """
    open_sequences: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_sequences[size_class].append(piece)
        if len(open_sequences[size_class]) == size_class:
            yield open_sequences.pop(size_class)

    mixed_sequences, free_space = [], []
    for size_class in sorted(open_sequences):
        for piece in open_sequences[size_class]:
            index = next(
                (i for i, free in enumerate(free_space) if free >= piece.length),
                len(free_space),
            )
            if index == len(free_space):
                mixed_sequences.append([])
                free_space.append(capacity)
            mixed_sequences[index].append(piece)
            free_space[index] -= piece.length
    yield from mixed_sequences


def _assign_offsets(sequences: Iterable[list[Piece]], first_id: int) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for piece in sequence:
            yield (*piece, sequence_id, offset)
            offset += piece.length
