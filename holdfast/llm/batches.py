"""Helpers for processing Arrow batches with bounded memory per task."""

import ctypes
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyarrow import fs

Item = TypeVar("Item")

_WHITE_SPACE = re.compile(rb"\s")


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text, treating null as empty."""
    for text in texts:
        yield text.as_buffer().to_pybytes() if text.is_valid else b""


def chunk_text(text: bytes, chunk_size: int = 1 << 20) -> Iterator[bytes]:
    """Yield chunks of about ``chunk_size`` bytes, splitting only at ASCII whitespace."""
    start = 0
    while start < len(text):
        match = _WHITE_SPACE.search(text, start + chunk_size)
        end = match.start() if match else len(text)
        yield text[start:end]
        start = end


def batch_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], float], threshold: float
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total weight reaches ``threshold``.

    Unused memory is released after the last batch.
    """
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_fn(item)
        if batch_weight >= threshold:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS, since Spark keeps idle workers alive."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
