"""Encode text as little-endian uint32 token ids using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from holdfast.llm.batches import batch_by_weight, concat_ranges, chunk_text

ID_TYPE = np.dtype("<u4")

_BYTES_PER_BATCH = 1 << 25
_WORDS_PER_CALL = 500
_PUNCTUATION = ".,"

# A flat array of token ids, plus each word's start offset and length within it.
_Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same ids as running the tokenizer on the full text, without special tokens.

    A tokenizer that splits on whitespace and discards it encodes words independently of context. In
    that case each distinct word in a batch is encoded once, which is several times faster. The
    tokenizer is probed for this behaviour, as well as for case folding and punctuation splitting.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        probe = b" One\ttwo,  3 's\r\n\x0b\x0c.four\n"
        self._by_word = self._whole(probe) == sum(map(self._whole, probe.split()), [])
        self._folds = self._whole(b"The END, Mr. Smith.") == self._whole(
            b"the end , mr . smith ."
        )
        if self._by_word:
            # Words never contain a newline, so it can delimit words that are encoded together.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            self._word_end = self._tokenizer.token_to_id("\n")

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """Return the packed token ids of each UTF-8 text."""
        if not self._by_word:
            return (np.array(self._whole(text), ID_TYPE).tobytes() for text in texts)
        chunks = (
            (idx, chunk)
            for idx, text in enumerate(texts)
            for chunk in chunk_text(text or b" ")
        )
        encoded = (
            (idx, ids)
            for batch in batch_by_weight(
                chunks, lambda item: len(item[1]), _BYTES_PER_BATCH
            )
            for (idx, _), ids in zip(
                batch, self._word_by_word([chunk for _, chunk in batch])
            )
        )
        return (
            b"".join(ids for _, ids in group)
            for _, group in groupby(encoded, itemgetter(0))
        )

    def _whole(self, text: bytes) -> list[int]:
        texts = [text.decode(errors="replace")]
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids

    def _word_by_word(self, texts: Sequence[bytes]) -> Iterator[bytes]:
        indices, bounds, words = _dictionary_encode_words(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        ids, starts, lengths = (
            self._spellings(words) if self._folds else self._distinct(words)
        )
        for word_indices in np.split(indices, bounds[1:-1]):
            yield ids.take(
                concat_ranges(starts.take(word_indices), lengths.take(word_indices))
            ).tobytes()

    def _spellings(self, words: pa.Array) -> _Encoded:
        """Encode like ``_distinct``, reusing one encoding across "Word", "word" and "word."."""
        # An uppercase letter may normalise to a letter plus a combining mark, which would attach to
        # the punctuation after it.
        is_foldable = pc.match_substring_regex(
            words, rf"^\pL*\p{{Ll}}[{_PUNCTUATION}]?$"
        )
        folded = pc.ascii_lower(words)
        for mark in _PUNCTUATION:
            folded = pc.replace_substring(folded, mark, f" {mark}")
        indices, bounds, parts = _dictionary_encode_words(
            pc.if_else(is_foldable, folded, words)
        )
        ids, starts, lengths = self._distinct(parts)
        offsets = np.cumsum(np.append(0, lengths[indices]))[bounds]
        return (
            ids.take(concat_ranges(starts[indices], lengths[indices])),
            offsets[:-1],
            np.diff(offsets),
        )

    def _distinct(self, words: pa.Array) -> _Encoded:
        encoded_batches = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words.slice(start, _WORDS_PER_CALL).view(pa.binary()).to_numpy(False)
            )
            encoded_batches.append(
                np.array(self._whole(b"\n".join([*batch, b""])), ID_TYPE)
            )
        ids = np.concatenate(encoded_batches)
        ends = np.flatnonzero(ids == self._word_end)
        lengths = np.diff(ends, prepend=-1) - 1
        return ids, ends - lengths, lengths


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into words; return dictionary indices, per-text offsets and distinct words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(word_lists.flatten())
    return encoded.indices.to_numpy(), word_lists.offsets.to_numpy(), encoded.dictionary
