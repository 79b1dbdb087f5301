"""Tests for tokenization and harmonic bin packing."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from holdfast.llm import jobs, settings
from holdfast.llm.packing import (
    Piece,
    assemble_sequences,
    split_document,
    fill_sequences,
    pack_documents,
)
from holdfast.llm.tokens import Encoder, tokenizer_file
from tests.llm.support import edge_case_documents, read_fixture_rows, make_df
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return tokenizer_file(settings.TOKENIZER)


def encode_token_bytes(
    tokenizer: Tokenizer, text: str | None, suffix_ids: tuple = (2,)
) -> bytes:
    token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*token_ids, *suffix_ids], "<u4").tobytes()


def sequence_lengths(pieces: list) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
    return [sum(length for _, length in spans) for spans in sequences.values()]


def test_job_packs_every_token_once_with_little_padding(spark, small, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    pieces = jobs.packed_pieces(spark, small).collect()
    encoded_docs = {
        r["doc_id"]: encode_token_bytes(tokenizer, r["text"])
        for r in read_fixture_rows(small, "documents")
    }
    token_counts = Counter()
    for piece in sorted(pieces):
        token_bytes = encoded_docs[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(token_bytes) // 4,
        )
        token_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            token_bytes[4 * piece.start : 4 * token_counts[piece.doc_id]]
        )
    assert token_counts == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in encoded_docs.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 4096 and sum(lengths) >= 0.985 * 4096 * len(lengths)


@pytest.mark.parametrize("name", [settings.TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_on_random_text(name):
    tokenizer_json = Path(tokenizer_file(name)).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = Random(0)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0́ '.ΣİA7😀\0",
        "'s",
        "it",
        "It,",
        "É",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(2000)]
    for text, token_bytes in zip(
        texts, encoder.encode(map(str.encode, texts)), strict=True
    ):
        assert token_bytes == encode_token_bytes(tokenizer, text, ()), repr(text)


def test_size_class_determines_pieces_per_sequence():
    lengths = [51, 50, 26, 34, 33, 30, 100, 40, 20, 9]
    sequences = fill_sequences(
        (Piece(0, 0, length, length, b"") for length in lengths), 100
    )
    actual = [[piece.length for piece in sequence] for sequence in sequences]
    assert actual == [[51], [50, 34], [26, 33, 30], [100], [40, 20, 9]]


@pytest.mark.parametrize(
    ("tokens", "max_waste", "lengths"),
    [
        (99, 0.02, [99]),
        (70, 0.02, [50, 20]),
        (170, 0.02, [100, 50, 20]),
        (151, 0.5, [100, 51]),
    ],
)
def test_splits_document_only_when_too_long_or_over_max_waste(
    tokens, max_waste, lengths
):
    assert [
        p.length for p in split_document(1, bytes(4 * tokens), 100, max_waste)
    ] == lengths


def test_packs_edge_case_rows_losslessly_across_partitions(odd, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    token_counts = Counter()
    rows = pack_documents(odd.repartition(3), vocabulary).collect()
    assert max(sequence_lengths(rows)) <= 4096
    encoded_docs = [
        (doc_id, encode_token_bytes(tokenizer, text))
        for doc_id, text, *_ in edge_case_documents()
    ]
    for row in rows:
        token_counts[row.doc_id] += row.length
        candidates = [
            token_bytes for doc_id, token_bytes in encoded_docs if doc_id == row.doc_id
        ]
        assert any(
            token_bytes.startswith(row.token_ids, 4 * row.start)
            for token_bytes in candidates
        )
    assert token_counts == sum(
        (
            Counter({doc_id: len(token_bytes) // 4})
            for doc_id, token_bytes in encoded_docs
        ),
        Counter(),
    )


def test_sequences_are_padded_and_independent_of_row_order(spark, vocabulary):
    docs = [(1, "a b c"), (2, "d e"), (3, None)]
    tokenizer = Tokenizer.from_file(vocabulary)
    expected_bytes = b"".join(encode_token_bytes(tokenizer, text) for _, text in docs)
    for rows in (docs, docs[::-1]):
        pieces = pack_documents(make_df(spark, rows).coalesce(1), vocabulary, 12)
        sequences = collect_sorted_rows(assemble_sequences(pieces, 12, pad_id=7))
        assert sequences == [(0, expected_bytes + b"\7\0\0\0" * 4, 8, [0, 4, 7])]


def test_empty_input_returns_no_pieces(nothing, vocabulary):
    assert pack_documents(nothing, vocabulary).count() == 0
