import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lastro.llm import queries
from lastro.llm.packing import assemble_sequences, pack_pieces, pack_by_sum_of_squares
from lastro.llm.tokenizing import FragmentEncoder, tokenize_into_pieces
from tests.llm.support import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, get_data_folder, table

TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer():
    bpe_tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    bpe_tokenizer.encode_special_tokens = True
    return bpe_tokenizer


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def count_sequences(pieces: list, capacity: int) -> int:
    """Return the number of sequences, asserting that none has a gap, overlap or overflow."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id] <= capacity - piece.length
        end_offsets[piece.sequence_id] += piece.length
    return len(end_offsets)


def test_fragment_encoding_matches_full_text_encoding(tokenizer, monkeypatch):
    monkeypatch.setattr("lastro.llm.tokenizing._MAX_REMEMBERED_BYTES", 10_000)
    rng = random.Random(0)
    substrings = [
        *"aZé9.'!-_中😀   \n\n\t\r\0\x1c\x85\xa0 ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(substrings, k=n % 40)) for n in range(6000)]
    encoder = FragmentEncoder(tokenizer.to_str())
    for start in range(0, len(texts), 2000):
        token_ids, offsets = encoder.encode(pa.array(texts)[start : start + 2000])
        encoded = [
            text_tokens.tolist() for text_tokens in np.split(token_ids, offsets[1:-1])
        ]
        assert encoded == [
            encode_text(tokenizer, text) for text in texts[start : start + 2000]
        ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(
            make_corpus_df(spark), get_tokenizer_path("word_bpe_49k.json"), 8, 2
        )


def test_each_placement_minimizes_sum_of_squares():
    def compute_sum_of_squares(gaps: list[int], sequence_id: int, length: int) -> int:
        updated_gaps = [gap - length * (n == sequence_id) for n, gap in enumerate(gaps)]
        return sum(
            count**2 for gap, count in Counter(updated_gaps).items() if 0 < gap < 20
        )

    lengths, gaps = random.Random(0).choices(range(1, 21), k=300), []
    for length, sequence_id, offset in zip(
        lengths, *pack_by_sum_of_squares(lengths, 20)
    ):
        candidates = [n for n, gap in enumerate(gaps) if gap >= length]
        if not candidates:
            candidates, gaps = [len(gaps)], [*gaps, 20]
        assert sequence_id in candidates and offset == 20 - gaps[sequence_id]
        assert compute_sum_of_squares(gaps, sequence_id, length) == min(
            compute_sum_of_squares(gaps, n, length) for n in candidates
        )
        gaps[sequence_id] -= length
    with pytest.raises(ValueError, match="fits no sequence"):
        pack_by_sum_of_squares([21], 20)


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer):
    rows = [
        (1, " a" * 63),
        (2, " a" * 64),
        *((n, generate_text(n, n)) for n in range(3, 60)),
        *make_edge_case_rows(),
    ]
    pieces_df = tokenize_into_pieces(
        make_corpus_df(spark, *rows), get_tokenizer_path(TOKENIZER_FILE), 64, 2
    )
    packed_df = pack_pieces(pieces_df, 64, lane_pieces=1000)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    packed_rows = packed_df.collect()
    assert count_sequences(packed_rows, 64) == len(sequences)

    expected = []
    for doc_id, text in rows:
        token_ids = np.array([*encode_text(tokenizer, text), 2], "<u4")
        starts = [0, *range((len(token_ids) - 1) % 64 + 1, len(token_ids), 64)]
        pieces = enumerate(zip(starts, np.split(token_ids, starts[1:])))
        expected += [
            (doc_id, n, start, piece_tokens.tobytes())
            for n, (start, piece_tokens) in pieces
        ]
    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][4 * p.offset :][: 4 * p.length],
        )
        for p in packed_rows
    ]
    assert Counter(actual) == Counter(expected)


def test_packing_with_ties_and_column_collisions_is_independent_of_partitioning(spark):
    schema = "doc_id bigint, piece int, length bigint, lane string, row string, offset string"
    pieces_df = table(
        spark, schema, *((n, 0, 1 + n % 3, "x", "y", "z") for n in range(90))
    )
    packed_df = pack_pieces(pieces_df, 6, lane_pieces=50)
    assert packed_df.columns == [*pieces_df.columns[:-1], "sequence_id", "offset"]
    assert_same_rows(
        pack_pieces(pieces_df.repartition(7), 6, lane_pieces=50), packed_df
    )


def test_empty_corpus_produces_no_pieces(spark):
    assert queries.build_packing_plan(make_corpus_df(spark)).isEmpty()


def test_sample_corpus_sequence_count_is_near_lower_bound(spark, tokenizer):
    data_dir = get_data_folder("sf0.01")
    documents = queries.read_table(spark, data_dir).select("doc_id", "text").collect()
    tokens_by_doc_id = {
        doc_id: np.array([*encode_text(tokenizer, text), 2], "<u4")
        for doc_id, text in documents
    }
    pieces = queries.packed_sequences(spark, data_dir).collect()
    n_tokens = sum(map(len, tokens_by_doc_id.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert all(
        p.ids_crc32 == zlib.crc32(tokens_by_doc_id[p.doc_id][p.start :][: p.length])
        for p in pieces
    )
    assert count_sequences(pieces, 1024) < 1.01 * n_tokens / 1024
