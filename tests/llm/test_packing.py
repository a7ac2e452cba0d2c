import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from syntaxmill.llm import packing, queries
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, generate_text, table


def assemble_sequences(pieces, capacity):
    """Group pieces by sequence in offset order, asserting no gaps, overlaps or overflow."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


def expected_pieces(rows, tokenize, capacity):
    for doc_id, text, *_ in rows:
        token_ids = tokenize(text)
        for start in range(0, len(token_ids), capacity):
            piece = token_ids[start : start + capacity]
            yield doc_id, start, len(piece), len(token_ids), np.uint32(piece).tobytes()


def test_placement_minimizes_sum_of_squares():
    rng = random.Random(0)
    capacity = 12
    fill_levels = []
    packer = packing.SumOfSquaresPacker(capacity)

    def compute_cost(sequence_id, length):
        new_levels = [*fill_levels, 0]
        new_levels[sequence_id] += length
        return sum(
            n * n for level, n in Counter(new_levels).items() if 0 < level < capacity
        )

    for length in rng.choices([2, 3, 5, 7, 11, 12], k=300):
        candidates = [
            (n, level)
            for n, level in enumerate([*fill_levels, 0])
            if level + length <= capacity
        ]
        best = min((compute_cost(n, length), -level) for n, level in candidates)
        sequence_id, offset = packer.place(length)
        assert (sequence_id, offset) in candidates and (
            compute_cost(sequence_id, length),
            -offset,
        ) == best
        fill_levels[sequence_id : sequence_id + 1] = [offset + length]
    with pytest.raises(ValueError):
        packer.place(capacity + 1)


def test_packs_edge_case_rows_losslessly_regardless_of_partitioning(
    spark, ids_of, monkeypatch
):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_STREAM", 30)
    rows = EDGE_CASE_ROWS + [(n, generate_text(n, n % 50)) for n in range(20, 100)]
    packed_df, multi_partition_df = (
        packing.pack(table(spark, rows, n), queries.word_encoder(), 64) for n in (1, 5)
    )
    pieces = packed_df.collect()
    assert sort_rows(pieces) == sort_rows(multi_partition_df.collect())
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(
        expected_pieces(rows, ids_of, 64)
    )
    pieces_by_sequence = assemble_sequences(pieces, 64)
    for sequence in packing.build_sequences(packed_df, 64, pad_id=7).collect():
        sequence_pieces = pieces_by_sequence.pop(sequence.sequence_id)
        padding = np.uint32([7] * (64 - sum(sequence.lengths))).tobytes()
        assert (
            sequence.ids == b"".join(piece.ids for piece in sequence_pieces) + padding
        )
        assert sequence.doc_ids == [piece.doc_id for piece in sequence_pieces]
    assert not pieces_by_sequence


def test_empty_input(spark):
    assert packing.pack(table(spark, []), queries.word_encoder()).collect() == []


def test_query_has_low_padding_overhead(spark, folder, generated, ids_of):
    pieces = queries.packed_pieces(spark, folder).collect()
    expected = expected_pieces(generated, ids_of, 2048)
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(
        (doc_id, start, n, zlib.crc32(ids), total)
        for doc_id, start, n, total, ids in expected
    )
    assert sum(piece.length for piece in pieces) > 0.97 * 2048 * len(
        assemble_sequences(pieces, 2048)
    )
