import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from syntaxmill.llm import arrays, tables
from syntaxmill.llm.components import connected_components
from syntaxmill.llm.files import create_output_folder
from tests.llm.corpus import split_words

TEXTS = st.lists(st.none() | st.text("ab é\t\n\x0b\x0c\r\x1c\x85\xa0"), min_size=1)


@given(TEXTS, st.integers(1, 600))
@settings(deadline=None)
def test_split_words_on_sliced_batches_matches_reference(texts, n_bytes):
    actual = []
    for batch in arrays.slice_batches_by_bytes(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], n_bytes
    ):
        vocabulary, codes, lengths = arrays.split_words(batch["text"])
        actual += [
            list(words)
            for words in np.split(vocabulary[codes], np.cumsum(lengths)[:-1])
        ]
    assert actual == [split_words(text) for text in texts]


def test_pack_unpack_round_trip():
    input_arrays = [
        np.uint64([0, 2**64 - 1]),
        np.float64([]),
        np.arange(9)[::2],
        np.ones(3, bool),
    ]
    for original, unpacked in zip(
        input_arrays, arrays.unpack(arrays.pack(*input_arrays)), strict=True
    ):
        assert (
            original.dtype == unpacked.dtype and original.tolist() == unpacked.tolist()
        )


def test_connected_components_of_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(99)]
        + [(100, n) for n in range(101, 200)]
        + [(201, 200)]
    )
    labels = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    assert sorted(row.node for row in labels) == list(range(202))
    assert len({row.label for row in labels}) == 3
    assert all(row.node // 100 == row.label // 100 for row in labels)


def test_broadcasts_only_within_size_threshold(spark, monkeypatch):
    def get_join_plan():
        joined = spark.range(10).join(tables.broadcast_if_small(spark.range(100)), "id")
        return joined._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_join_plan()


def test_rejects_non_empty_output_folder_without_modifying_it(spark, tmp_path):
    (tmp_path / "kept").write_text("x")
    with pytest.raises(FileExistsError):
        create_output_folder(spark, str(tmp_path))
    assert (tmp_path / "kept").read_text() == "x"
