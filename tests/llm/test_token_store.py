import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from syntaxmill.llm import perfect_hash, queries, token_store
from syntaxmill.llm.encoding import LATIN_LETTERS, Encoder, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table

EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "'s",
    "'",
    ".",
    "!?",
    "́",
    "Σ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_STRINGS)
    | st.text(LATIN_LETTERS, max_size=6)
    | st.text(max_size=2)
)


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def encoder():
    return queries.word_encoder()


@given(st.lists(st.none() | TEXTS.map("".join), min_size=1, max_size=4))
@settings(deadline=None, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == [ids_of(text) for text in texts]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("byte_bpe_50k.json")
    text = "Two  Words\n"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_texts(Encoder(path, 9), [text, None]) == [[*expected, 9], [9]]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 100, 100_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = np.arange(n_keys) * 3 - 150
    content = perfect_hash.build(keys, keys * 7)
    index = perfect_hash.PerfectHashFile(pa.BufferReader(content), keys.dtype)
    assert sorted(index.slots(keys)) == list(range(n_keys))
    matched_keys, entries = index.find(np.arange(-200, 3 * n_keys))
    assert (
        matched_keys.tolist() == keys.tolist()
        and entries.tolist() == (keys * 7).tolist()
    )
    assert len(content) < 13 * n_keys + 200


def test_point_lookup_in_large_index_uses_few_small_reads():
    keys, read_sizes = np.arange(500_000), []
    content = perfect_hash.build(keys, keys)

    class CountingFile:
        def read_at(self, n_bytes, start):
            read_sizes.append(n_bytes)
            return content[start : start + n_bytes]

    index = perfect_hash.PerfectHashFile(CountingFile(), keys.dtype)
    for key in keys[::5000]:
        assert index.find(np.int64([key]))[1].tolist() == [key]
    assert len(read_sizes) < 4 * 100 and max(read_sizes) <= perfect_hash.BYTES_PER_SEEK


@pytest.mark.parametrize("end_id, id_type", [(1, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip(spark, tmp_path, ids_of, end_id, id_type):
    rows = (
        EDGE_CASE_ROWS
        + [(n, generate_text(n, n)) for n in range(20, 60)]
        + [(20, None)]
    )
    texts = {row[0]: row[1] for row in rows if row[0] is not None}
    texts |= {
        10: min(generate_text(3, 60), generate_text(4, 60)),
        20: generate_text(20, 20),
    }
    expected = {
        doc_id: [*ids_of(texts[doc_id])[:-1], end_id] for doc_id in sorted(texts)
    }
    encoder = Encoder(get_tokenizer_path(queries.VOCABULARY), end_id)
    token_store.write_store(table(spark, rows), encoder, str(tmp_path))

    stored_tokens = np.concatenate(
        [np.fromfile(file, id_type) for file in sorted(tmp_path.glob("shards/*"))]
    )
    assert stored_tokens.tolist() == [
        token for ids in expected.values() for token in ids
    ]
    store = token_store.load_store(spark, str(tmp_path))
    assert {doc_id: store.get(doc_id).tolist() for doc_id in expected} == expected
    assert store.get(11) is None
    lookup_keys_df = table(
        spark, [(key,) for key in (None, 11, 7, 7, 30, 32, 33, 2**63 - 1)]
    )
    fetched = token_store.fetch(lookup_keys_df, store).collect()
    assert sorted(row.doc_id for row in fetched) == [7, 30, 32, 33, 2**63 - 1]
    for doc_id, start, n_tokens, ids in fetched:
        assert np.frombuffer(ids, "<u4").tolist() == expected[doc_id]
        assert stored_tokens[start : start + n_tokens].tolist() == expected[doc_id]


def test_empty_input(spark, tmp_path, encoder):
    store = token_store.write_store(table(spark, []), encoder, str(tmp_path))
    assert store.get(1) is None
    assert token_store.fetch(table(spark, EDGE_CASE_ROWS), store).collect() == []


def test_query_reads_every_document_back(spark, folder, generated, ids_of):
    expected, start = [], 0
    for doc_id, text, *_ in sorted(generated):
        token_ids = np.uint32(ids_of(text))
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert (
        sorted(map(tuple, queries.stored_token_ids(spark, folder).collect()))
        == expected
    )
