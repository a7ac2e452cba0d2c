import os
from functools import cache

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from syntaxmill.llm import queries
from syntaxmill.llm.encoding import get_tokenizer_path


@pytest.fixture(scope="session")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def generated(folder):
    """The generated documents as `(doc_id, text, lang, source)` tuples."""
    columns = ["doc_id", "text", "lang", "source"]
    return list(
        zip(
            *pq.read_table(f"{folder}/documents.parquet", columns=columns)
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder that calls the tokenizer directly and appends the end token ID."""
    encode = Tokenizer.from_file(get_tokenizer_path(queries.VOCABULARY)).encode
    return cache(
        lambda text: [*encode(text or "", add_special_tokens=False).ids, queries.END_ID]
    )
