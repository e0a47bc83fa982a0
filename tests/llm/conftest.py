import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ratewright.llm.queries import TOKENIZER_FILE
from ratewright.llm.tokens import TokenEncoder
from ratewright.operators import salting
from tests.llm.support import NO_BROADCAST_CONFIG
from tests.support import session_settings


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def encoder():
    return TokenEncoder(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate a large dataset by disabling auto-broadcast joins and treating keys with a few dozen rows as hot."""
    monkeypatch.setattr(salting, "SAMPLE_FRACTION", 0.5)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 20)
    with session_settings(spark, NO_BROADCAST_CONFIG):
        yield
