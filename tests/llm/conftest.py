import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_file():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def generated_texts(tiny_tables) -> dict[int, str]:
    table = pq.read_table(f"{tiny_tables}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))
