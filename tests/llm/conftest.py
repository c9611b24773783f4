import pytest
from tokenizers import Tokenizer

from classmill.llm.queries import PACKING_TOKENIZER
from classmill.llm.tokenizing import ByteLevelTokenizer, tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture
def odd_docs(spark):
    """Return documents with null, empty and very long texts, null and duplicate keys, and conflicting column names."""
    return documents(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [], clashing=True)


@pytest.fixture(scope="session")
def tokenizer():
    return ByteLevelTokenizer(tokenizer_path(PACKING_TOKENIZER))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that computes reference token IDs directly with the `tokenizers` library."""
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
