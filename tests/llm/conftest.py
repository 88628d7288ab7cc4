import pytest
from tokenizers import Tokenizer

from tickgrid.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tickgrid.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module", params=[BYTE_VOCABULARY, WORD_VOCABULARY])
def vocabulary(request) -> Vocabulary:
    return Vocabulary.load(request.param)


@pytest.fixture(scope="module")
def library(vocabulary) -> Tokenizer:
    """Return the reference Hugging Face tokenizer that the operators must match."""
    return Tokenizer.from_str(vocabulary.definition)
