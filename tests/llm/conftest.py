import pytest

from footfall.llm.vocabularies import Vocabulary


@pytest.fixture(scope="session", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request) -> Vocabulary:
    return Vocabulary.load(request.param)
