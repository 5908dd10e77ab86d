import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tillworks.llm.bpe import BytePairCodec
from tillworks.llm.queries import VOCABULARY


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the vocabulary files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def codec(vocabularies) -> BytePairCodec:
    return BytePairCodec.load(VOCABULARY, str(vocabularies))


@pytest.fixture(scope="session")
def tokenizer(vocabularies) -> Tokenizer:
    return Tokenizer.from_file(str(vocabularies / VOCABULARY))
