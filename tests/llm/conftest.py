import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def sample(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("Set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])
