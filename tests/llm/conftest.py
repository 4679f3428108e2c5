import pytest
from tokenizers import Tokenizer

from tidemill.llm.jobs import BYTE_BPE_FILE, resolve_tokenizer_path


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def bpe_path():
    return resolve_tokenizer_path(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def plain_ids(bpe_path):
    """Return a reference encoder that tokenizes the full text directly with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(str(bpe_path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
