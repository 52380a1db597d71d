import hashlib

import pyarrow.parquet as pq
import pytest
import tiktoken

from bateia.llm import bpe
from tests.llm.corpus import documents


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
