"""Locating and reading the vocabulary files of pretrained tokenizers."""

import os
from pathlib import Path


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file, resolving a relative path against ``$TOKENIZER_DIR`` if it is set.

    Only the driver needs the file; tasks receive the bytes read here.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
