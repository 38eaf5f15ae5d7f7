"""Tokenizer file loading. Files are read on the driver and sent to the executors, which need no local copy.

Token ids are stored as binary arrays of little-endian uint32, the layout that training data loaders memory-map.
"""

import base64
import os
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql.functions import octet_length

ID_TYPE = "<u4"
ID_BYTES = 4

# Pre-tokenization regex for byte-level BPE: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits for the per-worker token id cache: number of words, and characters per word. The cache is cleared when full.
REMEMBERED_WORDS = 1_000_000
MAX_CACHED_PIECE_LENGTH = 32


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (octet_length(ids) / ID_BYTES).cast("long")
