"""Helpers for locating and reading public tokenizer files.

The files are read on the driver and shipped to the executors from there.
"""

import base64
import os
from pathlib import Path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MULTILINGUAL_PIECES = "byte_bpe_multi_50k.tiktoken"

# Letters whose category, case and normalization are stable across Unicode versions.
LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def read_pieces(rank_file: str) -> list[bytes]:
    """Read the token byte strings from a vocabulary file in tiktoken format."""
    lines = Path(rank_file).read_bytes().splitlines()
    return [
        piece for line in lines if line and (piece := base64.b64decode(line.split()[0]))
    ]


def _build_byte_symbols() -> str:
    """Build the byte-level alphabet: visible bytes map to themselves, others to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    )


_BYTE_SYMBOLS = _build_byte_symbols()


def to_byte_level(text: str) -> str:
    """Encode ``text`` in the alphabet used by byte-level vocabularies."""
    return text.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
