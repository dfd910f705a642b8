"""Load tokenizer settings and check whether the tokenizer supports chunked encoding."""

import json
import os
import re
from pathlib import Path

from tokenizers.pre_tokenizers import ByteLevel

from forumlake.llm.chunks import LETTERS

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PLAIN_WORD = re.compile(f" ?[{LETTERS}]+")
# A byte-level tokenizer maps printable bytes to themselves and all other bytes to code points starting at 256.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte) not in ByteLevel.alphabet()
]
_SYMBOL_BY_BYTE = [
    256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
    for byte in range(256)
]


def tokenizer_path(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def read_settings(path: str | Path) -> dict:
    """Load a tokenizer's JSON file with truncation and padding disabled. Executors do not need access to the file."""
    return json.loads(Path(path).read_bytes()) | {"truncation": None, "padding": None}


def is_plain_byte_level(settings: dict) -> bool:
    """Check for byte-level BPE with no normalizer, standard pre-tokenization, and only added tokens like <|end|>."""
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    added_tokens = settings["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        "merges" in model
        and not any(model.get(name) for name in unsupported_options)
        and settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            token["content"].isalpha() or re.search(r"[\s.,]", token["content"])
            for token in added_tokens
        )
    )


def vocabulary_size(settings: dict) -> int:
    """Return the highest token id plus one. A unigram model stores its vocabulary as a list indexed by id."""
    vocabulary = settings["model"]["vocab"]
    ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return 1 + max(*ids, *(token["id"] for token in settings["added_tokens"]))


def encode_plain_word(chunk: str) -> str | None:
    """Return the byte-level encoding of a single-word chunk (which needs no pre-tokenization), otherwise None."""
    return (
        chunk.encode().decode("latin-1").translate(_SYMBOL_BY_BYTE)
        if _PLAIN_WORD.fullmatch(chunk)
        else None
    )
