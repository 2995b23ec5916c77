"""Which strings count as random; all keys here are made up and open nothing."""

import os

import pytest

from transitflow.llm import secrets


@pytest.fixture(scope="module")
def encoding():
    return secrets.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def found(text, encoding):
    return [(kind, text[a:b]) for a, b, kind in secrets.find_secrets(text, encoding, 1.8)]


def test_keys_of_letters_only_are_random(encoding):
    key = "kXqZbVtRmNwPsLdGhJyF"
    assert found(f"{key} {key}42", encoding) == [("random", key), ("random", f"{key}42")]
    names = "getElementsByClassName donaudampfschifffahrt some-long-page-name-of-words-12 2024-03-01-17-45-00-0001"
    assert found(names, encoding) == []
    assert secrets.KNOWN.fullmatch("a" * 5000 + "1a") is None


def test_keys_beside_other_secrets_are_found(encoding):
    access, digest, key = "AKIA" + "Z7Q2M4X8" * 2, "0123456789abcdef" * 2, "q9Zx7LmP2vT8wKr4Yb6Nc3Hd"
    assert found(f"{access}/{key}", encoding) == [("access", access), ("random", f"/{key}")]
    assert found(f"{key}_{digest}", encoding) == [("random", f"{key}_"), ("hex", digest)]
    assert found(f"AKIAZ7{key}", encoding) == [("random", f"AKIAZ7{key}")]
