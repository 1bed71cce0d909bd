"""Encoders against the libraries on characters that have a meaning of their own."""

import os

import numpy as np
import pytest

from eventide.llm import sentencepiece_codec, token_records


def model(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_added_tokens_in_texts():
    from tokenizers import Tokenizer

    path = model("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, "rb") as f:
        own = token_records.ByteLevelEncoder(f.read())
    # Made up: texts that spell out the end-of-text token.
    for text in ("one<|endoftext|>two", "<|endoftext|>", "a <|endoftext|> b\n\nc <|endoftext", "plain words"):
        assert np.frombuffer(own.encode(text), "<u2").tolist() == library.encode(text, add_special_tokens=False).ids
    assert 50256 in np.frombuffer(own.encode("one<|endoftext|>two"), "<u2")


def test_literal_blank_pieces():
    path = model("piece_bpe_32k.model")
    with open(path, "rb") as f:
        own = sentencepiece_codec.PieceMerger(f.read())
    rng = np.random.default_rng(2)
    texts = ["▁ ▁", "a▁ 9", "▁", "x▁▁ y\n▁ z", "bars ▁▂▃ ▁ ▁▁  end", *("".join(rng.choice(list("▁▁  a9\n"), 30)) for _ in range(300))]
    expected = [own.library.encode(t, add_bos=True, add_eos=True) for t in texts]
    assert [np.frombuffer(i, "<u4").tolist() for i in own.encode(texts)] == expected
