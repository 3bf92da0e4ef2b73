"""The encoder that remembers words gives what the tokenizer gives for whole texts."""

import random

import pytest

from panelspark.llm.encoding import TextEncoder
from panelspark.llm.tables import tokenizer_file

PARTS = ["a", "é", "É", " ", "  ", "\n", "\n\n", "\t", " ", "　", " ", "\x85", ".", ",", "'s", "'", "!?", "1",
         "23", "×", "÷", "́", "̸", "=", "\x01", "\0", "\x1c", "中", "😀", "Σ", "ς", "İ", "don't", "<|endoftext|>",
         "\r\n", ";", "..."]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("remembered", [1_000_000, 50])
def test_equals_the_tokenizer(name, remembered):
    drawn = random.Random(3)  # made-up texts of awkward characters
    texts = ["".join(drawn.choices(PARTS, k=drawn.randint(0, 25))) for _ in range(5000)]
    encoder = TextEncoder(tokenizer_file(name), remembered)
    expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [i.tolist() for n in range(0, 5000, 500) for i in encoder.encode(texts[n:n + 500])] == expected
    assert encoder.encode([]) == [] and [len(i) for i in encoder.encode(["", ""])] == [0, 0]
