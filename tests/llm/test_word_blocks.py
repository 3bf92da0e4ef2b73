"""Texts split into numbered words as the pattern splits them whole."""

import random

import pytest

from panelspark.llm.word_blocks import WORDS, WordList

PIECES = ["a", "B7", "'s", "é", "!", " ", "\n", "\t", " ", "　", "\x1c", " b", "\n c", " \n"]
RANDOM = random.Random(4)


@pytest.mark.parametrize("texts", [["a\n \nb", "x \n", " \n a", "", " ", "\n", "a  b  c"],
                                   ["".join(RANDOM.choices(PIECES, k=RANDOM.randrange(12))) for _ in range(5000)]])
def test_words_equal_the_pattern(texts):
    words = WordList()
    places = [words.places(t).tolist() for t in texts]
    listed = list(words.number)
    assert [[listed[p] for p in found] for found in places] == [WORDS.findall(t) for t in texts]
