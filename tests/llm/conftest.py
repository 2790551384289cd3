import random

import pytest

SYLLABLES = "an be co du el fi ga ho in ju ka lo mi no or pa qu re so tu".split()


def prose(seed: int, words: int) -> str:
    """Invented text with sentences and lines; equal seeds give equal texts."""
    rng = random.Random(seed)
    parts = []
    for _ in range(words):
        word = "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4)))
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [16, 2, 2, 1])[0])
    return "".join(parts).strip()


@pytest.fixture(scope="session")
def make_text():
    return prose
