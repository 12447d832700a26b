"""Small document tables that several tests of the text operators share."""

from __future__ import annotations

import random

import pytest

#: Made-up rows: nothing, white space, one word, control characters, repeated and very long texts.
ODD_TEXTS = [
    None, "", " \t\n", "one", "a\x1cb c\x00d", "tab\tand\x0bfeed\x0cend\r\n", "é" * 300, "the " * 400, "the " * 400, "ab" * 3000,
    "Ünïcode wörds … “quoted” 漢字 \U0001f600 " * 30, "x" * 199, "x" * 200, "x" * 201,
]


def made_up_texts(seed: int = 7, count: int = 60) -> list[str | None]:
    """Invented texts that share passages, with exact and edited copies and the odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(300)]
    passages = [rng.choices(vocabulary, k=rng.choice([15, 25, 60])) for _ in range(6)]
    texts: list[str | None] = []
    for _ in range(count):
        words = rng.choices(vocabulary, k=rng.randint(0, 150))
        for passage in rng.sample(passages, rng.randint(0, 2)):
            at = rng.randint(0, len(words))
            words[at:at] = passage
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    for text in texts[:12]:
        words = text.split()
        if words:
            words[rng.randrange(len(words))] = "edited"
        texts += [text, " ".join(words)]
    return texts + ODD_TEXTS


@pytest.fixture(scope="session")
def shared_texts() -> list[str | None]:
    return made_up_texts()
