"""Small corpora that the tests build themselves. All texts are made up for the tests."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", " \t\n ", "x", "a b", "aaaa " * 60, "é" * 120, " wide space", "ha ha ha ha ha ha ha ha ha ha ha"]


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}é" if rng.random() < 0.1 else f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def copied_corpus(seed: int = 1, n: int = 60) -> list[tuple[int, str | None]]:
    """Texts with exact copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    texts = [" ".join(words(rng, rng.randrange(1, 120))) for _ in range(n)]
    passage = " ".join(words(rng, 30))
    for i in range(0, n, 4):
        texts[i] += " " + passage + "\n" + " ".join(words(rng, 9))
    near = words(rng, 80)
    for i in range(12):
        changed = list(near)
        changed[rng.randrange(80)] = f"new{i}"
        texts.append(" ".join(changed))
    texts += [texts[1]] * 5 + [texts[2] + " tail"]
    return list(enumerate([*texts, *ODD_TEXTS]))
