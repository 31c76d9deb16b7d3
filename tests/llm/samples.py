"""Made-up texts with odd cases, shared by the tests of this folder."""

from __future__ import annotations

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

ODD_TEXTS = [
    None,
    "",
    "   \n\t ",
    "word",
    "Ünïcode wörds\u00a0joined, 漢字 🙂 and\x0bvertical\x0ctabs",
    "a b c d e f g h " * 40,
    "same line\nsame line\n\nother | line #1 $2\r\nsame line",
    "x" * 5000,
    "Released under the MIT License.",
]


def random_texts(seed: int, count: int, vocabulary: int = 30, longest: int = 120) -> list[str]:
    """Texts of a small vocabulary, so that runs of words repeat."""
    rng = random.Random(seed)
    words = [f"{rng.choice('ABcdé')}{i}" for i in range(vocabulary)]
    return ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", ", "]) for _ in range(rng.randrange(longest))) for _ in range(count)]


def document_rows(texts: list[str | None]) -> list[tuple]:
    return [(i, t, None if i % 7 == 3 else "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]
