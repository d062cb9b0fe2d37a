"""Small corpora built for the tests, with copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, row_key string, score double"


def corpus(seed: int = 3) -> list[tuple]:
    """Invented prose: exact copies, edited copies, a passage shared by many texts, and odd rows.

    The columns ``row_key`` and ``score`` only clash with names that operators use inside.
    """
    chance = random.Random(seed)
    vocabulary = ["".join(chance.choices("abcdeéß", k=chance.randint(1, 7))) for _ in range(400)]

    def prose(words: int) -> str:
        return " ".join(chance.choices(vocabulary, k=words))

    texts = [prose(chance.randint(3, 160)) for _ in range(40)]
    passage = prose(70)
    texts += [f"{prose(20)} {passage} {prose(20)}" for _ in range(30)]
    for text in texts[:8]:
        words = text.split()
        words[len(words) // 2] = "edited"
        texts += [" ".join(words), text.upper(), text]
    texts += [None, None, "", "  \n\t ", "one", "one", "two words", "ab " * 300, "x" * 700, prose(6000), passage, passage]
    rows = [(number, text, None, 1.0) for number, text in enumerate(texts)]
    return [*rows, rows[5], rows[5], (7, "another text under a used id", None, None), (None, texts[0], None, None), (None, None, None, None)]
