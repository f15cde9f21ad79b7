"""Small made-up documents, odd ones included, and plain word functions."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def prose(rng: random.Random, n: int, vocabulary: int = 40) -> str:
    """Made-up words with blanks of all kinds between them."""
    return "".join(f"w{rng.randrange(vocabulary)}{rng.choice([' ', ' ', ' ', '  ', chr(10), chr(9), '. '])}"
                   for _ in range(n))


def sample(seed: int = 0, count: int = 60) -> list[tuple]:
    """Documents with shared passages, copies, near copies and odd texts."""
    rng = random.Random(seed)
    passage, line = prose(rng, 60, 500), "The very same line stands in many texts."
    out = []
    for k in range(count):
        text = prose(rng, rng.randrange(1, 200), 500)
        if k % 4 == 0:
            text += "\n" + passage
        if k % 3 == 0:
            text += f"\n{line}\nAnd so does\nthis one."
        if k % 5 == 4:
            text = out[rng.randrange(len(out))][1] or ""
        if k % 7 == 6:
            near = words(out[rng.randrange(len(out))][1]) or ["x"]
            near[rng.randrange(len(near))] = f"new{k}"
            text = " ".join(near)
        out.append((k, text))
    odd = [None, "", " \n\t ", "one", "é" * 40 + " ü ß  x", "a " * 400, "same same\n" * 50,
           "A b C d", "a B c D", "x" * 20_000, prose(rng, 5000, 30)]
    out += [(count + 10 * k, text) for k, text in enumerate(odd)]
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["s1", "s1", "s2", None]), len(t or "")) for i, t in out]
