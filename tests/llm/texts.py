"""Small documents made up for the tests, odd ones included."""

import random

DOCS = "doc_id bigint, text string, source string, n_words string, fingerprint string, start string"


def words(seed: int, count: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def documents() -> list[tuple]:
    """(doc_id, text, source, and columns whose names clash with results)."""
    shared, long = words(1, 70), words(2, 30_000, 5_000)
    texts = [
        (1, " ".join(words(3, 120))),
        (2, " ".join(words(3, 120))),  # an exact copy
        (3, " ".join(words(3, 119)) + " other"),  # a near copy
        (4, " ".join(words(4, 30) + shared + words(5, 30))),
        (5, "\n".join(words(6, 20) + shared + words(7, 60))),
        (6, " ".join(words(8, 10) + shared[:49] + words(9, 10))),  # one word too few to repeat
        (7, " ".join(long)),
        (8, " ".join(words(10, 55) + long[10_000:20_000])),
        (9, None),
        (10, ""),
        (11, " \n\t "),
        (12, "same " * 300),
        (13, "same " * 200),
        (14, "É ü word <|im_end|> ends"),
        (None, " ".join(words(3, 120))),
        (15, "three words only"),
        (15, "three words only"),  # a repeated row
    ]
    return [(i, text, "abc"[n % 3] if n % 5 else None, "x", "y", "z") for n, (i, text) in enumerate(texts)]
