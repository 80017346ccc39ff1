"""Small corpora for the tests, invented word by word, with odd rows."""

import random

SPACES = [" ", " ", " ", "\n", "\t", "  "]


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return "".join(f"w{int(vocabulary * rng.random() ** 2)}{rng.choice(SPACES)}" for _ in range(n))


def corpus(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """(doc_id, text) with copies, near copies, shared passages, ties, case
    variants, null and empty texts, one very long text and a null id."""
    rng = random.Random(seed)
    rows: list[tuple[int | None, str | None]] = [(i, prose(rng, rng.choice([3, 4, 5, 12, 13, 14, 60, 200]))) for i in range(60)]
    passage = prose(rng, 40)
    for i in range(60, 90):
        words = rows[i % 7 + 6][1].split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "edited"
        rows.append((i, " ".join(words)))
    rows += [(i, prose(rng, 20) + passage + prose(rng, 20)) for i in range(90, 100)]
    rows += [(i, "one and the same short text") for i in range(100, 120)]
    rows += [(120, None), (121, ""), (122, " \n\t "), (123, "ONE and THE same short text"), (124, "Łódź čaj 漢字 🚀 \x85 x")]
    rows += [(125, prose(rng, 30_000)), (126, "a " * 300), (None, prose(rng, 30)), (127, "<|endoftext|> it's 10% #*$")]
    rng.shuffle(rows)
    return rows
