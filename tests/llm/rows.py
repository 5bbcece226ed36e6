"""Small made-up rows with the odd cases that every operator has to take."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, doc string"


def word(rng):
    return "".join(rng.choice(["ta", "ri", "mo", "len", "shu", "é", "ka", "pro"]) for _ in range(rng.randint(1, 4)))


def documents(spark, texts):
    rows = [(k, t, "en" if k % 2 else "fr", f"src{k % 3}", len(t or ""), "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed=1):
    """Prose, copies with small changes, empty and null texts, and a very long one."""
    rng = random.Random(seed)
    prose = [" ".join(word(rng) for _ in range(rng.randint(1, 120))) for _ in range(40)]
    words = prose[0].split() * 3 + [word(rng) for _ in range(200)]
    changed = [" ".join(words[:k] + ["changed"] + words[k + 1 :]) for k in range(5, 60, 10)]
    long = " ".join(word(rng) for _ in range(30_000))
    return [*prose, " ".join(words), *changed, None, "", None, "...", "one", "one", "ONE!", long, prose[3], prose[3].upper()]
