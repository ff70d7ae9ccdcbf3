"""Small made-up texts for the corpus tools' tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=120, syllables=("ba", "ne", "tor", "lin", "sha", "ve", "ro", "mi", "kup", "dal")):
    """Words put together at random, the same ones for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts, lang="en"):
    """A documents table; a text may be a pair (doc_id, text)."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t in rows], SCHEMA)


#: Null, empty and wordless texts, a repeated row, one id with two texts, a null id.
ODD = [(1, None), (1, None), (2, ""), (3, "!!! ... \n"), (4, prose(4)), (4, prose(4)), (4, prose(5)), (None, prose(6)), (9, "x" * 50_000)]
