"""Small tables that the tests build: odd texts, repeats and extra columns with clashing names."""

import random

#: Made up for the tests: empty, blank, one-word, very long, mixed-script and control-character texts.
ODD_TEXTS = [
    None, "", " ", "\n\n\t ", "one", "One two", "a" * 5000, "x " * 3000, "Été déjà-vu № 5 漢字 かな", "tab\tsep\x0bvt\x0cff\x1cfs",
    "no-break space and em", "😀 emoji 😀 emoji", "line one.\nline two.\n\nline one.\n", "A1b2-C3 d4", "1 2 3 4 5 6 7 8 9 10 11 12",
]


def random_texts(n: int, seed: int, vocabulary: int = 400, longest: int = 120) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 9))) for _ in range(vocabulary)]
    return [" ".join(rng.choices(words, k=rng.randint(1, longest))) for _ in range(n)]


def documents(spark, texts, extra=("n_words", "score")):
    """documents with ids 0.., repeated sources, and extra columns named like those of operators."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None if t is None else len(t), *["was here"] * len(extra)) for i, t in enumerate(texts)]
    names = ", ".join(f"{name} string" for name in extra)
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long" + (", " + names if extra else ""))
