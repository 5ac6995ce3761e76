"""Small document tables made up for these tests, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hits string, bucket string, h1 long"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ta", "re", "mi", "so", "lu", "né", "-x"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def documents(spark):
    """Near and exact copies, shared passages, null and empty texts, a null id, repeated rows and clashing column names."""
    rng = random.Random(7)
    shared, base = prose(rng, 120), prose(rng, 200)
    texts = [prose(rng, 80) for _ in range(12)]
    texts += [base, base, base.replace("tare", "mire", 1), f"{texts[0]}\n{shared}  {texts[1]}", f"{shared}\t{prose(rng, 30)}", None, "", " \n ", "one two",
              "a" * 1500, "ab " * 700, prose(rng, 9000), texts[2] + " ", "日本語 text 𒀀 " * 60]
    rows = [(i, t, rng.choice(["en", "fr", None]), "s", 1, "x", "y", 2) for i, t in enumerate(texts)]
    rows += [rows[3], rows[12], (None, shared, None, None, None, None, None, None), (5, texts[6], "en", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)
