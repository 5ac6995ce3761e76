import math
import random

from tessera.operators import word_vectors as W


def test_words_of_all_blocks_get_one_vector_and_neighbours_come_close(spark):
    rng = random.Random(1)
    themes = ["red green blue".split(), "one two three".split()]
    # Texts made up for the test, each with words of one theme and a word of its own.
    texts = [(i, rng.choices(themes[i % 2], k=30) + [f"own{i}"]) for i in range(1000)] + [(1000, []), (1000, ["red", ""])]
    found = W.WordVectors(spark.createDataFrame(texts, "doc_id long, tokens array<string>"), blocks=4, rounds=3)
    table = found.table.collect()
    vectors = {r["word"]: r["vector"] for r in table}
    assert len(table) == len(vectors) == 6 + 1000 + 1
    means = sorted((r["doc_id"], r["vector"]) for r in found.means().collect())
    assert len(means) == len(texts)
    expected = sorted((i, [sum(vectors[t][k] for t in tokens) / max(len(tokens), 1) for k in range(3)]) for i, tokens in texts)
    for (i, got), (j, want) in zip(means, expected):
        assert i == j and all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got, want))
    found.unpersist()

    def cosine(a, b):
        a, b = vectors[a], vectors[b]
        return sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)

    within = min(cosine(a, b) for theme in themes for a in theme for b in theme)
    across = max(cosine(a, b) for a in themes[0] for b in themes[1])
    assert within > across
