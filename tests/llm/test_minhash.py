import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import minhash_dedup
from tests.llm.rows import SCHEMA, documents, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(zip(words, words[1:], words[2:], strict=False)) if len(words) > 2 else frozenset([tuple(words)] if words else [])


def groups(rows):
    """Counts of (id, set size, smallest reachable id, kept), comparing all pairs of sets."""
    ids = {}
    for i, text in rows:
        ids.setdefault(shingles(text), []).append(i)
    group = {s: {s} for s in ids}
    for a in group:
        for b in group:
            if a and b and group[a] is not group[b] and 100 * len(a & b) >= 85 * len(a | b):
                group[a] |= group[b]
                for x in group[a]:
                    group[x] = group[a]
    out = Counter()
    for i, text in rows:
        s = shingles(text)
        least = min((i for x in group[s] for i in ids[x] if i is not None), default=None) if s else i
        out[i, len(s), least, i == least] += 1
    return out


def found(docs):
    return Counter(map(tuple, minhash_dedup.group_documents(docs).collect()))


def test_groups_match_brute_force(spark):
    docs = documents(spark)
    assert found(docs) == groups([(r.doc_id, r.text) for r in docs.collect()])


def test_an_edited_family_links_beside_its_hub(spark, monkeypatch):
    """Versions drift away from the first text step by step, and some edits are shared by several versions."""
    monkeypatch.setattr(minhash_dedup, "BLOCK", 7)
    rng = random.Random(3)
    base = prose(rng, 150).split()
    texts = []
    for family in range(12):
        words = list(base)
        for at in rng.sample(range(150), 6):
            words[at] = f"edit{family}"
        for version in range(6):
            words = list(words)
            words[rng.randrange(150)] = f"edit{family}-{version}"
            texts.append(" ".join(words))
    rows = [(i, t) for i, t in enumerate(texts)]
    expected = groups(rows)
    assert 1 < len({g for _, _, g, _ in expected}) < len(rows)
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == expected


def test_classes_that_no_hub_link_joins_are_compared(spark):
    """The hub is far from two sets that are near each other."""
    parts = [range(0, 100), range(70, 170), range(72, 172), range(300, 400)]
    apart = [np.setxor1d(parts[0], p).astype(np.uint64).tobytes() for p in parts[1:]]
    compared = spark.createDataFrame([(i + 1, 0, 100, False, bytearray(a)) for i, a in enumerate(apart)], "row long, hub long, n long, linked boolean, apart binary")
    none = spark.createDataFrame([], "vertex long, component long")
    assert {frozenset(r) for r in minhash_dedup.links_beside_hubs(compared, none, 85).collect()} == {frozenset((1, 2))}


def test_many_copies_and_one_very_long_text(spark):
    copies = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("One two three four").alias("text"))
    long = spark.createDataFrame([(5000, " ".join(map(str, range(200_000)))), (5001, " ".join(map(str, range(199_000))))], "doc_id long, text string")
    assert found(copies.unionByName(long)) == Counter({(i, 2, 0, i == 0): 1 for i in range(2000)}) + Counter({(5000, 199_998, 5000, True): 1, (5001, 198_998, 5000, False): 1})


def test_empty_table(spark):
    assert minhash_dedup.group_documents(spark.createDataFrame([], SCHEMA)).count() == 0
