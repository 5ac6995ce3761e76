import random
import re
from collections import Counter, defaultdict

import numpy as np

from tessera.llm import source_divergence
from tests.llm.rows import SCHEMA, documents

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def audit(rows, least, top):
    """The whole audit over dictionaries."""
    counts, holders, totals = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
        totals[lang or ""].update(terms)
    out = Counter()
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= least]

        def shares(own, kept=kept):
            return {t: 1 + 10**9 * (own[t] + 5) // (sum(own[k] for k in kept) + 5 * len(kept)) for t in kept}

        own = {s: shares(counts[x, s]) for x, s in counts if x == lang}
        whole = shares(totals[lang])
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in own.items() if other != source]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out.update((lang, source, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(found))
    return out


def found(docs, **limits):
    return Counter(map(tuple, source_divergence.audit_sources(docs, **limits).collect()))


def test_odd_rows_match_plain_counting(spark):
    docs = documents(spark)
    rows = [(r.lang, r.source, r.text) for r in docs.collect()]
    assert found(docs, least_docs=2, top=5) == audit(rows, 2, 5)


def test_many_groups_and_terms_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "GROUPS", 8)
    monkeypatch.setattr(source_divergence, "TERMS", 32)
    monkeypatch.setattr(source_divergence, "HELD", 50)
    rng = random.Random(4)
    words = [a + b + c for a in "abcdé" for b in "xyz" for c in "KLMNOPQRST"]
    rows = []
    for i in range(400):
        source = rng.randrange(30)
        use = words[5 * source % 90 :][: 40 + source]
        rows.append((rng.choice(["en", "de"]), f"s{source}", ", ".join(rng.choice(use) for _ in range(rng.randrange(40)))))
    # Groups without terms, and a language without kept terms.
    rows += [("en", "none", "1 2 3"), ("en", "null", None), ("xx", "a", "rare"), ("xx", "b", "")]
    docs = spark.createDataFrame([(i, t, lang, s, 1, "x", "y", 2) for i, (lang, s, t) in enumerate(rows)], SCHEMA)
    assert found(docs, least_docs=10, top=7) == audit(rows, 10, 7)


def test_empty_parts_are_not_visited():
    group, term = np.array([0, 1, 63]), np.array([0, 1, 500])
    a, b, column = source_divergence.visited_tiles(source_divergence.tiles(group, term, 64, 512))
    # Tile row 0 holds column 0, row 7 holds column 62; each meets all eight rows there.
    assert Counter(column.tolist()) == {0: 8, 62: 8} and (a <= b).all()


def test_empty_table(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
