import hashlib
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from tessera.llm import simhash_dedup, substring_dedup, suffix_dedup
from tests.llm.rows import SCHEMA, documents

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_passages_of_smaller_ids_go(spark):
    docs = documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    order = lambda i: 2**63 - 1 if i is None else i
    first = {}
    for i, text in rows:
        words = WORDS.findall(text or "")
        for s in range(len(words) - 12):
            key = tuple(words[s : s + 13])
            first[key] = min(first.get(key, order(i)), order(i))
    expected = Counter()
    for i, text in rows:
        words = WORDS.findall(text or "")
        gone = {j for s in range(len(words) - 12) if first[tuple(words[s : s + 13])] < order(i) for j in range(s, s + 13)}
        expected[i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)] += 1
    found = substring_dedup.remove_repeats(docs)
    assert Counter(map(tuple, found.select("doc_id", "n_words", "n_removed", "kept_text").collect())) == expected
    assert found.columns == [*docs.columns, "n_words", "n_removed", "kept_text"]


def test_byte_strings_that_stand_twice_go(spark):
    rows = [(r.doc_id, (r.text or "").encode()) for r in documents(spark).collect()]
    times = Counter(b[s : s + 400] for _, b in rows for s in range(len(b) - 399))
    expected = Counter()
    for i, b in rows:
        gone = {j for s in range(len(b) - 399) if times[b[s : s + 400]] > 1 for j in range(s, s + 400)}
        spans = sum(j - 1 not in gone for j in gone)
        expected[i, len(b), len(gone), spans, hashlib.sha256(bytes(x for j, x in enumerate(b) if j not in gone)).hexdigest()] += 1
    assert Counter(map(tuple, suffix_dedup.find_repeats(documents(spark)).drop("spans").collect())) == expected


def test_fingerprints_and_groups_match_brute_force(spark):
    def fingerprint(text):
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] if len(words) > 2 else [" ".join(words)] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    prints = simhash_dedup.fingerprints(documents(spark)).persist()
    rows = [(r.doc_id, fingerprint(r.text)) for r in documents(spark).collect()]
    assert Counter((r.doc_id, r.bits % 2**64) for r in prints.collect()) == Counter(rows)
    # Chains of one and two flipped bits, and neighbours three bits apart.
    base = 0x123456789ABCDEF
    bits = [base, base ^ 3, base ^ 15, base ^ 1 << 62, base ^ 7 << 40, base ^ 7 << 40 ^ 1, 0, 1 << 62 | 1]
    made = spark.createDataFrame([(10 + i, i, b) for i, b in enumerate(bits)] + [(None, 99, base)], "doc_id long, row_key long, bits long")
    for table in (made, prints):
        rows = [(r.doc_id, r.bits % 2**64) for r in table.collect()]
        group = {b: {b} for _, b in rows}
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                    group[a] |= group[b]
                    for x in group[a]:
                        group[x] = group[a]
        smallest = {b: min((i for i, x in rows if x in group[b] and i is not None), default=None) for _, b in rows}
        found = simhash_dedup.group_documents(table).select("doc_id", "bits", "component_id").collect()
        assert Counter((r.doc_id, r.component_id) for r in found) == Counter((i, smallest[b]) for i, b in rows)
    prints.unpersist()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert substring_dedup.remove_repeats(none).count() == suffix_dedup.find_repeats(none).count() == 0
    assert simhash_dedup.group_documents(simhash_dedup.fingerprints(none)).count() == 0


def test_one_passage_in_very_many_texts_stays_linear(spark):
    line = " ".join(f"w{i}" for i in range(20))
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit(line + " u"), "id").alias("text"))
    removed = substring_dedup.remove_repeats(docs).groupBy("n_removed").count().collect()
    assert sorted(map(tuple, removed)) == [(0, 1), (20, 2999)]
