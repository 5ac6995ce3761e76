import pytest
from pyspark.ml.feature import NGram, Tokenizer

from tessera.functions.text import bigrams, space_tokens, split_keep_inner, whitespace_tokens, word_char_tokens
from tessera.functions.traces import classify_envelopes
from tessera.plans.features import hashed_counts, learn_vocabulary, term_totals

# Odd texts made up for the tests: separators at the ends, doubled, tabs, accents, empty and null.
TEXTS = ["a b", "  a  b  ", "", " ", "x\ty", "Ünïcode Straße", "a\n\nb ", None, "end ", "::"]


def java_split(s, sep):
    if s is None:
        return None
    parts = s.split(sep)
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and s != "":
        return []
    return parts


def test_space_tokens_follow_java_split(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = [r[0] for r in df.select(space_tokens("t")).collect()]
    assert got == [java_split(t, " ") for t in TEXTS]


def test_space_tokens_need_no_regular_expression(spark):
    df = spark.createDataFrame([("a b ",)], "t string").select(space_tokens("t"))
    assert "regexp_replace" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_envelopes_are_parsed_once(spark):
    # An envelope made up for the test.
    env = spark.createDataFrame([('{"Data": "0%3Du%3A7"}',)], "envelope string").repartition(1)
    out = classify_envelopes(env).select("status", "user_id", "item_id")
    assert out.first() == ("ok", "u", "7")
    assert out._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_colon_split_drops_trailing_parts(spark):
    cases = ["u:g", ":g", "u:", "u:g:", "u::", "::", "a:b:c"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(split_keep_inner("t", "[:]")).collect()]
    assert got == [java_split(c, ":") for c in cases]
    assert [len(g) == 2 for g in got] == [True, True, False, True, False, False, False]


def test_whitespace_tokens_match_tokenizer_stage(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS if t is not None], "t string")
    ours = [r[0] for r in df.select(whitespace_tokens("t")).collect()]
    stage = [r[0] for r in Tokenizer(inputCol="t", outputCol="o").transform(df).select("o").collect()]
    assert ours == stage


def test_word_char_tokens_split_accents(spark):
    df = spark.createDataFrame([("Café_1 naïve--x",)], "t string")
    assert df.select(word_char_tokens("t")).first()[0] == ["caf", "_1", "na", "ve", "x"]


def test_hashed_counts_match_hashing_stage(spark):
    df = spark.createDataFrame([(["a", "b", "a", "", "zz"],), ([],)], "t array<string>")
    ours = [r[0] for r in hashed_counts(df, "t", 20).select("counts").collect()]
    assert sum(ours[0]) == 5 and sum(ours[1]) == 0
    # The slot given by a plain MurmurHash3 implementation holds both occurrences of "a".
    assert ours[0][murmur_slot(b"a", 20)] >= 2


@pytest.mark.parametrize(("min_docs", "expected"), [(1, ["a", "x", "b", "c", "d"]), (2, ["a", "b", "c"]), (3, ["a"])])
def test_vocabulary_counts_documents_by_id(spark, min_docs, expected):
    # "x" is frequent in one document only, which lies in two rows; rows without an id are one document.
    rows = [(1, ["a", "x", "x", "b"]), (1, ["x"]), (2, ["a", "b"]), (None, ["a", "d", "c"]), (None, ["d"]), (3, ["c"]), (4, []), (5, None)]
    tokens = spark.createDataFrame(rows, "doc_id long, tokens array<string>")
    assert learn_vocabulary(tokens, 5, min_docs) == expected
    assert learn_vocabulary(tokens.where("doc_id > 3"), 5, min_docs) == []


def test_vocabulary_needs_no_row_per_document_and_term(spark):
    tokens = spark.createDataFrame([(1, ["a"])], "doc_id long, tokens array<string>")
    plan = term_totals(tokens, 2)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "keys=[doc_id" not in plan


def murmur_slot(data: bytes, slots: int) -> int:
    """Standard MurmurHash3 x86 32-bit (seed 42), taken non-negative modulo ``slots``."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, 42
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    for j, b in enumerate(data[n:]):
        k |= b << (8 * j)
    if len(data) - n:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    signed = h - (1 << 32) if h >= 1 << 31 else h
    return signed % slots


def test_bigrams_match_ngram_stage(spark):
    df = spark.createDataFrame([(["a", "", "b"],), (["x"],), ([],)], "t array<string>")
    ours = [r[0] for r in df.select(bigrams("t")).collect()]
    theirs = [r[0] for r in NGram(n=2, inputCol="t", outputCol="o").transform(df).select("o").collect()]
    assert ours == theirs
