import itertools
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tessera.llm import decontamination, jobs, language_id, packing, quality_rules, subword_lattice, token_counts, url_filter
from tests.llm.rows import SCHEMA, documents, prose

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
WORD_BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_counts_equal_a_unigram_tokenizer(spark):
    scores = token_counts.vocabulary(PIECES)
    tokenizer = Tokenizer(models.Unigram([("<unk>", min(scores.values())), *scores.items()], unk_id=0, byte_fallback=False))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    docs = documents(spark)
    expected = Counter((r.doc_id, len((r.text or "").split()), len(tokenizer.encode(r.text or "").ids)) for r in docs.collect())
    assert Counter(map(tuple, token_counts.count_tokens(docs, PIECES).collect())) == expected


def test_packing_places_every_token_once(spark):
    tokenizer = Tokenizer.from_file(WORD_BPE)
    docs = documents(spark)
    sizes = sorted(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    packed = packing.pack_documents(docs, WORD_BPE, 512).collect()
    assert sum(p.length for p in packed) == sum(sizes) and sum(p.piece == 0 for p in packed) == len(sizes)
    sequences = defaultdict(list)
    for p in packed:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        ends = np.cumsum([size for _, size in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(sequences) <= -(-sum(sizes) // 512) + 1


@pytest.mark.parametrize("text", ["İstanbul ΣΑΣ aΣ", "éa ẍ ̈y J̌", "it's IT'S 12ab<|endoftext|>b", "a\tb\x1cc d", "日本語 ²½ 😀!", "ǅ ß ẞ ｆｕｌｌ K"])
def test_ids_equal_the_tokenizer(text):
    ids = np.frombuffer(packing.load_tokenizer(WORD_BPE)([text])[0], "<u4")
    assert ids.tolist() == Tokenizer.from_file(WORD_BPE).encode(text, add_special_tokens=False).ids


def test_quality_measures_match_brute_force(spark):
    for r in quality_rules.measure(documents(spark), PIECES).collect():
        text = r.text or ""
        words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        again = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))


def test_verdicts_follow_the_base_rules(spark):
    docs = documents(spark).withColumns({"kept": F.lit("mine"), "n_words": F.lit(-1), "base_failed": F.lit(None)})
    judged = quality_rules.judge(quality_rules.measure(docs, PIECES).persist())
    assert judged.columns == list(dict.fromkeys(judged.columns)) and judged.count() == docs.count()
    for r in judged.collect():
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.base_failed and r.kept)


def test_filler_is_rejected_and_prose_kept(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randint(60, 600)), "en") for i in range(99)] + [(100, "".join(rng.choice("0123456789abcdef") for _ in range(900)).replace("0", " "), "en")]
    judged = quality_rules.judge(quality_rules.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string"), PIECES).persist())
    kept = {r.doc_id: r.kept for r in judged.collect()}
    assert not kept[100] and sum(kept.values()) >= 90


def test_languages_of_held_out_texts(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = language_id.fit(docs.filter("doc_id % 3 != 1"))
    found = language_id.predict(docs.filter("doc_id % 3 = 1"), model).join(docs, "doc_id")
    assert found.filter("lang = lang_pred").count() > 0.98 * found.filter("lang IS NOT NULL").count()
    odd = language_id.predict(spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (4, "½ ²")], "doc_id long, text string"), model)
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}
    assert language_id.predict(docs.limit(1), language_id.fit(docs.limit(0))).first().lang_pred == "und"


def test_urls_match_rules_by_longest_fit(spark):
    rng = random.Random(5)
    rules = [url_filter.Rule("com", "/", "allow"), url_filter.Rule("b.com", "/x/", "block"), url_filter.Rule("a.b.com", "/x/", "allow"), url_filter.Rule("net", "/y", "block")]
    urls = [f"{rng.choice(['http', 'S'])}://{'.'.join(rng.choices(['a', 'B', 'com', 'net'], k=rng.randint(1, 4)))}{rng.choice(['', '/', '/x/', '/x/1', '/y?z', '#/x/'])}" for _ in range(400)]
    urls += [None, "", "no scheme.com/", "http://b.com/x/?u=http://net/y", "a\nhttp://b.com/x/1\n2"]
    for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect():
        rest = (urls[r.page_id] or "").partition("://")[2]
        host = rest.split("/")[0].split("?")[0].split("#")[0]
        path = rest[len(host) :].split("?")[0].split("#")[0]
        fits = [x for x in rules if f".{host.lower()}".endswith(f".{x.host}") and path.startswith(x.path)]
        best = max(fits, key=lambda x: len(x.host + x.path), default=None)
        assert tuple(r)[1:] == (host.lower(), path, best and best.host + best.path, best.verdict if best else "allow"), urls[r.page_id]


def test_reparameterised_questions_are_found(spark):
    asked = "Then Anna walked 12 km to the market and bought 5 apples for each of her friends before she met Anna again at noon"
    rows = [(1, "So then Bert walked 30 miles to the market and bought 7 apples for each of her friends before she met Bert again at noon today"),
            (2, "So then Bert walked 30 miles to the market and bought 7 apples for each of her friends before she met Carl again at noon today"),
            (3, "An unrelated text about 12 km of road"), (4, None), (5, asked.upper())]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(9, asked), (8, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 9), (5, 9)}


def test_short_and_number_heavy_questions_are_found(spark):
    numbers = "Add 3 14 15 92 65 35 89 79 32 38 46 26 43 and 38"
    asked = [(1, "Which river crosses Vienna?"), (2, "Name the largest moon of the planet Saturn, please"), (3, numbers), (4, ""), (5, None), (1, "Which river crosses Vienna?")]
    rows = [(1, "Well: which river crosses Vienna? And which river crosses Vienna twice"), (2, "which river crosses Vie nna"), (3, "name the largest moon of the planet Saturn please"),
            (4, "name the largest moon of the planet Jupiter please"), (5, f"x {numbers} y"), (6, numbers.replace("92", "93")), (7, ""), (8, None), (None, "Which river crosses Vienna"), (3, "no")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(asked, "item_id long, text string"))
    assert Counter(map(tuple, found.collect())) == Counter({(1, 1, 8, 0): 2, (None, 1, 4, 0): 2, (3, 2, 9, 0): 1, (5, 3, 16, 0): 1})


def test_word_for_word_runs_match_brute_force(spark):
    rng = random.Random(11)
    asked = [" ".join(rng.choice("abcde") for _ in range(rng.randint(1, 30))) for _ in range(30)]
    texts = [" ".join(rng.choice("abcde") for _ in range(rng.randint(0, 9)))
             + f" {rng.choice(asked)} " + " ".join(rng.choice("abcde") for _ in range(9)) for _ in range(60)] + ["a b " * 3000]
    expected = set()
    for (d, text), (q, question) in itertools.product(enumerate(texts), enumerate(asked)):
        size, words = min(13, len(question.split())), question.split()
        if any(f" {' '.join(words[i : i + size])} " in f" {' '.join(text.split())} " for i in range(len(words) - size + 1)):
            expected.add((d, q))
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(asked)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert decontamination.find_leaks(found.limit(0).withColumn("text", F.lit("")), found.limit(0).withColumn("text", F.lit(""))).count() == 0


def test_lattice_sums_over_all_cuts():
    lattice = subword_lattice.Lattice.ranked(PIECES, 0.01)
    chance = dict(zip(lattice.hashes.tolist(), np.exp(lattice.scores), strict=True))

    def brute(word):
        points, starts = subword_lattice.code_points([word])
        hasher, sums = subword_lattice.RunHasher(points), [1.0]
        for end in range(1, len(word) + 1):
            known = sum(sums[s] * chance.get(int(hasher.runs(np.array([s]), np.array([end]))[0]), 0.0) for s in range(end))
            sums.append(known + sums[end - 1] * math.exp(lattice.byte * len(word[end - 1].encode())))
        return math.log(sums[-1])

    words = ["the", "thereafter", "été", "日本", "x" * 40]
    scores, expected = lattice.word_scores(words, np.array([1.0, 2.0, 0.0, 1.0, 1.0]))
    assert np.allclose(scores, [brute("▁" + w) for w in words])
    assert expected.sum() > 0


def test_likelihoods_match_brute_force(spark, tmp_path):
    docs = documents(spark).unionByName(spark.createDataFrame([(91, "New Word"), (92, "NEW"), (93, "word")], "doc_id long, text string"), allowMissingColumns=True)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = [(r.doc_id, [*WORDS.findall("".join(c.lower() if c.isascii() else c for c in r.text or "")), None]) for r in docs.collect()]
    held_out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    count = Counter(w for i, words in rows if i is not None and not held_out(i) for w in words)
    total, floor = sum(count.values()), sum(count.values()) + 0.1 * (len(count) + 1)
    expected = Counter((i, held_out(i), len(words), sum(count[w] > 0 for w in words), total,
                        round(sum(math.log10((count[w] + 0.1) / floor) for w in words), 3)) for i, words in rows)
    found = jobs.document_likelihoods(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in found) == expected
    # A text's score is that of its words and its end.
    score = {r.doc_id: r.score for r in found}
    empty = next(r.score for r in found if r.n_tokens == 1)
    assert all(r.score <= empty < 0 for r in found)
    assert math.isclose(score[91] - empty, score[92] + score[93] - 2 * empty)


def test_languages_are_judged_on_held_out_documents(spark, tmp_path):
    documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.document_languages(spark, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in documents(spark).collect())
    for r in found:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert r.lang_pred in ("en", "fr", "und") and 0 <= r.score <= 1


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.document_likelihoods(spark, str(tmp_path)).count() == jobs.document_languages(spark, str(tmp_path)).count() == 0
    none = spark.createDataFrame([], SCHEMA)
    assert token_counts.count_tokens(none, PIECES).count() == packing.pack_documents(none, WORD_BPE).count() == 0
    assert quality_rules.judge(quality_rules.measure(none, PIECES)).count() == 0
    assert url_filter.judge_urls(none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url")), []).count() == 0
