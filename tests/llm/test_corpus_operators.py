"""The corpus operators against brute force, on small made-up rows with odd ones among them."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventfuse.llm import bpe, hamming, hashing, near_duplicates
from eventfuse.llm.language import identify, learn_languages, with_language
from eventfuse.llm.line_duplicates import repeated_lines, without_lines
from eventfuse.llm.mixing import mixed_documents, schedule_mix
from eventfuse.llm.quality import beta_prior, host_rules
from eventfuse.llm.secrets import find_secrets
from eventfuse.llm.sharding import plan_shards, shard_documents
from eventfuse.llm.token_counts import count_tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string, key string"


def made_up_texts() -> list:
    """Invented words in sentences and lines; some texts are copies, some differ in one word."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abdeilnorst", k=rng.randint(2, 7))) for _ in range(400)]
    line = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = ["\n".join(line(rng.randint(3, 30)) for _ in range(rng.randint(1, 8))) for _ in range(60)]
    texts += texts[:5] + [t.replace(" ", "  ", 1) for t in texts[5:8]]
    texts += [" ".join([*t.split(" ")[:-1], "changed"]) for t in texts[10:20]]
    return texts + [None, None, "", "", " \n\t ", "one", "é ü x \n\n", "x " * 3000, "\n".join(["again and again"] * 40)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if i % 7 else None, None if i % 11 == 0 else f"s{i % 4}", "clash", "clash", "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_minimax_and_keep_copies_together(spark, documents, texts, empty):
    rows = shard_documents(documents, 4).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    home = {}
    for r in rows:
        assert home.setdefault(texts[r["doc_id"]], r["shard"]) == r["shard"]
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    groups = Counter()
    for r in rows:
        groups[r["key"]] += r["size"]
    sizes = [groups[k] for k in sorted(groups)]

    def fits(capacity):
        shards, room = 1, capacity
        for s in sizes:
            if s > capacity:
                return False
            if s > room:
                shards, room = shards + 1, capacity
            room -= s
        return shards <= 4

    best = next(c for c in range(sum(sizes) // 4, sum(sizes) + 1) if fits(c))
    assert plan_shards(shard_documents(documents, 4), 4).capacity == best
    assert shard_documents(empty).count() == 0


def test_text_rules_match_brute_force(documents, texts, empty):
    for r in host_rules(documents).collect():
        text = texts[r["doc_id"]] or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r["kept"] and r["base_failed"])
    assert host_rules(empty).count() == 0


def test_beta_prior_shrinks_small_hosts(spark):
    hosts = spark.createDataFrame([(f"h{i}", 100, 5 if i % 2 else 60) for i in range(20)], "source string, n long, failures long")
    fail, ok = beta_prior(hosts)
    assert 0 < fail < ok < 10
    same = spark.createDataFrame([("a", 10, 1), ("b", 10, 1)], "source string, n long, failures long")
    assert beta_prior(same) == (float("inf"), float("inf"))


def test_secrets_have_exact_places(spark, empty):
    rng = random.Random(1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    tokens = ["".join(rng.choices(letters, k=48)) for _ in range(40)]
    # All credentials here are made up for the test.
    rows = [
        (0, "é😀 Password: 'abcdefghijkl' then token=short and secret = x.y_z-0123456789"),
        (1, "AKIA" + "Z9" * 8 + " deadbeefdeadbeef 0123456789abcde"),
        (2, None),
        (3, ""),
        (3, ""),
        (4, " ".join([*tokens, "communicationcommunication1communication"])),
    ]
    got = sorted((r["doc_id"], [(s["kind"], s["start"], s["end"]) for s in r["spans"]]) for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got[0][1] == [("assign", 3, 26), ("assign", 49, len(rows[0][1]))]
    assert [s for s in got[1][1] if s[0] != "random"] == [("access", 0, 20), ("hex", 21, 37)]
    assert [g for g in got[2:5]] == [(2, []), (3, []), (3, [])]
    random_spans = [s for s in got[5][1] if s[0] == "random"]
    assert len(random_spans) > 30
    assert {s[1:] for s in random_spans} <= {(49 * i, 49 * i + 48) for i in range(40)}
    assert find_secrets(empty).count() == 0


def test_random_keys_of_letters_alone_are_secrets(spark):
    rng = random.Random(6)
    # All keys here are made up for the test.
    keys = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", k=40)) for _ in range(40)]
    words = ["communication" * 3, "/usr/share/common/licenses/and/others", "internationalisation-and-localisation"] * 20
    rows = [(0, " ".join(keys)), (1, " ".join(words))]
    got = {r["doc_id"]: r["spans"] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got[0]) > 30
    assert {(s["kind"], s["start"], s["end"]) for s in got[0]} <= {("random", 41 * i, 41 * i + 40) for i in range(40)}
    assert got[1] == []


def test_mix_follows_capped_targets(documents, texts, empty):
    schedule = schedule_mix(documents)
    rows = schedule.join(documents.select("doc_id", "source"), "doc_id").collect()
    total = sum(r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r["doc_id"]] or ""))
        assert r["copies"] <= 3
        assert r["target"] <= 3 * r["source_size"] + 1e-6
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert abs(sum(target.values()) - total) < 1e-3
    assert sum(taken.values()) <= total
    longest = max(r["size"] for r in rows)
    assert all(abs(taken[s] - target[s]) <= 2 * longest for s in target)
    mixed = mixed_documents(documents, schedule)
    assert mixed.columns == documents.columns
    assert mixed.count() == sum(r["copies"] for r in rows)
    assert schedule_mix(empty).count() == 0


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.ByteBpe.load(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_bpe_equals_tiktoken_and_round_trips(spark, documents, texts, vocabulary):
    import tiktoken

    other = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    for r in documents.select("doc_id", vocabulary.coder(spark)("text").alias("coded")).select("doc_id", "coded.*").collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == other.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()
    assert documents.where("false").select(vocabulary.coder(spark)("text")).count() == 0
    rng = random.Random(2)
    odd = [*map(chr, range(1, 300)), " ", "　", "中", "😀", "'s", "\r\n", *" " * 60]
    mixed = ["".join(rng.choices(odd, k=rng.randint(0, 30))) for _ in range(3000)]
    assert vocabulary.encode(pa.array(mixed), __import__("regex").compile(bpe.PATTERN).findall).to_pylist() == [other.encode_ordinary(t) for t in mixed]


def test_perfect_hash_is_minimal():
    keys = hashing.mix(np.arange(5000, dtype=np.uint64))
    table, slots = bpe.PerfectHash.build(keys)
    assert sorted(slots) == list(range(5000))
    assert (table(keys) == slots).all()


def test_hamming_search_is_exact(spark):
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 256, (700, 8), np.uint8)
    codes[100:400] = codes[0]  # a third of all rows share one code
    rows = [(i, bytearray(c.tobytes())) for i, c in enumerate(codes)] + [(900, None), (901, bytearray(b"ab"))]
    table = spark.createDataFrame(rows, "id long, code binary")
    got = {}
    for r in hamming.top_k(table, table.where("id % 50 = 0"), 7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["distance"], r["id"]))
    for q in range(0, 700, 50):
        distance = np.unpackbits(codes ^ codes[q], axis=1).sum(axis=1)
        assert got[q] == sorted((int(d), i) for i, d in enumerate(distance) if i != q)[:7]
    assert 900 not in got


def test_dart_signatures_estimate_weighted_similarity():
    elements = hashing.mix(np.arange(40, dtype=np.uint64))
    a, b = np.full(40, 1.5), np.concatenate([np.full(20, 3.0), np.full(20, 1.0)])
    s = near_duplicates.dart_signatures(np.concatenate([elements] * 2), np.array([0, 40, 80]), 4096, np.concatenate([a, b]))
    assert abs((s[0] == s[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_near_duplicates_match_brute_force(documents, texts, empty):
    def shingles(text):
        w = WORD.findall(text)
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    parent = {i: i for i in texts}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    sets = {i: shingles(t) for i, t in texts.items() if t is not None}
    for i in sets:
        for j in sets:
            if i < j and (texts[i] == texts[j] or (sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    rows = near_duplicates.near_duplicate_classes(documents).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == {i: root(i) for i in texts}
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


@pytest.mark.parametrize("side", [near_duplicates.SIDE, 40])
def test_near_pairs_are_found_inside_a_template_family(spark, monkeypatch, side):
    monkeypatch.setattr(near_duplicates, "SIDE", side)
    template = [f"t{i}" for i in range(178)]
    # Any two members share 0.798 of their shingles, but members i and i + 60 share 0.867.
    rows = [(i, " ".join([*template, *(f"m{i % 60}x{k}" for k in range(8)), *(f"own{i}x{k}" for k in range(14))])) for i in range(120)]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i % 60 for i in range(120)}


def test_repeated_lines_match_brute_force(spark, documents, texts, empty):
    earlier, want = [], set()
    for i, text in texts.items():
        for n, line in enumerate((text or "").split("\n")):
            if words := set(WORD.findall(line)):
                if any(len(words & e) >= 0.8 * len(words | e) - 1e-9 for e in earlier):
                    want.add((i, n))
                earlier.append(words)
    assert {tuple(r) for r in repeated_lines(documents).collect()} == want
    assert repeated_lines(empty).count() == 0
    rest = spark.createDataFrame([("a\nb\n\nc", [1, 3]), ("a", None), (None, [0]), ("a", [0])], "t string, r array<int>")
    assert [r[0] for r in rest.select(without_lines(F.col("t"), F.col("r"))).collect()] == ["a\n", "a", None, ""]


def test_tokens_are_counted_across_blocks(spark):
    ids = lambda *x: bytearray(np.array(x, "<u2").tobytes())
    rows = [("a", 0, ids(1, 2, 9, 3)), ("a", 4, ids(4, 4)), ("a", 6, ids(5, 9, 9, 7)), ("b", 0, None), ("c", 0, ids(9))]
    got = count_tokens(spark.createDataFrame(rows, "file string, offset long, data binary"), 9)
    assert sorted(map(tuple, got.collect())) == [("a", 0, 0, 2), ("a", 1, 3, 4), ("a", 2, 8, 0), ("a", 3, 9, 1), ("c", 0, 0, 0)]


def test_languages_are_told_apart_on_held_out_texts(spark, empty):
    rng = random.Random(4)
    # Two invented languages with letters of their own habits.
    make = {"aa": lambda: "".join(rng.choice(["ka", "ti", "mo", "ra"]) for _ in range(3)), "bb": lambda: "".join(rng.choice(["str", "eng", "olp", "ach"]) for _ in range(2))}
    rows = [(i, " ".join(make[lang]() for _ in range(30)), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(table.where("doc_id < 150"))
    for r in with_language(table.where("doc_id >= 150"), model).collect():
        assert r["language"]["lang"] == r["lang"]
        assert r["language"]["accepted"]
    odd = spark.createDataFrame([(None,), ("",), ("12 34 !",), ("жщ юя" * 30,)], "t string").select(identify(model, spark)("t").alias("x"))
    assert [(r["x"]["lang"] == "und", r["x"]["accepted"]) for r in odd.collect()] == [(True, False)] * 3 + [(False, False)]
    assert with_language(empty, learn_languages(empty)).count() == 0
