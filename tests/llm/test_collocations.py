"""Collocations against plain counting, on invented texts."""

import random
import re
from collections import Counter

from eventfuse.llm import collocations as module
from eventfuse.llm.collocations import collocations, top_collocations

SCHEMA = "text string, lang string, phrase string, word string, n string"
LEAST, LONGEST = 6, 4


def invented() -> list[tuple]:
    rng = random.Random(8)
    pool = ["new york", "the", "of", "red wine glass", "Ñu", "a", "in spite of", "x y", "-"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "; ", "!"]
    text = lambda n: "".join(rng.choice(pool) + rng.choice(ends) for _ in range(n))
    rows = [(text(rng.randint(0, 60)), rng.choice(["en", "en", "fr", None])) for _ in range(60)]
    rows += [(None, "en"), ("", "en"), ("...", "xx"), ("In Spite of " * 3000, "fr"), ("end of", "en"), ("one", "en")]
    return [(t, lang, "clash", "clash", "clash") for t, lang in rows]


def counted(rows: list[tuple]) -> set[tuple]:
    f, n = Counter(), Counter()
    for text, lang, *_ in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i : i + k])) for k in range(1, LONGEST + 1) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in f.items() if len(p[1]) > 1 and a >= LEAST}
    inside = lambda small, big: any(big[i : i + len(small)] == small for i in range(len(big) - len(small) + 1))
    out = set()
    for (lang, words), a in candidates.items():
        if any(o == lang and len(w) > len(words) and b >= a and inside(words, w) for (o, w), b in candidates.items()):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = f[lang, words[:k]], f[lang, words[k:]]
            cuts.append((1000 * a * n[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        out.add((lang, " ".join(words), a, left, right, n[lang], score))
    return out


def test_collocations_match_plain_counting(spark):
    rows = invented()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = [tuple(r) for r in collocations(documents, LEAST, LONGEST).collect()]
    want = counted(rows)
    assert len(got) == len(set(got)) and set(got) == want
    top = top_collocations(documents, 5, LEAST, LONGEST).orderBy("lang", "rank").collect()
    ranked = []
    for lang in sorted({w[0] for w in want}):
        best = sorted((w for w in want if w[0] == lang), key=lambda w: (-w[6], -w[2], w[1].encode()))[:5]
        ranked += [(lang, i + 1, *w[1:]) for i, w in enumerate(best)]
    assert [tuple(r) for r in top] == ranked


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tasks_read_a_few_rows_of_occurrences_at_once(spark, monkeypatch):
    count, setting = module.count_pairs, "spark.sql.execution.arrow.maxRecordsPerBatch"

    def checked(batches):
        for batch in batches:
            assert batch.num_rows <= 4
            yield from count([batch])

    monkeypatch.setattr(module, "count_pairs", checked)
    before = spark.conf.get(setting)
    # Each language has a row of its own.
    documents = spark.createDataFrame([("so it goes " * 6, f"l{i}") for i in range(30)], "text string, lang string")
    assert collocations(documents.coalesce(1), 6, 3).count() == 30
    assert spark.conf.get(setting) == before
