"""Stages of the corpus pipeline on invented documents whose extra columns bear the names of the stages' own."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, removed string, class_id string, language string, doc string, n_chars int"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    words = {"en": "the cat sat on a mat while it was raining".split(), "fr": "le chat est assis sur un tapis quand il pleut".split()}
    line = lambda lang: " ".join(rng.choices(words[lang], k=12)) + f" {rng.randint(0, 10**9)}"
    texts = [(lang, "\n".join(line(lang) for _ in range(6))) for lang in ("en", "fr") for _ in range(20)]
    texts += [texts[3], ("en", None), (None, "qzx wvk jjq xxz kkw " * 20), ("en", texts[0][1].split("\n")[0] + "\n" + line("en"))]
    rows = [(i, t, lang, "s", "clash", "clash", "clash", "clash", len(t or "")) for i, (lang, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_stage_takes_effect(spark, docs):
    known = corpus_pipeline.known_language(spark, docs, "")
    kept = {r["doc_id"] for r in known.collect()}
    assert known.columns == docs.columns and set(range(40)) <= kept and not kept & {41, 42}
    lines = corpus_pipeline.unrepeated_lines(spark, docs, "")
    texts = {r["doc_id"]: r for r in lines.collect()}
    assert lines.columns == docs.columns and len(texts) == 44 and texts[0]["removed"] == "clash"
    assert texts[40]["text"] == "" and texts[40]["n_chars"] == 0
    assert texts[43]["text"].count("\n") == 0 and texts[43]["n_chars"] == len(texts[43]["text"])
    single = corpus_pipeline.one_of_each(spark, docs, "")
    assert single.columns == docs.columns and 40 not in {r["doc_id"] for r in single.collect()}
    assert corpus_pipeline.weighted_sources(spark, docs, "").columns == docs.columns
    assert corpus_pipeline.token_ids(spark, docs, "").where("not decodes").count() == 0
