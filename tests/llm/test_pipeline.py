"""All stages of the corpus pipeline on a small table. Its texts and credentials are made up."""

import random

import corpus_pipeline

RNG = random.Random(3)
WORDS = {"aa": "the house and river with stone from old garden light".split(), "bb": "der fluss und haus mit stein aus alten garten licht".split()}


def prose(lang, size=60):
    return " ".join(RNG.choice(WORDS[lang]) + RNG.choice(["", "", "s", "en"]) for _ in range(size))


def test_stages_in_order(spark):
    texts = [(prose(lang) + ("\nAll rights reserved" if i < 12 else ""), lang) for i in range(40) for lang in ("aa", "bb")]
    copies = [(texts[50][0], "aa")] * 3
    odd = [("ќљњџ ђћџљ " * 30, None), (None, None), (prose("aa") + " password = abcdef123456ghijkl", "aa")]
    rows = [(i, t, lang, "s", len(t or ""), {"k": "v"}, 7) for i, (t, lang) in enumerate([*texts, *copies, *odd])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, about map<string,string>, n_lines int")
    found = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = found[name] = corpus_pipeline.store_table(stage(spark, docs, ""), "stage")
    kept, lines, single, clean, packed = found.values()
    assert kept.count() == len(rows) - 2
    assert lines.columns == kept.columns and lines.count() == kept.count()
    assert lines.filter("text like '%rights%' or n_lines != 7 or about['k'] != 'v' or n_chars != length(text)").count() == 0
    assert single.count() == kept.count() - 3
    secret = clean.filter(f"doc_id = {len(rows) - 1}").first()
    assert clean.count() == single.count() and "abcdef123456ghijkl" not in secret.text and secret.n_lines == 7
    assert packed.select("doc_id").distinct().count() == clean.count()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.store_table(stage(spark, docs, ""), "empty-stage")
    assert docs.count() == 0
