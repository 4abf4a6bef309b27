"""The corpus pipeline end to end, on invented documents with odd rows."""

import random

import corpus_pipeline


def test_stages_keep_their_contract(spark, tmp_path):
    rng = random.Random(1)
    text = lambda: " ".join("".join(rng.choices(["ta", "ri", "mo", "len"], k=3)) for _ in range(60))
    texts = [text() for _ in range(30)]
    rows = [(i, t, "aa", f"s{i % 4}", len(t)) for i, t in enumerate([*texts, texts[0], texts[0]])]
    rows += [(None, text(), "aa", "s1", 9)]
    rows += [(100, None, "aa", None, None), (101, "", None, "s1", 0), (102, "123", "aa", "s1", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(path := f"{tmp_path}/{k}")
        docs = spark.read.parquet(path)
        kept.append({r.doc_id for r in docs.collect()})
        if k < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert kept[0] == kept[1] == {None, *range(32)} and kept[2] == {None, *range(30)} and kept[3] == kept[4] <= kept[2]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() >= len(kept[4])
