"""The whole corpus pipeline on small made-up documents, each planted for one of its stages."""

import random

import corpus_pipeline


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    rng = random.Random(8)
    words = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ro", "su") for b in ("ba", "de", "fi", "go", "hu", "ja")]

    def good(size=60):
        return " ".join(rng.choices(words, k=size))
    question = good(20)
    texts = {k: good() for k in range(100)} | {k: "win cash now click " * 12 + rng.choice(words) for k in range(100, 140)}
    texts |= {200: texts[1], 201: f"{good(5)} {question} {good(5)}", 202: good() + " write to someone@example.org", 203: None}
    docs = spark.createDataFrame([(k, t, "en", "made", len(t or "")) for k, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, int(k < 100), 0) for k in range(140)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    folder, kept = str(tmp_path), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert {*range(100), 200, 201, 202} <= set(kept["quality"]) and not set(kept["quality"]) & {*range(100, 140)}
    assert set(kept["quality"]) - set(kept["near-duplicates"]) == {200}
    assert set(kept["near-duplicates"]) - set(kept["decontamination"]) == {201}
    assert kept["personal data"][202].endswith("write to [EMAIL]")
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == set(kept["personal data"])
