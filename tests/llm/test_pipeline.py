"""The pipeline's stages over small rows, odd ones included."""

import random

import corpus_pipeline


def test_every_stage_keeps_what_it_should(spark, documents, tmp_path):
    rng = random.Random(1)
    prose = lambda n: " ".join("".join(rng.choices("etaoinshr", k=5)) for _ in range(n))
    leaked = prose(30)
    clean = [prose(80) for _ in range(12)]
    # The address is made up for the test.
    clean.append(prose(40) + " ann@example.com")
    texts = clean + [clean[0], leaked, None, "", "12 34"]
    spark.createDataFrame([(1, leaked)], "item_id long, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(texts)
    docs = docs.union(docs.where("doc_id = 2"))
    columns = docs.columns
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        kept[name] = sorted(r["doc_id"] for r in docs.collect())
        if name != "packing":
            assert docs.columns == columns
        if name == "personal_data":
            text = docs.where("doc_id = 13").first()
            assert text["text"].endswith("[EMAIL]") and text["n_chars"] == len(text["text"])
    assert kept["language"] == sorted([*range(1, 16), 2])
    assert kept["near_duplicates"] == [*range(1, 14), 15]
    assert kept["decontamination"] == kept["personal_data"] == list(range(1, 14))
    assert set(kept["packing"]) == set(range(1, 14))
