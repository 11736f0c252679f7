"""The whole corpus pipeline on a small table made up for this test."""

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents_and_drops_copies(spark, tmp_path):
    rnd = random.Random(11)
    vocabulary = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(3, 8))) for _ in range(500)]
    clean = [" ".join(rnd.choice(vocabulary) for _ in range(80)) for _ in range(60)]
    junk = [" ".join(f"{rnd.choice(vocabulary)} ###$$" for _ in range(80)) for _ in range(8)]
    texts = [*clean, clean[0], f"{clean[1]} end", *junk, "", None]
    rows = [(i, t, "en", "web" if i % 2 else None, len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Sources get their targets by weight, so some clean documents may go and others stay twice.
    assert {r.doc_id for r in got} <= set(range(60)) and len(got) > 60
    assert all(r.decodes and r.text == texts[r.doc_id] and len(r.piece_ids) > 0 for r in got)
