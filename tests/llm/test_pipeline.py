import numpy as np

import corpus_pipeline
from vacanteflow.llm.tokens import load, vocabulary_path
from vacanteflow.session import scratch_path




def test_stages_take_effect(spark):
    def prose(name, n=120):
        return " ".join(f"the {name}{i} {i}{name} x{name}{i}" for i in range(n // 4))

    shared = prose("shared")
    rows = [
        (1, prose("first") + "\n" + shared), (2, prose("second") + "\n" + shared),  # a shared passage
        (3, prose("third")), (4, prose("third") + " more"),  # near copies
        (5, "too short"), (6, None), (7, prose("seventh") + " write to made.up@example.org now"),
        (8, " ".join(["|"] * 80)),
    ]
    folder = scratch_path(spark, "pipeline-test")
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect()
    assert len(corpus_pipeline.STAGES) == 5
    texts = {}
    for p in pieces:
        texts[p.doc_id] = texts.get(p.doc_id, b"") + p.ids
    texts = {i: load(vocabulary_path()).decode(np.frombuffer(x, "<u4")[:-1]) for i, x in texts.items()}
    assert texts == {1: rows[0][1], 2: prose("second"), 3: prose("third"), 7: prose("seventh") + " write to [email] now"}


def test_empty_table(spark):
    folder = scratch_path(spark, "pipeline-test")
    spark.createDataFrame([], "doc_id long, text string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
