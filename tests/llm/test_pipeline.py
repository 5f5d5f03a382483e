import os

import corpus_pipeline
from pactum.llm.decontamination import drop_contaminated
from pactum.llm.near_duplicates import drop_near_duplicates
from pactum.llm.personal_data import mask_personal_data
from pactum.llm.quality import drop_low_quality, train_quality_model
from pactum.llm.spans import personal_spans
from pactum.sources.tables import read_table


def test_every_stage_takes_effect_on_what_is_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = read_table(spark, folder, "documents")
    left = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert kept.schema == docs.schema
        rows = kept.collect()
        ids = {r.doc_id for r in rows}
        assert len(ids) == len(rows) and ids <= left
        assert (len(ids) == len(left)) == (name == "personal_data")
        docs, left = kept, ids
    assert not any(personal_spans(r.text) for r in rows) and all(r.n_chars == len(r.text) for r in rows)
    packed = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == left


def test_stages_keep_columns_named_like_their_helpers(spark):
    names = ["row_key", "_spans", "key", "score", "leak_doc_id", "leak_key", "doc", "_doc_id", "n_words"]
    rows = [(i, f"Mail ann{i}@example.org about the {word} report of this year.", *names) for i, word in enumerate(["first", "second", "third"])]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    items = spark.createDataFrame([(1, "about the third report of this year.")], "item_id long, text string")
    model = train_quality_model(docs, labels)
    for stage in (lambda d: drop_low_quality(d, model, 0.0), drop_near_duplicates, lambda d: drop_contaminated(d, items), mask_personal_data):
        out = stage(docs)
        assert out.columns == docs.columns
        assert out.count() and all(tuple(r)[2:] == tuple(names) for r in out.collect())
