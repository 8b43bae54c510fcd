import os

import corpus_pipeline
from runqc.llm.exact_dedup import exact_duplicates


def test_each_stage_keeps_columns_and_takes_odd_rows(spark, documents, no_documents, small):
    for docs in (documents, no_documents):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, small)
            assert kept.columns == docs.columns
            assert kept.count() <= docs.count()
        corpus_pipeline.STAGES[-1][1](spark, docs, small).collect()


def test_pipeline_packs_only_what_the_stages_keep(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    packed = corpus_pipeline.run(spark, folder).select("doc_id").distinct()
    groups = exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    per_group = groups.join(packed, "doc_id").groupBy("keep_id").count()
    assert packed.count() > 300
    assert per_group.where("count > 1").count() == 0
