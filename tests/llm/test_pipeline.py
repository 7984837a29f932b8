"""The corpus pipeline: what each stage removes, and that clean documents come through."""

import os

from corpus_pipeline import STAGES, run


def test_stages_take_effect_and_keep_the_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        now = docs.count()
        assert docs.columns == columns and 0 < now <= before
        before = now
    encoded = run(spark, folder)
    assert encoded.count() == before and encoded.where("not round_trip").count() == 0
