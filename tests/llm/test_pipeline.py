"""The corpus pipeline from stored documents to token ids."""

import random

import corpus_pipeline
from tillroll.llm import byte_bpe


def test_rows_with_null_and_repeated_ids(spark, work_dir):
    draw = random.Random(5)
    # Made-up texts of random words.
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    leak, long, short = text(30), text(30), text(4)
    without_id, same_id = [text(30) for _ in range(5)], [text(30) for _ in range(3)]
    kept = [*((None, t) for t in without_id), *((3, t) for t in same_id), (1, long), (2, short)]
    docs = [*kept, (1, long), (1, long), (2, short), (2, short), (None, leak), (3, f"{leak} {text(3)}"), (7, short)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{work_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{work_dir}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    encoded = corpus_pipeline.run(spark, work_dir)
    tokens = byte_bpe.encode(spark.createDataFrame(kept, "doc_id long, text string"))
    as_rows = lambda df: sorted((str(r.doc_id), r.ids) for r in df.collect())
    assert as_rows(encoded) == as_rows(tokens)
