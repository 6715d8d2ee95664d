from pathlib import Path

import corpus_pipeline
from floortally.llm.frames import materialize_table
from tests.llm.corpora import index_by_id, generate_words, make_dirty_documents

FOOTER = "this footer closes three documents"
QUESTION = " ".join(generate_words(900, 20))


def write_corpus(spark, folder: Path, texts: dict) -> str:
    docs = make_dirty_documents(spark, texts).selectExpr(
        "*",
        "IF(doc_id % 7 = 0, NULL, 'en') AS lang",
        "'src' || nullif(doc_id % 4, 0) AS source",
        "0L AS n_chars",
    )
    labels = [(doc_id, int(doc_id < 60)) for doc_id in texts if doc_id < 100]
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").coalesce(1).write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.sql(f"SELECT 1L AS item_id, '{QUESTION}' AS text").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    texts = {doc_id: " ".join(generate_words(doc_id, 200)) for doc_id in range(60)}
    # Synthetic, deliberately corrupted text for the quality filter to remove.
    texts |= {
        doc_id: "$$$ ".join(generate_words(doc_id, 200)).upper()
        for doc_id in [*range(60, 90), 100]
    }
    texts |= {doc_id: f"{texts[doc_id]}\n{FOOTER}" for doc_id in (1, 2, 3)}
    texts |= {
        50: " ".join(generate_words(50, 100_000)),
        51: None,
        52: "",
        53: None,
        54: "",
    }
    texts |= {
        101: texts[4],
        102: texts[4] + " more",
        103: " ".join(generate_words(103, 180)) + " " + QUESTION,
    }
    folder = write_corpus(spark, tmp_path, texts)

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    removed_ids = []
    expected_dtypes, before = docs.dtypes, texts
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_table(stage(spark, docs, folder), name)
        after = index_by_id(docs)
        removed_ids.append(before.keys() - after.keys())
        assert docs.dtypes == expected_dtypes
        before = after
    assert removed_ids == [{*range(60, 90), 100}, set(), {52, 53, 54, 101, 102}, {103}]
    assert [after[doc_id].text.endswith(FOOTER) for doc_id in (1, 2, 3)] == [
        False,
        False,
        True,
    ]
    assert after[1].n_chars == len(after[1].text)

    mixed_rows = corpus_pipeline.mix(spark, docs, folder).collect()
    assert mixed_rows and all(
        row.text and row.text == after[row.doc_id].text for row in mixed_rows
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}))
    assert result.columns[-2:] == ["epoch", "draw"] and result.count() == 0
