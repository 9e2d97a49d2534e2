"""Edge-case tests for each pipeline stage, and an end-to-end test on a corpus with injected defects."""

import pytest

import corpus_pipeline
from ledgerloom.storage.scratch import materialize
from tests.llm.corpora import (
    TextGenerator,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import make_df, values

JUNK = range(200, 240)
SHARED_LINES = 300
NEAR_COPY = 301
LEAK = 302
TWO_LINE_LEAKS = 303, 304
UNIQUE_TEXT = TextGenerator(14).text(90)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    gen = TextGenerator(13)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: "\n".join(gen.text(30) for _ in range(1 + doc_id % 5))
        for doc_id in range(200)
    }
    texts |= {doc_id: "### ".join(gen.words(60)) for doc_id in JUNK}
    items = [gen.text(25), f"{gen.text(15)}\n{gen.text(20)}"]
    texts |= {SHARED_LINES: f"{texts[4]}\n{UNIQUE_TEXT}", NEAR_COPY: f"{texts[1]} more"}
    texts |= {LEAK: f"{gen.text(80)} {items[0]}"}
    texts |= {
        doc_id: f"{gen.text(40)}\n{items[1]} {gen.text(40)}"
        for doc_id in TWO_LINE_LEAKS
    }
    labels = [(doc_id, int(doc_id not in JUNK), 0) for doc_id in range(0, 240, 2)]
    documents(spark, list(texts.items())).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, "item_id long, text string", enumerate(items)).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tables):
    mix_df = corpus_pipeline.run(spark, tables)
    assert values(mix_df, "doc_id") == [*range(200), SHARED_LINES]
    assert values(mix_df.filter(f"doc_id = {SHARED_LINES}"), "text", "n_chars") == [
        (UNIQUE_TEXT, len(UNIQUE_TEXT))
    ]


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_preserves_schema_and_rows_on_edge_case_input(spark, tables, stage, rows):
    docs = with_clashing_columns(documents(spark, [(*row, None, None) for row in rows]))
    result_df = materialize(stage(spark, docs, tables), "stage").drop("copy_no")
    assert result_df.dtypes == docs.dtypes
    assert values(result_df, "doc_id", "text", "found") == values(
        docs, "doc_id", "text", "found"
    )
