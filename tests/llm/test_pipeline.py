import corpus_pipeline
from cardhouse.llm.common.documents import read_table
from cardhouse.runtime.scratch import materialize
from tests.llm.support import (
    COLLIDING_COLUMNS,
    replace_random_words,
    generate_text,
    write_corpus,
)
from tests.support.readme import run_example
from tests.support.rows import collect_rows, collect_values


def test_each_stage_applies_its_filter_and_preserves_all_columns(spark, tmp_path):
    footer = generate_text("footer", 8)
    benchmark_item = generate_text("item", 30)
    story = generate_text("story", 200)
    texts = [
        *((1, None), (2, ""), (3, "12 345"), (0, footer)),
        *((n, f"{generate_text(n, 40)}\n{footer}") for n in (4, 5, 6)),
        *((7, story), (7, story), (8, replace_random_words(story, 1, 1))),
        (9, f"{generate_text(9, 30_000)} {benchmark_item}"),
        (None, generate_text("nameless", 40)),
    ]
    rows = [
        *((doc_id, text, "aa", "web") for doc_id, text in texts),
        (10, generate_text(10, 40), None, None),
    ]
    corpus_dir = write_corpus(tmp_path, rows, [benchmark_item, None])
    docs_df = input_df = read_table(spark, corpus_dir, "documents")

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = outputs[name] = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.drop("epoch").dtypes == input_df.dtypes
        assert collect_rows(
            docs_df.select(*(f"`{column}`" for column in COLLIDING_COLUMNS)).distinct()
        ) == [("clash",) * len(COLLIDING_COLUMNS)]

    assert collect_values(outputs["language_id"], "doc_id") == [
        0,
        4,
        5,
        6,
        7,
        7,
        8,
        9,
        10,
        None,
    ]
    assert collect_values(
        outputs["line_dedup"].where("n_chars = length(text)"), "doc_id"
    ) == [4, 5, 6, 7, 7, 8, 9, 10, None]
    assert collect_values(
        outputs["line_dedup"].where(f"contains(text, '{footer}')"), "doc_id"
    ) == [6]
    assert collect_values(outputs["jaccard_join"], "doc_id") == [
        4,
        5,
        6,
        7,
        9,
        10,
        None,
    ]
    assert collect_values(outputs["decontamination"], "doc_id") == [
        4,
        5,
        6,
        7,
        10,
        None,
    ]
    assert collect_values(outputs["source_mixing"].where("epoch = 1"), "doc_id") == [
        4,
        5,
        6,
        7,
        10,
        None,
    ]
    assert 10 in collect_values(outputs["source_mixing"].where("epoch = 2"), "doc_id")


def test_readme_example_writes_empty_mix_for_empty_corpus(spark, tmp_path):
    run_example("/data/corpus", write_corpus(tmp_path, []))
    assert spark.read.parquet(str(tmp_path / "mix")).isEmpty()
