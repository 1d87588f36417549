"""Test the pipeline on a small synthetic corpus with a case for each stage."""

import pytest

import corpus_pipeline
from claimtrail.llm.frames import materialize_table
from tests.llm.support import generate_text
from tests.support.frames import collect_multiset, create_df

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "score int, row int, spans int, n_hit int, `a.b` int"
)
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)}
ITEM = generate_text("item", 90)
START = generate_text("start", 120)
END = generate_text("end", 120)
SPECIAL_CASE_TEXTS = {
    100: None,
    101: "",
    102: CLEAN_TEXTS[7],
    103: CLEAN_TEXTS[8].replace(" ", "  "),
    104: f"{START} {ITEM}",
    105: ITEM,
    106: f"{END} ana@example.org",
    None: generate_text("no id", 150),
    **{
        doc_id: " $$$ ".join(generate_text(doc_id, 50).split())
        for doc_id in range(200, 215)
    },
}


def table(spark, texts):
    rows = [
        (doc_id, text, None, "web", len(text or ""), 1, 2, 3, 4, 5)
        for doc_id, text in texts
    ]
    return create_df(spark, rows, SCHEMA)


def write_corpus(spark, folder, texts):
    labels = [(doc_id, 1) for doc_id in CLEAN_TEXTS] + [(200, 0), (201, None)]
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    benchmark = create_df(spark, [(1, ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, tmp_path):
    folder = write_corpus(
        spark,
        tmp_path,
        [*CLEAN_TEXTS.items(), *SPECIAL_CASE_TEXTS.items(), (9, CLEAN_TEXTS[9])],
    )
    filtered = CLEAN_TEXTS | {
        doc_id: SPECIAL_CASE_TEXTS[doc_id] for doc_id in (102, 103, 104, 105, 106, None)
    }
    deduplicated = {
        doc_id: text for doc_id, text in filtered.items() if doc_id not in (102, 103)
    }
    decontaminated = {
        doc_id: text for doc_id, text in deduplicated.items() if doc_id != 105
    }
    decontaminated[104] = f"{START} "
    masked = decontaminated | {106: f"{END} [EMAIL]"}
    expected = [
        [*filtered.items(), (9, CLEAN_TEXTS[9])],
        deduplicated.items(),
        decontaminated.items(),
        masked.items(),
    ]

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for (name, stage), expected_texts in zip(corpus_pipeline.STAGES, expected):
        docs = materialize_table(stage(spark, docs, folder))
        assert docs.dtypes == table(spark, []).dtypes, name
        assert collect_multiset(docs) == collect_multiset(
            table(spark, expected_texts)
        ), name
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert collect_multiset(packed, "doc_id") == {(doc_id,): 1 for doc_id in masked}


def test_benchmark_search_runs_once_without_shuffle(spark, tmp_path, capsys):
    folder = write_corpus(spark, tmp_path, CLEAN_TEXTS.items())
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.cut_benchmark_passages(spark, docs, folder).explain()
    plan = capsys.readouterr().out
    assert plan.count("by_chunk(") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "texts", [{}, {1: CLEAN_TEXTS[1], 2: CLEAN_TEXTS[2], 3: CLEAN_TEXTS[1]}]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, texts):
    packed = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts.items()))
    assert collect_multiset(packed, "doc_id", "sequence_id") == {
        (doc_id, 0): 1 for doc_id in texts if doc_id < 3
    }
