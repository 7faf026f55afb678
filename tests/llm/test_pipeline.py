"""Test each corpus pipeline stage on a synthetic corpus with injected defects."""

import pytest

import corpus_pipeline
from gaugebook.workspace import materialize
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    junk,
    prose,
    with_conflicting_columns,
)

FOOTER = "the footer of a template"
CLEAN = {n: prose(n, 150) for n in range(120)} | {120: prose(120, 6_000)}
JUNK = {n: junk(n) for n in range(200, 230)}
PARTLY_JUNK = {n: f"{prose(n, 900)}\n{junk(n, 100)}" for n in range(300, 315)}
DUPLICATES = {
    400: CLEAN[50],
    401: replace_random_words(CLEAN[51], 1, 1),
    402: f"{FOOTER}\n{CLEAN[52]}",
}
SHORT = {500: None, 501: "", 502: prose(1, 20)}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    with_footer = {n: f"{CLEAN[n]}\n{FOOTER}" for n in range(10)}
    texts = CLEAN | with_footer | JUNK | PARTLY_JUNK | DUPLICATES | SHORT
    docs = documents(spark, texts.values(), texts, [f"site{n % 7}" for n in texts])
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(n, int(n in CLEAN)) for n in [*range(60, 120), *JUNK, *PARTLY_JUNK]] + [
        (0, None),
        (60, 1),
    ]
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_defects(spark, data_dir):
    docs, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, data_dir), name)
        assert output_df.dtypes == docs.dtypes
        removed_ids.append(
            {
                doc_id
                for (doc_id,) in set(collect_sorted(docs, "doc_id"))
                - set(collect_sorted(output_df, "doc_id"))
            }
        )
        docs = output_df
    assert removed_ids == [{*JUNK, *SHORT}, {*PARTLY_JUNK}, set(), {*DUPLICATES}]
    assert collect_sorted(docs, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in CLEAN.items()
    ]


def test_pipeline_packs_every_clean_document(spark, data_dir):
    chunks = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(row.doc_id for row in chunks if row.piece == 0) == list(CLEAN)
    assert {row.doc_id for row in chunks if row.piece > 0} == {120}
    assert all(
        len(row.token_ids) == 4 * row.length <= 4 * (4096 - row.offset)
        for row in chunks
    )
    assert (
        len({row.sequence_id for row in chunks})
        <= sum(row.length for row in chunks) // 4096 + 2
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, data_dir, name, stage):
    clean_rows = [(None, CLEAN[0]), (1, CLEAN[1]), (1, CLEAN[1])]
    ids, texts = zip(*clean_rows, *enumerate(EDGE_CASE_TEXTS, 10))
    docs = documents(spark, texts, ids, [None] * len(ids))
    output_columns = (
        "kept",
        "score",
        "predicted",
        "n_removed_lines",
        "token_ids",
        "length",
    )
    output_ids = [
        row.doc_id
        for row in stage(
            spark, with_conflicting_columns(docs, *output_columns), data_dir
        ).collect()
    ]
    assert (output_ids.count(None), output_ids.count(1)) == (
        1,
        1 if name == "near_dedup" else 2,
    )
    if name != "quality_classifier":
        assert len(set(output_ids) - {None, 1}) == (
            0 if name == "quality_rules" else len(EDGE_CASE_TEXTS)
        )
    assert stage(spark, documents(spark, []), data_dir).collect() == []


def test_drops_boilerplate_only_documents(spark, data_dir):
    docs = documents(
        spark, [f"{FOOTER}\n", *(f"{n}\n{FOOTER}" for n in range(4))], sources="abcde"
    )
    assert collect_sorted(
        corpus_pipeline.strip_boilerplate(spark, docs, data_dir), "text"
    ) == [(str(n),) for n in range(4)]


def test_keeps_one_copy_of_syndicated_text(spark, data_dir):
    docs = documents(spark, [CLEAN[0]] * 6, range(10, 16), "abcdef")
    assert collect_sorted(
        corpus_pipeline.strip_boilerplate(spark, docs, data_dir), "doc_id", "text"
    ) == [(10, CLEAN[0])]
