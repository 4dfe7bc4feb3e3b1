"""Tests for the built-in corpus queries and the pipeline, on sample and edge-case tables."""

import inspect
import zlib
from collections import Counter
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, generate_prose
from tickloom.llm import queries, queries_sql
from tickloom.llm.__main__ import main
from tickloom.llm.tables import read_table
from tickloom.sources.inputs import get_input_path
from tickloom.sources.scratch import materialize

QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
]
TEXT, LONG = pa.string(), pa.int64()
SCHEMAS = {
    "documents": dict(
        doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, score=TEXT, size=TEXT
    ),
    "pages": dict(page_id=LONG, url=TEXT, html=TEXT),
    "labels": dict(doc_id=LONG, toxic=pa.int32()),
    "benchmark": dict(item_id=LONG, text=TEXT),
}


def write_corpus(data_dir, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)),
            get_input_path(data_dir, name),
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    texts = list(
        enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(Random(1), 300)])
    )
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            (i, text, [None, "a", "b"][i % 3], [None, "s"][i % 2]) for i, text in texts
        ],
        pages=[(i, None, text) for i, text in texts],
        labels=[(i, [None, 0, 0, 0, 1][i % 5]) for i, _ in texts],
        benchmark=[(None, None), (1, "")],
    )


@pytest.fixture(scope="module")
def keyless_corpus(tmp_path_factory, odd_corpus) -> str:
    """Write the edge-case tables with every row duplicated, plus two all-null rows each."""
    tables = {
        name: collect_sorted_rows(pq.read_table(get_input_path(odd_corpus, name)))
        for name in SCHEMAS
    }
    duplicated = {name: [*rows, ()] * 2 for name, rows in tables.items()}
    return write_corpus(tmp_path_factory.mktemp("keyless-corpus"), **duplicated)


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture
def workers_without_the_library(spark, tmp_path_factory, monkeypatch):
    """Prevent Python workers from importing tickloom from the working directory or an install."""
    stub_dir = tmp_path_factory.getbasetemp() / "no-library"
    stub_dir.mkdir(exist_ok=True)
    (stub_dir / "tickloom.py").write_text(
        "raise ImportError('not installed on this executor')"
    )
    monkeypatch.setitem(spark.sparkContext.environment, "PYTHONPATH", str(stub_dir))
    monkeypatch.setitem(spark.sparkContext.environment, "PYTHONSAFEPATH", "1")


@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_result_per_edge_case_row(
    spark, keyless_corpus, workers_without_the_library, query
):
    id_counts = Counter(row[0] for row in query(spark, keyless_corpus).collect())
    assert id_counts == dict.fromkeys([*range(21), None], 2)


@pytest.mark.parametrize("tables", ["regular_dir", "odd_corpus"])
@pytest.mark.parametrize("query", [queries.repeated_text, queries.archive_round_trip])
def test_query_matches_reference_sql(spark, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(get_input_path(data_dir, name)).create_view(name)
        expected = pa.table(
            connection.sql(getattr(queries_sql, query.__name__.upper())).arrow()
        )
    actual = query(spark, data_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_sorted_rows(expected))


@pytest.mark.parametrize(
    ("query", "truth", "agrees", "least"),
    [
        (
            queries.document_languages,
            "documents",
            "if(held_out, lang = lang_pred, NULL)",
            0.995,
        ),
        (
            queries.toxicity_scores,
            "labels",
            "if(held_out, toxic = predicted, NULL)",
            0.98,
        ),
        (
            queries.quality_verdicts,
            "labels",
            "if(base_failed, NULL, quality = int(kept))",
            0.99,
        ),
    ],
)
def test_accuracy_on_unseen_rows(spark, large_dir, query, truth, agrees, least):
    labeled_df = query(spark, large_dir).join(
        read_table(spark, large_dir, truth), "doc_id"
    )
    assert labeled_df.selectExpr(f"avg(int({agrees}))").first()[0] >= least


def test_held_out_labels_do_not_affect_scores(spark, regular_dir, tmp_path):
    labels = collect_sorted_rows(
        read_table(spark, regular_dir, "labels").select("doc_id", "toxic")
    )
    flipped = [
        (i, toxic if zlib.crc32(str(i).encode()) % 5 else 1 - toxic)
        for i, toxic in labels
    ]
    docs = collect_sorted_rows(
        read_table(spark, regular_dir, "documents").select("doc_id", "text")
    )
    rescored_df = queries.toxicity_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=flipped)
    )
    assert collect_sorted_by_id(rescored_df) == collect_sorted_by_id(
        queries.toxicity_scores(spark, regular_dir)
    )


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.shuffled_shards, queries.quality_verdicts]
)
def test_native_queries_run_without_python_workers(
    spark, odd_corpus, query, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    assert query(spark, odd_corpus).toArrow().num_rows == 21


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(2)
    benchmark_text = generate_prose(rng, 30)
    # "zorgle" is a synthetic placeholder for a toxic term.
    texts = [generate_prose(rng, 80) + " zorgle" * (i % 10 == 0) for i in range(400)]
    texts += [
        texts[1].upper(),
        f"{generate_prose(rng, 50)} {benchmark_text} {generate_prose(rng, 50)}",
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (i, text, "a", "ab"[i % 3 == 0], "mine", "too")
            for i, text in enumerate(texts)
        ],
        labels=[(i, int(i % 10 == 0)) for i in range(300)],
        benchmark=[(0, benchmark_text)],
    )
    docs_df, ids_by_stage = read_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == list(SCHEMAS["documents"])
        docs_df = materialize(stage(spark, docs_df, data_dir), "stage")
        ids_by_stage.append(Counter(row.doc_id for row in docs_df.collect()))
    non_toxic_ids = [i for i in range(400) if i % 10]
    assert ids_by_stage[:3] == [
        Counter([*non_toxic_ids, *extra]) for extra in ([400, 401], [401], [])
    ]
    assert (
        ids_by_stage[3] == ids_by_stage[4]
        and ids_by_stage[3].keys() < ids_by_stage[2].keys()
    )
    upweighted_count = sum(
        copies for i, copies in ids_by_stage[3].items() if i % 3 == 0
    )
    assert (upweighted_count, ids_by_stage[3].total()) == (240, 360)
    assert Counter(row.shard for row in docs_df.collect()) == dict.fromkeys(
        range(24), 15
    )


@pytest.mark.parametrize("tables", ["keyless_corpus", "empty_corpus"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, tables):
    result_df = corpus_pipeline.run(spark, request.getfixturevalue(tables))
    assert result_df.columns == [*SCHEMAS["documents"], "shard", "slot"]
    assert result_df.isEmpty() == (tables == "empty_corpus")


def test_query_runs_from_cli(spark, odd_corpus, tmp_path):
    main(["quality-verdicts", "--data", odd_corpus, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 21
