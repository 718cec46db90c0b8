import re
from collections import Counter

import duckdb
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    table,
    with_conflicting_columns,
)
from tillhouse.check_sql import get_reference_sql
from tillhouse.llm import queries


@pytest.mark.parametrize("query", [queries.nearest_embeddings, queries.url_verdicts])
def test_query_matches_reference_sql(spark, medium_data, query):
    connection = duckdb.connect()
    for name in ("embeddings", "pages"):
        connection.read_parquet(f"{medium_data}/{name}.parquet").create_view(name)
    expected = Counter(connection.sql(get_reference_sql(query.__name__)).fetchall())
    assert expected and to_multiset(query(spark, medium_data)) == expected


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.source_mixture, queries.quality_verdicts]
)
def test_plan_has_no_python_operators_or_cross_joins(spark, small_data, query, capsys):
    query(spark, small_data).explain()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.fixture(scope="module")
def awkward_folders(spark, tmp_path_factory) -> tuple[str, str]:
    """Return two data directories: edge-case tables with extra columns, and empty tables with the same schemas."""
    pages = [(1, None, None), (2, "", ""), (3, "http://a.example.com/en/", "<p>a")]
    vectors = [
        (0, [1.0, 2.0]),
        (1, [0.5, 0.5]),
        (50, None),
        (3, [None, 1.0]),
        (4, [float("nan"), 1.0]),
    ]
    tables = {
        "documents": table(spark, EDGE_CASE_DOCUMENTS),
        "pages": table(spark, pages, "page_id long, url string, html string"),
        "embeddings": table(spark, vectors, "vec_id long, embedding array<float>"),
    }
    edge_case_dir, empty_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("odd", "empty")
    )
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{edge_case_dir}/{name}.parquet")
        with_conflicting_columns(df).limit(0).write.parquet(
            f"{empty_dir}/{name}.parquet"
        )
    return edge_case_dir, empty_dir


@pytest.mark.parametrize(
    "query",
    [
        queries.page_texts,
        queries.license_labels,
        queries.stored_token_ids,
        queries.nearest_embeddings,
        queries.document_languages,
        queries.near_duplicates,
        queries.url_verdicts,
        queries.source_mixture,
        queries.quality_verdicts,
        queries.packed_pieces,
    ],
)
def test_query_handles_edge_cases_empty_tables_and_column_pruning(
    spark, awkward_folders, query
):
    edge_case_df, empty_df = (query(spark, data_dir) for data_dir in awkward_folders)
    assert empty_df.dtypes == edge_case_df.dtypes and empty_df.collect() == []
    rows = edge_case_df.collect()
    assert len(rows) == edge_case_df.count() > 0
    for name in edge_case_df.columns:
        projected_rows = edge_case_df.select(f"`{name}`").collect()
        assert sorted(repr(row[0]) for row in projected_rows) == sorted(
            repr(row[name]) for row in rows
        )
