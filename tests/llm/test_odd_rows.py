"""Every operator and pipeline stage on odd rows: nulls in all columns, repeated rows, clashing column names, no rows."""

import pytest
from pyspark.sql import functions as F
from tidewater.llm import (
    decontamination,
    license_scan,
    line_dedup,
    near_duplicates,
    packing,
    quality_cotraining,
    quality_rules,
    secret_scan,
    token_files,
    toxicity,
)

NAMES = "score spans n_lines n_dropped kept component_id length start item_id window position band key label trusted document".split()
QUERIES = [
    near_duplicates.near_duplicate_documents,
    quality_cotraining.page_quality,
    quality_rules.quality_rules,
    packing.packed_sequences,
    license_scan.document_licenses,
    line_dedup.line_dedup,
    secret_scan.document_secrets,
    token_files.token_file_round_trip,
    toxicity.toxicity_scores,
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def tables(request, spark, tmp_path_factory):
    """Documents, labels and benchmark; all rows are made up for the test."""
    base = str(tmp_path_factory.mktemp(request.param))
    rows = [(1, "one two three four five six", "en", "web", 27), (1, "one two three four five six", "en", "web", 27), (2, None, None, None, None), (None, "a b c", "en", None, 5), (None, None, None, None, None), (3, "", "en", "web", 0)]
    labels, items = [(1, 1, 0), (3, 0, 1), (None, None, None), (2, None, 1)], [(1, "what is two plus two and three"), (None, "x"), (2, None)]
    if request.param == "empty":
        rows = labels = items = []
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.withColumns({c: F.lit("mine") for c in NAMES}).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base, len(rows)


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_every_row_has_a_result(spark, tables, query):
    base, n = tables
    assert len(query(spark, base).collect()) == n


def test_nothing_is_contaminated(spark, tables):
    assert decontamination.contaminated_documents(spark, tables[0]).count() == 0
