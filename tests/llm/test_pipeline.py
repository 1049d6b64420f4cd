"""Test the pipeline stages on synthetic documents with known defects. All credentials are fake."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from lakelore.execution import materialize
from lakelore.llm.corpus import SCHEMAS
from lakelore.llm.stages import run_stages, stage_sizes
from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows, to_tuples

BENCHMARK_ITEM = generate_text(77, 30)


@pytest.fixture
def folder(spark, tmp_path):
    """Write labels, a benchmark and an empty documents table, and return their directory."""
    tables = {
        "documents": [],
        "labels": [{"doc_id": n, "quality": 1, "toxic": 0} for n in range(20)] + [{}],
        "benchmark": [{"item_id": 1, "text": BENCHMARK_ITEM}, {}],
    }
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_each_stage_filters_or_redacts_only_its_target_rows(spark, folder):
    clean = [(n, generate_text(n, 300)) for n in range(30)] + [
        (None, generate_text(30, 20_000))
    ]
    secret = [(40, f"{generate_text(40, 300)} password=hunter22 end")]
    redacted = [(40, f"{generate_text(40, 300)} [SECRET] end")]
    leaks = [(50, f"{generate_text(50, 100)} {BENCHMARK_ITEM}")]
    duplicates = [
        (60, generate_text(1, 300)),
        (61, generate_text(1, 300).capitalize()),
        (2, generate_text(2, 300)),
    ]
    low_quality = [
        (70, generate_text(70, 100).upper()),
        (71, None),
        (72, ""),
        (25, "### " * 99),
    ]
    expected_by_stage = [
        clean + rest
        for rest in (secret + leaks + duplicates, secret + leaks, secret, redacted)
    ]

    docs_df = input_df = documents(spark, expected_by_stage[0] + low_quality)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), rows in zip(filters, expected_by_stage, strict=True):
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(docs_df, documents(spark, rows))
    packed_ids = to_tuples(
        pack(spark, docs_df, folder).where("start = 0").select("doc_id")
    )
    assert_same_rows(packed_ids, [(doc_id,) for doc_id, _ in expected_by_stage[-1]])


def test_empty_input_returns_no_sequences(spark, folder):
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_interrupted_run_resumes_after_last_completed_stage(spark, folder, out):
    applied_filters = []

    def make_filter_stage(condition):
        def stage(spark, docs_df, data_dir):
            applied_filters.append(condition)
            return docs_df.where(condition)

        return stage

    stages = [
        ("even", make_filter_stage("doc_id % 2 = 0")),
        ("late", make_filter_stage("doc_id > 5")),
    ]
    docs_df = documents(spark, [(n, "text") for n in range(10)])
    run_stages(docs_df, stages, folder, out)
    (success_marker,) = Path(out).glob("late/*/_SUCCESS")
    success_marker.unlink()
    assert_same_rows(stage_sizes(spark, stages, out).drop("folder"), [(1, "even", 5)])

    assert_same_rows(
        run_stages(docs_df, stages, folder, out).select("doc_id"), [(6,), (8,)]
    )
    assert applied_filters == ["doc_id % 2 = 0", "doc_id > 5", "doc_id > 5"]
    assert_same_rows(stage_sizes(spark, stages, out).select("rows"), [(5,), (2,)])
