"""Test every job and pipeline stage on sample, edge-case and empty tables."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewmart.definitions import get_query_sql
from reviewmart.llm import queries
from reviewmart.llm.corpus import DOCUMENT_COLUMNS
from tests.builders import write_rows
from tests.compare import assert_rows_equal, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    documents,
    replace_words,
    generate_text,
)
from tests.runs import get_physical_plan

PER_ROW_JOBS = (
    queries.language_model_scores,
    queries.secret_spans,
    queries.toxicity_scores,
    queries.quality_verdicts,
)
PER_ID_JOBS = (
    queries.benchmark_contamination,
    queries.perplexity_quality,
    queries.passage_dedup,
    queries.byte_dedup,
    queries.packed_pieces,
    queries.near_duplicate_groups,
)
JOBS = (*PER_ROW_JOBS, *PER_ID_JOBS)

BENCHMARK_ITEM = generate_text(50, 40)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, generate_text(1, 200))] * 2,
    *[
        (21, "lesser text"),
        (21, "the greater text"),
        (None, generate_text(2, 90)),
        (None, None, None),
    ],
    *[
        (22, generate_text(1, 200), None),
        (23, generate_text(3, 60_000)),
        (2**63 - 1, BENCHMARK_ITEM),
        (-(2**63), BENCHMARK_ITEM),
    ],
]
CONFLICTING_COLUMNS = "n_words kept score words row secrets ids piece shard component_id size model".split()


def write_corpus(data_dir, rows, labels=(), items=()):
    pq.write_table(make_documents(rows), data_dir / "documents.parquet")
    columns = dict.fromkeys(["doc_id", "quality", "toxic"], "bigint")
    write_rows(data_dir / "labels.parquet", columns, labels)
    write_rows(
        data_dir / "benchmark.parquet", {"item_id": "bigint", "text": "string"}, items
    )
    return str(data_dir)


def with_conflicting_columns(docs_df):
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def run_all_jobs(spark, data_dir):
    def run_job(job):
        result_df = job(spark.newSession(), data_dir)
        rows = result_df.collect()
        assert "Cartesian" not in get_physical_plan(
            result_df
        ) and "NestedLoop" not in get_physical_plan(result_df)
        return result_df.dtypes, rows

    with ThreadPoolExecutor(5) as pool:
        return {job: pool.submit(run_job, job) for job in JOBS}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    labels = [
        (20, 1, 1),
        (20, 0, 0),
        (None, 1, 1),
        (0, 1, 1),
        (1, None, None),
        (23, 1, 0),
    ]
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (2, None),
        (3, ""),
    ]
    return write_corpus(tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS, labels, items)


@pytest.fixture(scope="module")
def on_odd(spark, odd_dir):
    original_read = queries.read_documents
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            queries,
            "read_documents",
            lambda *args: with_conflicting_columns(original_read(*args)),
        )
        return run_all_jobs(spark, odd_dir)


@pytest.fixture(scope="module")
def on_empty(spark, tmp_path_factory):
    return run_all_jobs(spark, write_corpus(tmp_path_factory.mktemp("none"), []))


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir):
    futures = run_all_jobs(spark, sample_dir)
    return lambda job: futures[job].result()[1]


@pytest.fixture(scope="module")
def labels(sample_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_edge_case_rows_and_conflicting_columns(job, on_odd):
    _, rows = on_odd[job].result()
    id_counts = Counter(row.doc_id for row in rows if getattr(row, "piece", 0) == 0)
    input_ids = [row[0] for row in EDGE_CASE_ROWS]
    assert id_counts == Counter(
        input_ids if job in PER_ROW_JOBS else set(input_ids) - {None}
    )
    assert not any("extra" in tuple(row) for row in rows)


def test_duplicate_doc_ids_resolve_to_max_text(on_odd):
    _, rows = on_odd[queries.passage_dedup].result()
    assert [row.n_words for row in rows if row.doc_id == 21] == [3]


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows_with_same_schema(job, on_empty, on_odd):
    assert on_empty[job].result() == (on_odd[job].result()[0], [])


@pytest.mark.parametrize("job", [job for job in JOBS if get_query_sql(job)])
def test_job_matches_reference_sql(job, on_sample, sample_dir):
    assert_rows_equal(on_sample(job), run_sql(sample_dir, get_query_sql(job))[1])


def test_flags_verbatim_benchmark_items_with_few_extra_matches(on_sample, sample_dir):
    sql = "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    verbatim = {doc_id for (doc_id,) in run_sql(sample_dir, sql)[1]}
    flagged = {
        row.doc_id
        for row in on_sample(queries.benchmark_contamination)
        if row.contaminated
    }
    assert verbatim and verbatim <= flagged and len(flagged) <= 1.2 * len(verbatim)


def test_near_duplicate_groups_report_link_count_per_document(spark, tmp_path):
    # The first two texts are identical and connect to the fourth only through the third.
    texts = [
        *["a b c d e f g"] * 2,
        "a b c d e f g h",
        "a b c d e f g h i",
        "p q r",
        None,
    ]
    groups_df = queries.near_duplicate_groups(
        spark, write_corpus(tmp_path, enumerate(texts))
    )
    assert groups_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    linked_rows = [(0, 3, 0, 2), (1, 3, 0, 2), (2, 4, 0, 3), (3, 5, 0, 1)]
    assert_rows_equal(groups_df, [*linked_rows, (4, 1, 4, 0), (5, 0, 5, 0)])


def test_language_model_beats_unigram_baseline_on_held_out_texts(on_sample):
    held_out = [row for row in on_sample(queries.language_model_scores) if row.held_out]
    assert all(zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in held_out)
    assert mean(row.score > row.base_score for row in held_out) > 0.8


@pytest.mark.parametrize("job", [queries.perplexity_quality, queries.quality_verdicts])
def test_quality_filters_agree_with_labels(job, on_sample, labels):
    labelled = [row for row in on_sample(job) if row.doc_id in labels]
    rows = [row for row in labelled if getattr(row, "reason", None) != "too_short"]
    assert mean(row.kept for row in rows if labels[row.doc_id]["quality"]) > 0.97
    assert mean(row.kept for row in rows if not labels[row.doc_id]["quality"]) < 0.35


def test_toxicity_predictions_agree_with_held_out_labels(on_sample, labels):
    scores = on_sample(queries.toxicity_scores)
    rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert mean(row.predicted for row in rows if labels[row.doc_id]["toxic"]) > 0.6
    assert mean(row.predicted for row in rows if not labels[row.doc_id]["toxic"]) < 0.02


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality_rules", [20, 20, None, 22, 23]),
        ("near_duplicates", [*range(len(EDGE_CASE_TEXTS)), 20, 21, 23, -(2**63)]),
        ("decontamination", [row[0] for row in EDGE_CASE_ROWS[:-2]]),
        ("secret_scan", [row[0] for row in EDGE_CASE_ROWS]),
        ("packing", {row[0] for row in EDGE_CASE_ROWS} - {None}),
    ],
)
def test_stage_handles_edge_case_and_empty_input(spark, odd_dir, name, staying):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    null_metadata_df = docs_df.withColumns(
        {"source": F.lit(None), "n_chars": F.lit(None)}
    )
    result_df = stage(spark, null_metadata_df, odd_dir)
    per_doc_df = result_df.filter("piece = 0") if name == "packing" else result_df
    assert Counter(row.doc_id for row in per_doc_df.collect()) == Counter(staying)
    assert name == "packing" or dict(result_df.dtypes) == DOCUMENT_COLUMNS
    empty_result_df = stage(spark, docs_df.limit(0), odd_dir)
    assert (empty_result_df.dtypes, empty_result_df.collect()) == (result_df.dtypes, [])


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = {n: generate_text(n, 150) for n in range(30)}
    # The password is a dummy test value.
    dirty = {
        30: generate_text(30, 150).upper(),
        31: clean[1],
        32: replace_words(clean[2], 0, 2),
        33: f"{generate_text(33, 150)} {BENCHMARK_ITEM}",
        34: f"{generate_text(34, 150)} password: madeup123",
    }
    data_dir = write_corpus(
        tmp_path, (clean | dirty).items(), items=[(1, BENCHMARK_ITEM)]
    )
    expected_docs_df = documents(
        spark, clean | {34: f"{generate_text(34, 150)} [REDACTED]"}
    )
    expected_df = corpus_pipeline.pack_sequences(spark, expected_docs_df, data_dir)
    assert_rows_equal(corpus_pipeline.run(spark, data_dir), expected_df)
