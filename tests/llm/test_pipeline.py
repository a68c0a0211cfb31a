"""Test the corpus pipeline on a synthetic corpus with one test case for each stage."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clickledger.llm import __main__ as command_line
from clickledger.llm.queries import read_input
from clickledger.sources.tables import materialize
from tests.faults import simulate_executor_loss
from tests.llm.corpus import generate_text

TOXIC, COPY, SHARES_LINES, ORIGINAL, NEAR_COPY, LEAK, NULL, EMPTY, REPEATED, LONG = (
    range(500, 510)
)


def write_corpus(output_dir, documents, labels=(), benchmark_items=()):
    def write(name, records, **fields):
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in records], pa.schema(fields)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")

    int64, string = pa.int64(), pa.string()
    rows = [(*row, row[1] and len(row[1]) or 0, "mine", None) for row in documents]
    write(
        "documents",
        rows,
        doc_id=int64,
        text=string,
        n_chars=int64,
        score=string,
        others=string,
    )
    write("labels", labels, doc_id=int64, toxic=int64)
    write("benchmark", benchmark_items, item_id=int64, text=string)
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    def generate_toxic_text(seed):
        return f"{generate_text(seed, 30)} zorpwick qwyxer {generate_text(seed + 5_000, 30)}"

    single_line = generate_text(900, 200).replace("\n", " ")
    benchmark_text = generate_text(901, 30)
    rows = [
        (n, generate_text(n, 150) if n % 4 else generate_toxic_text(n))
        for n in range(120)
    ]
    rows += [
        (TOXIC, generate_toxic_text(TOXIC)),
        (COPY, generate_text(1, 150)),
        (SHARES_LINES, "its own line\n" + generate_text(2, 150).strip()),
        (ORIGINAL, single_line),
        (NEAR_COPY, single_line + " and more"),
        (LEAK, generate_text(902, 100) + benchmark_text),
        (NULL, None),
        (EMPTY, ""),
        *[(REPEATED, generate_text(903, 50))] * 2,
        (LONG, generate_text(904, 30_000)),
        (None, generate_text(905, 50)),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(120)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), rows, labels, [(1, benchmark_text)]
    )


def test_each_stage_drops_only_expected_documents(spark, corpus):
    docs_df, dropped_ids = read_input(spark, corpus), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, corpus))
        assert output_df.dtypes == docs_df.dtypes
        input_ids, output_ids = (
            {row.doc_id for row in df.collect()} for df in (docs_df, output_df)
        )
        dropped_ids.append(input_ids - output_ids)
        docs_df = output_df
        simulate_executor_loss(spark)
    assert dropped_ids == [{TOXIC, *range(0, 120, 4)}, {COPY}, {NEAR_COPY}, {LEAK}]

    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert len(rows_by_id) == docs_df.count()
    assert rows_by_id[SHARES_LINES] == (SHARES_LINES, "its own line", 12, "mine", None)
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, corpus).collect()
    } == rows_by_id.keys()


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


def test_cli_runs_corpus_job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("clickledger.cli.create_session", lambda: spark)
    input_dir = write_corpus(tmp_path, [(1, "two words")])
    output_dir = str(tmp_path / "saved")
    command_line.main(["token_counts", "--input", input_dir, "--save", output_dir])
    assert spark.read.parquet(output_dir).collect() == [(1, 9, 2, False)]
