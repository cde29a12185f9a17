"""Test the corpus pipeline on documents with synthetic insults and PII."""

import pytest

import corpus_pipeline
from tests.llm.corpus import make_partitioned_df, prose, unpack
from tests.llm.test_toxicity import make_toxic_text
from tests.support import index_by, rows, read_output_rows

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, kept string, score string"


def make_data_dir(spark, directory, texts, toxic_ids=()):
    docs = [(n, text, n and "site", text and len(text), "k", None) for n, text in texts]
    make_partitioned_df(spark, docs, SCHEMA).write.parquet(
        f"{directory}/documents.parquet"
    )
    labels = [(n, int(n in toxic_ids)) for n, _ in texts if n and n < 1000]
    make_partitioned_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{directory}/labels.parquet"
    )
    return str(directory)


def test_each_stage_consumes_previous_stage_output(
    spark, word_ids, tmp_path, monkeypatch
):
    clean = {n: prose(n) for n in range(1, 150)} | {
        2000: prose(0, 4000),
        None: prose(2001),
    }
    toxic = {n: f"{make_toxic_text(n)} {prose(-n)}" for n in [*range(200, 230), 3000]}
    low_quality = {4000: None, 4001: "short", 4002: "buy it now " * 40}
    duplicates = [
        (5000, clean[1].upper().replace("É", "é").replace("Ü", "ü")),
        (2, clean[2]),
    ]
    duplicates += [(5001, f"{clean[2000]} more")]
    pii_text = f"{prose(6000)} jo@mail.example.com"
    texts = [*(clean | toxic | low_quality).items(), *duplicates, (6000, pii_text)]
    input_dir = make_data_dir(spark, tmp_path, texts, toxic)
    output_dir = tmp_path / "out"
    sequences = rows(corpus_pipeline.run(spark, input_dir, str(output_dir)))

    quality_filtered, non_toxic, deduplicated, redacted, _ = (
        read_output_rows(spark, output_dir / name) for name, _ in corpus_pipeline.STAGES
    )
    assert {row["doc_id"] for row in quality_filtered} == dict(
        texts
    ).keys() - low_quality.keys()
    assert {row["doc_id"] for row in non_toxic} == dict(
        texts
    ).keys() - low_quality.keys() - toxic.keys()
    assert index_by(deduplicated, "doc_id").keys() == {*clean, 6000}
    expected = clean | {6000: f"{prose(6000)} [EMAIL]"}
    assert {tuple(row.values()) for row in redacted} == {
        (n, text, n and "site", len(text), "k", None) for n, text in expected.items()
    }
    packed = [
        token for sequence in sequences for token in unpack(sequence["token_ids"])
    ]
    assert sorted(packed) == sorted(
        token for text in expected.values() for token in [*word_ids(text), 2]
    )

    failing_stages = [
        (name, lambda *_: pytest.fail("ran again"))
        for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert corpus_pipeline.run(spark, input_dir, str(output_dir)).count() == len(
        sequences
    )


@pytest.mark.parametrize(
    ("stage", "n_rows"), [*zip(dict(corpus_pipeline.STAGES).values(), [0, 3, 1, 3, 2])]
)
def test_each_stage_handles_all_null_rows(spark, tmp_path, stage, n_rows):
    docs_df = make_partitioned_df(spark, [[None] * 6] * 3, SCHEMA, parts=1)
    assert stage(spark, docs_df, make_data_dir(spark, tmp_path, [])).count() == n_rows


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, make_data_dir(spark, tmp_path, [])).count() == 0


def test_no_task_needs_a_second_python_worker(spark, tmp_path, monkeypatch):
    df_class, input_plans = type(spark.range(0)), []
    map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, *args):
        input_plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return map_in_arrow(df, *args)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    assert corpus_pipeline.run(
        spark, make_data_dir(spark, tmp_path, [(1, prose(1))])
    ).count()
    assert input_plans
    assert not [plan for plan in input_plans if "InArrow" in plan]
