import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_test_rows,
    random_text,
    write_corpus,
)
from tests.llm.test_secret_scan import reference_spans
from tests.llm.test_simhash import reference_components
from tests.support import assert_same_rows, get_test_data_dir, collect_rows


def test_each_stage_processes_previous_stage_output(spark, out):
    encoded_df = corpus_pipeline.run_pipeline(spark, get_test_data_dir("sf0.01"), out)
    stage_dfs = [
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs
    )
    non_toxic, deduplicated, decontaminated, masked = (
        dict(collect_rows(df.select("doc_id", "text"))) for df in stage_dfs
    )
    labels = read_test_rows("labels", "doc_id", "toxic")
    retained_by_label = [
        [doc_id in non_toxic for doc_id, label in labels if label == target_label]
        for target_label in (0, 1)
    ]
    assert sum(retained_by_label[0]) > 0.98 * len(retained_by_label[0]) and sum(
        retained_by_label[1]
    ) < 0.35 * len(retained_by_label[1])
    assert (
        set(deduplicated)
        == {
            component_id
            for _, _, component_id in reference_components(non_toxic.items())
        }
        != set(non_toxic)
    )
    benchmark_texts = [text for (text,) in read_test_rows("benchmark", "text")]
    contaminated_ids = {
        doc_id
        for doc_id, text in deduplicated.items()
        if any(item in text for item in benchmark_texts)
    }
    assert (
        contaminated_ids
        and not contaminated_ids & set(decontaminated)
        and len(decontaminated) > len(deduplicated) - 2 * len(contaminated_ids)
    )
    assert set(masked) == set(decontaminated) and any(
        "@" in text for text in decontaminated.values()
    )
    assert not any("@" in text for text in masked.values())
    kinds_before, kinds_after = (
        {span[0] for text in texts.values() for span in reference_spans(text)}
        for texts in (decontaminated, masked)
    )
    assert kinds_before > {"hex"} >= kinds_after
    assert sum(
        masked[doc_id] == text for doc_id, text in decontaminated.items()
    ) > 0.9 * len(decontaminated)
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()
    assert_same_rows(
        encoded_df.select("doc_id", "round_trip"), [(doc_id, True) for doc_id in masked]
    )


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, out):
    (benchmark_text,) = read_test_rows("benchmark", "text")[0]
    # The email address is synthetic.
    extra_rows = [
        (None, "write to nobody@mail.example today"),
        *[(50, random_text(1, 40))] * 2,
        (50, benchmark_text),
    ]
    docs_df = documents(spark, [*enumerate(EDGE_CASE_TEXTS), *extra_rows])
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, get_test_data_dir("sf0.01")).write.parquet(
            f"{out}/{name}"
        )
        docs_df = spark.read.parquet(f"{out}/{name}")
    assert_same_rows(
        docs_df.select("doc_id"),
        zip([0, *range(4, len(EDGE_CASE_TEXTS) - 1), None, 50]),
    )
    assert (
        spark.read.parquet(f"{out}/pii").filter("doc_id IS NULL").first().text
        == "write to <EMAIL> today"
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_corpus(tmp_path, [], [], [], [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
