"""End-to-end tests of the five pipeline stages, with one injected case per stage. The junk text and password are fake."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col

import corpus_pipeline
from hearthmark.llm.tables import TABLE_SCHEMAS
from hearthmark.sources.tables import create_small_df
from hearthmark.sources.workspace import materialize_as_parquet
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import to_sorted_rows


def test_each_stage_changes_only_its_target_documents(spark):
    clean_texts = {n: generate_text(n, 150) for n in range(40)} | {
        None: generate_text(40, 150),
        41: generate_text(41, 30_000),
    }
    unique_text = generate_text(50, 400)
    repeated_passage = " ".join(clean_texts[1].split()[20:80])
    dirty_texts = {
        50: None,
        51: "",
        52: generate_text(52, 150).replace(" ", "### "),
        53: f"{clean_texts[0]} again",
        54: f"{unique_text} {repeated_passage} end",
        55: f"{generate_text(55, 400)} password=hunter2hunter2",
    }
    texts = clean_texts | dirty_texts
    rows = [
        (n, text, None, "web", None)
        for n, text in [*texts.items(), (2, clean_texts[2])]
    ]
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, TABLE_SCHEMAS["documents"])
    )
    redacted_text = dirty_texts[55].replace("hunter2hunter2", "[REDACTED]")
    expected_changes = [
        dict.fromkeys([50, 51, 52]),
        {53: None},
        {54: f"{unique_text} end"},
        {55: redacted_text},
    ]
    for (stage_name, stage_fn), changes in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        result_df = materialize_as_parquet(stage_fn(spark, docs_df, ""))
        texts = {n: text for n, text in (texts | changes).items() if text}
        assert (
            result_df.dtypes == docs_df.dtypes
            and dict(result_df.select("doc_id", "text").collect()) == texts
        ), stage_name
        docs_df = result_df
    assert (
        docs_df.count() == len(texts)
        and docs_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    )

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "")
    assert to_sorted_rows(
        packed_df.filter("piece = 0").select("doc_id")
    ) == to_sorted_rows(docs_df.select("doc_id"))
    assert packed_df.agg(F.max(col("offset") + col("length"))).first()[0] == 4096


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_small_df(spark, [], TABLE_SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
