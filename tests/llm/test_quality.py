"""Tests for quality metrics against pure Python and robust estimates against NumPy. The low-quality text is synthetic."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from hearthmark.llm import jobs, jobs_sql
from hearthmark.llm.quality import (
    COUNT_COLUMNS,
    QualityRules,
    drop_low_quality,
    evaluate_quality,
)
from hearthmark.llm.robust import RobustCovariance, chi_square_quantile, chi_square_cdf
from hearthmark.sources.tables import create_small_df
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, to_sorted_rows, read_input_table

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING"


def reference_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols, base_failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 10 or 5 * num_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def test_chi_square_quantile_matches_tabulated_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-4)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_robust_covariance_ignores_outliers_and_fits_nearest_half(
    spark, nothing_is_small
):
    rng = np.random.default_rng(0)
    true_params = {
        "a": ([0, 0], [[1, 0.8], [0.8, 1]]),
        "b": ([5, -3], [[4, -1], [-1, 0.5]]),
    }
    points = {
        group: np.vstack(
            [
                rng.multivariate_normal(mean, cov, 2000),
                rng.normal(np.add(mean, (9, -9)), 0.5, (1000, 2)),
            ]
        )
        for group, (mean, cov) in true_params.items()
    }
    points_pdf = pd.concat(
        pd.DataFrame(x, columns=["x0", "x1"]).assign(group=group)
        for group, x in points.items()
    )
    for row in (
        RobustCovariance([1e-3, 1e-3], tolerance=1e-3)
        .fit(spark.createDataFrame(points_pdf))
        .collect()
    ):
        mean, cholesky = np.array([row.mean0, row.mean1]), np.array(
            [[row.root0_0, 0], [row.root1_0, row.root1_1]]
        )
        distances = np.square(
            np.linalg.solve(cholesky, (points[row.group] - mean).T)
        ).sum(axis=0)
        nearest_half = points[row.group][np.argsort(distances)[:1501]]
        corrected_cov = (
            np.cov(nearest_half.T, bias=True)
            * 0.5
            / chi_square_cdf(chi_square_quantile(0.5, 2), 4)
        )
        assert (
            row.converged
            and row.size == 3000
            and distances[2000:].min() > distances[:2000].max()
        )
        true_mean, true_cov = true_params[row.group]
        assert (np.abs(mean - true_mean) < 0.15 * np.sqrt(np.diag(true_cov))).all()
        np.testing.assert_allclose(cholesky @ cholesky.T, corrected_cov, rtol=0.03)


def test_non_convergence_is_flagged_and_logged(spark, caplog):
    vectors_df = spark.range(100).selectExpr("'a' AS group", "pow(id, 3) AS x0")
    assert (
        not RobustCovariance([1.0], max_steps=1).fit(vectors_df).first().converged
        and "still moving" in caplog.text
    )


def test_edge_case_counts_match_reference(spark):
    passage = generate_text(1, 7)
    multiline_text, long_text = (
        f"{passage} x {passage}\n \n \n#<\n#<\n#<\r",
        f"{generate_text(2, 30_000)} {passage}",
    )
    texts = [*EDGE_CASE_TEXTS, "a " * 6, "a " * 5, multiline_text, long_text * 2]
    quality_df = evaluate_quality(
        make_documents_df(spark, enumerate(texts)), QualityRules(groups=())
    )
    expected = [
        (doc_id, *reference_quality_counts(text), False)
        for doc_id, text in enumerate(texts)
    ]
    assert to_sorted_rows(
        quality_df.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept")
    ) == to_sorted_rows(expected)


def test_outliers_are_detected_per_source(spark):
    def generate_table_text(seed: int) -> str:
        return generate_text(seed, 150).replace(" ", " | ")

    clean_rows = [(n, generate_text(n, 40 + 5 * n), "xx", None) for n in range(60)]
    table_rows = [(n, generate_table_text(n), "xx", "tables") for n in range(100, 140)]
    edge_case_rows = [
        (None, generate_text(70, 99), None, None),
        clean_rows[0],
        (200, generate_text(71, 99), "yy", "rare"),
    ]
    spam_rows = [(n, generate_table_text(1), "xx", None) for n in range(300, 500)]
    low_quality_rows = [
        (0, generate_text(72, 99).upper(), "xx", None),
        (201, generate_table_text(2), "yy", "rare"),
        (202, None, "xx", None),
        *spam_rows,
    ]
    docs_df = with_conflicting_columns(
        create_small_df(
            spark,
            [*clean_rows, *table_rows, *edge_case_rows, *low_quality_rows],
            SCHEMA,
        ).repartition(3)
    )
    assert to_sorted_rows(drop_low_quality(docs_df)) == to_sorted_rows(
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in (*clean_rows, *table_rows, *edge_case_rows)
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = create_small_df(spark, [], SCHEMA)
    assert (
        evaluate_quality(docs_df).collect() == drop_low_quality(docs_df).collect() == []
    )


def test_quality_job_matches_sql_and_labels(spark, data_dir):
    quality_df = jobs.judge_documents(spark, data_dir)
    assert_matches_sql(
        quality_df.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        data_dir,
        jobs_sql.QUALITY_COUNTS,
    )
    predictions = dict(
        quality_df.where(~col("base_failed")).select("doc_id", "kept").collect()
    )
    label_matches = [
        predictions[row["doc_id"]] == row["quality"]
        for row in read_input_table(data_dir, "labels")
        if row["doc_id"] in predictions
    ]
    assert np.mean(label_matches) > 0.99 and to_sorted_rows(
        quality_df.select("basis").distinct()
    ) == [("corpus",), ("group",)]
