"""Tests for language identification: mixtures of three synthetic languages, and accuracy on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from hearthmark.llm import jobs, language
from hearthmark.llm.language import LanguageModel, identify_languages
from hearthmark.llm.tables import read_corpus
from hearthmark.sources.tables import create_small_df
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows, read_input_table

SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": "sch ach ung pf ö keit ver ge an ti".split(),
    "cc": "да ло ни ск ва тр ой ен".split(),
}


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "lang STRING, text STRING")


@pytest.fixture(scope="module")
def samples(spark):
    rows = [
        (lang, generate_text(seed, 300, syllables))
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for seed in range(8)
    ]
    return make_labelled_df(
        spark, [*rows, (None, generate_text(1, 9)), ("dd", None), ("dd", "12 ?")]
    )


@pytest.fixture(scope="module")
def model(samples):
    return LanguageModel.fit(samples.repartition(3))


def predict_languages(spark, model, texts) -> list:
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts))
    ).withColumn("language", lit(0))
    return [
        row.language
        for row in identify_languages(docs_df, model).orderBy("doc_id").collect()
    ]


def test_fit_is_independent_of_partitioning_and_batching(samples, model, monkeypatch):
    monkeypatch.setattr(language, "LANGUAGES_HELD", 1)
    refit_model = LanguageModel.fit(samples)
    assert refit_model.languages == model.languages == ["aa", "bb", "cc"]
    assert np.array_equal(refit_model.log_probabilities, model.log_probabilities)


def test_recovers_mixture_proportions_without_spurious_languages(spark, model):
    mixtures = [
        {"bb": 3},
        {"aa": 700, "bb": 1},
        {"aa": 300, "bb": 700},
        {"cc": 300, "aa": 300, "bb": 100},
    ]
    mixtures.append({"aa": 20_000, "cc": 40_000})
    doc_segments = [
        {
            lang: generate_text(50, num_words, SYLLABLES_BY_LANGUAGE[lang])
            for lang, num_words in mixture.items()
        }
        for mixture in mixtures
    ]
    for prediction, segments in zip(
        predict_languages(
            spark, model, [" ".join(segments.values()) for segments in doc_segments]
        ),
        doc_segments,
    ):
        proportions = {
            lang: len(segment.encode()) / len("".join(segments.values()).encode())
            for lang, segment in segments.items()
        }
        assert dict(prediction.mixture) == pytest.approx(
            {lang: x for lang, x in proportions.items() if x > 0.01}, abs=0.02
        )
        assert prediction.lang_pred == max(proportions, key=proportions.get)
        assert prediction.score == pytest.approx(max(proportions.values()), abs=0.03)


def test_prediction_is_independent_of_adjacent_rows(spark, model):
    predictions = predict_languages(
        spark,
        model,
        [
            text
            for seed in range(12)
            for text in ("Anti", generate_text(seed, seed, SYLLABLES_BY_LANGUAGE["cc"]))
        ],
    )
    assert all(prediction == predictions[0] for prediction in predictions[::2])


def test_returns_undetermined_for_text_without_letters_or_empty_model(spark, model):
    assert (
        list(
            map(tuple, predict_languages(spark, model, [None, "", " \n", "12 + 3 🙂"]))
        )
        == [("und", 0, [])] * 4
    )
    assert list(
        map(
            tuple,
            predict_languages(
                spark, LanguageModel.fit(make_labelled_df(spark, [])), ["kalo"]
            ),
        )
    ) == [("und", 0, [])]
    assert predict_languages(spark, model, []) == []


def test_ties_are_broken_alphabetically(spark):
    tied_model = LanguageModel.fit(
        make_labelled_df(spark, [("zz", "kalo miren"), ("aa", "kalo miren")])
    )
    assert to_sorted_rows(predict_languages(spark, tied_model, ["kalo"])) == [
        ("aa", 0.5, (("aa", 1.0),))
    ]


def test_predicts_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_input_table(data_dir, "documents")
    }
    result = jobs.predict_languages(spark, data_dir).collect()
    held_out = {row.doc_id: row.lang_pred for row in result if row.held_out}
    assert set(held_out) == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert np.mean([labels[doc_id] == lang for doc_id, lang in held_out.items()]) > 0.99

    corrupted_lang = when(col("doc_id").isin(*held_out), "wrong").otherwise(col("lang"))
    read_corpus(spark, data_dir).withColumn("lang", corrupted_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_sorted_rows(
        jobs.predict_languages(spark, str(tmp_path))
    ) == to_sorted_rows(result)
