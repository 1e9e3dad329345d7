"""Test language identification against naive Bayes on unhashed n-grams and on held-out texts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import SYLLABLES, make_dataframe, generate_text
from tilltrip.llm import language
from tilltrip.llm.language import LanguageModel, filter_identified_language
from tilltrip.llm.tables import read_corpus_table

LANGUAGES = sorted(SYLLABLES)


def predict_languages(spark, model, texts):
    predictions_df = make_dataframe(spark, enumerate(texts)).select(
        "doc_id", model.predict(F.col("text"))
    )
    return [tuple(prediction) for _, prediction in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(60)
    ]
    return LanguageModel.fit(
        make_dataframe(spark, [*rows, (60, "123", "digits"), (61, "untagged")])
    )


@pytest.mark.parametrize("stretch", [5, 1000])
def test_posterior_matches_naive_bayes(spark, monkeypatch, stretch):
    def count_ngrams(text):
        padded = " " + "".join(c if c.isalpha() else " " for c in text.lower()) + "  "
        ngrams = (
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        return Counter(ngram for ngram in ngrams if ngram.strip())

    monkeypatch.setattr(language, "_STRETCH_LENGTH", stretch)
    examples = [("Ab, ba!", "x"), ("abba", "x"), ("bab cab", "y")]
    class_counts = [
        sum((count_ngrams(t) for t, label in examples if label == name), Counter())
        for name in "xy"
    ]
    vocab = class_counts[0] + class_counts[1]
    model = LanguageModel.fit(
        make_dataframe(spark, [(0, *example) for example in examples], partitions=1)
    )
    texts = ["ab", "cab b", "zzz", "b"] * 3
    for text, (lang, score, _) in zip(texts, predict_languages(spark, model, texts)):
        log_scores = np.log([2 / 3, 1 / 3])
        for ngram in filter(vocab.get, count_ngrams(text).elements()):
            likelihoods = [
                (counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocab))
                for counts in class_counts
            ]
            log_scores += np.log(likelihoods) / 3
        assert lang == "xy"[log_scores.argmax()]
        assert score == pytest.approx(
            np.exp(log_scores).max() / np.exp(log_scores).sum(), rel=1e-5
        )


def test_classifies_unseen_texts_without_truncation(spark, model):
    texts = [generate_text(-n, 4, LANGUAGES[n % 3]).upper() for n in range(30)]
    mixed_text = (
        generate_text(1, 2_000, "north") + " " + generate_text(2, 60_000, "south")
    )
    predicted = [
        lang for lang, *_ in predict_languages(spark, model, [*texts, mixed_text])
    ]
    assert model.languages == LANGUAGES
    assert predicted == [*LANGUAGES * 10, "south"]


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " 12 -- ½ _", "́"])
        == [("und", 0.0, 0.0)] * 4
    )


def test_filter_drops_texts_without_letters_or_in_an_unknown_script(spark, model):
    documents_df = make_dataframe(
        spark, [(1, generate_text(1, 9)), (2, "42"), (3, None), (4, "ქართული")]
    )
    assert [
        row.doc_id for row in filter_identified_language(documents_df, model).collect()
    ] == [1]
    untrained_model = LanguageModel.fit(documents_df)
    assert sorted(
        row.doc_id
        for row in filter_identified_language(documents_df, untrained_model).collect()
    ) == [1, 4]


def test_filter_drops_unknown_languages_despite_high_posterior(spark, medium_dir):
    unknown_texts = [
        "Kesällä yöt ovat valoisia, ja järvien rannoilla vietetään pitkiä iltoja ystävien kanssa.",
        "Летом ночи светлые, и друзья проводят долгие вечера на берегу озера.",
        "Wakati wa kiangazi usiku huwa na mwanga, na marafiki hukaa kando ya ziwa jioni.",
        "qzxv kjwp mfgy tbvq xkcd wplz hjqn vbxm rtzk fgwq pxlj dkvz",
    ]
    documents_df = read_corpus_table(spark, medium_dir, "documents")
    model = LanguageModel.fit(documents_df)
    assert (
        min(score for _, score, _ in predict_languages(spark, model, unknown_texts))
        > 0.5
    )
    assert filter_identified_language(
        make_dataframe(spark, enumerate(unknown_texts)), model
    ).isEmpty()

    positive_labels_df = read_corpus_table(spark, medium_dir, "labels").filter(
        "quality = 1"
    )
    clean_df = documents_df.join(positive_labels_df, "doc_id", "semi")
    filtered_df = filter_identified_language(clean_df, model)
    assert (filtered_df.dtypes, filtered_df.count()) == (
        clean_df.dtypes,
        clean_df.count(),
    )


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    texts = [None, "ka la", *(generate_text(n, 1, LANGUAGES[n % 3]) for n in range(9))]
    model.save(spark, f"{tmp_path}/model")
    loaded_model = LanguageModel.load(spark, f"{tmp_path}/model")
    assert predict_languages(spark, loaded_model, texts) == predict_languages(
        spark, model, texts
    )

    LanguageModel.fit(make_dataframe(spark, [])).save(spark, f"{tmp_path}/untaught")
    assert LanguageModel.load(spark, f"{tmp_path}/untaught").languages == []
