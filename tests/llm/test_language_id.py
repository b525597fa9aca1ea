import pytest

from cardhouse.llm.language_id import (
    identify_languages,
    keep_languages,
    train_language_model,
)
from tests.llm.support import SYLLABLES, documents, generate_text
from tests.support.rows import collect_rows, collect_values


def train_model(spark, examples: list[tuple[str | None, str | None]], **limits: int):
    return train_language_model(
        documents(
            spark, [(n, *example) for n, example in enumerate(examples)], lang="string"
        ),
        **limits,
    )


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (generate_text(n, 60, language), language)
        for language in SYLLABLES
        for n in range(30)
    ]
    return train_model(
        spark,
        [*examples, ("kakiko " * 50, "bb"), ("unlabelled words", None), (None, "zz")],
    )


def test_identifies_held_out_three_word_texts(model):
    cases = [
        (generate_text(("held out", n), 3, language), language)
        for language in SYLLABLES
        for n in range(100)
    ]
    predictions = model.predict([text for text, _ in cases])
    assert (
        sum(
            predicted == language
            for (predicted, _), (_, language) in zip(predictions, cases)
        )
        >= 297
    )


def test_prefers_known_words_and_backs_off_to_characters_for_unseen_words(model):
    words = ["KAKIKO", "kakikokakikoma", "qöq", "qжq"]
    assert [language for language, _ in model.predict(words)] == [
        "bb",
        "aa",
        "bb",
        "cc",
    ]


def test_identifies_and_filters_edge_case_texts(spark, model):
    mixed_language_text = (
        f"{generate_text(1, 2000, 'aa')} {generate_text(2, 100_000, 'cc')}"
    )
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 + 3 ́"),
            (4, "漢字"),
            (None, mixed_language_text),
            (2, ""),
        ],
    )
    assert collect_rows(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
    ) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (4, "aa", pytest.approx(1 / 3)),
        (None, "cc", 1.0),
    ]
    assert collect_values(keep_languages(docs_df, model), "doc_id") == [None]
    assert keep_languages(docs_df, model, ["aa"]).isEmpty()


def test_training_limits_cap_model_size(spark, as_if_large):
    examples = [
        (generate_text(n, 300, language), language)
        for language in SYLLABLES
        for n in range(9)
    ]
    small_model = train_model(spark, examples, sample_bytes=10, table_size=20)
    assert small_model.languages == list(SYLLABLES)
    assert all(len(table.hashes) <= 3 * 20 for table in small_model.tables.values())


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    empty_model = train_model(spark, [("some words", None)])
    docs_df = documents(spark, [(1, "words"), (2, "123")])
    assert collect_values(identify_languages(docs_df, empty_model), "lang_pred") == [
        "und",
        "und",
    ]
    assert collect_values(keep_languages(docs_df, empty_model), "doc_id") == [1]
