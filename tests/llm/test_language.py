"""Test language identification on three synthetic languages."""

import random

import pytest

from roadflow.llm.language import LanguageModel, drop_unidentified
from tests.llm.samples import corpus, make_edge_case_rows, table

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka ki ku na ni to ma shi".split(),
    "bb": "str ung ber ich na ten ka sch".split(),
    "cc": "да не по ст ро ка ли ве".split(),
}


def generate_text(rng: random.Random, **words_by_language: int) -> str:
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for language, count in words_by_language.items()
        for _ in range(count)
    ]
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(8)
    rows = [
        (n, generate_text(rng, **{lang: 80}), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [(100, None, "dd"), (101, "123", "ee"), (102, "unlabelled", None), rows[0]]
    return LanguageModel.fit(table(spark, rows, LABELLED_SCHEMA))


def test_estimates_proportions_and_ignores_isolated_foreign_words(spark, model):
    rng = random.Random(9)
    mixes = [
        {"aa": 50},
        {"bb": 300, "aa": 100},
        {"aa": 100, "bb": 150, "cc": 250},
        {"cc": 3},
    ]
    texts = [generate_text(rng, **mix) for mix in mixes] + [
        generate_text(rng, aa=200, cc=1).upper()
    ]
    result = sorted(model.predict(corpus(spark, list(enumerate(texts)))).collect())
    assert model.languages == ["aa", "bb", "cc"]
    for row, mix in zip(result, [*mixes, {"aa": 1}]):
        expected = {
            language: count / sum(mix.values()) for language, count in mix.items()
        }
        assert row.proportions == pytest.approx(expected, abs=0.03)
        assert row.lang_pred == max(mix, key=mix.get)
        assert row.score == pytest.approx(max(expected.values()), abs=0.03)


def test_start_and_end_of_long_text_are_weighted_equally(spark, model):
    text = generate_text(random.Random(1), aa=20_000, cc=30_000)
    (row,) = model.predict(corpus(spark, [(1, text)])).collect()
    assert (row.lang_pred, row.score) == ("cc", pytest.approx(0.6, abs=0.01))


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 € – 🙂"), (2, "kana")]
    result = model.predict(corpus(spark, rows)).collect()
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(result, rows):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert row[1:] == ("und", 0, {})
    assert result[-1].score < 0.99


def test_filter_drops_only_rejected_documents_without_shuffle(spark, model):
    rng = random.Random(2)
    texts = [
        generate_text(rng, aa=30),
        generate_text(rng, cc=70, aa=30),
        generate_text(rng, cc=60, aa=40),
        "?",
        None,
    ]
    documents = corpus(spark, list(enumerate(texts)))
    filtered_df = drop_unidentified(documents, model)
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("identify(") == 1 and "Exchange" not in plan
    assert filtered_df.collect() == documents.take(2)
    assert drop_unidentified(
        documents, model, languages=["aa"]
    ).collect() == documents.take(1)


def test_fit_and_predict_handle_empty_input(spark, model):
    empty_model = LanguageModel.fit(table(spark, [], LABELLED_SCHEMA))
    assert empty_model.predict(corpus(spark, [(1, "words")])).collect() == [
        (1, "und", 0, {})
    ]
    assert model.predict(corpus(spark, [])).collect() == []
