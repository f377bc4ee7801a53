import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.corpus import read_corpus
from orderloom.llm.language import (
    LanguageRules,
    identify_languages,
    identify_pages,
    filter_by_language,
)
from orderloom.llm.language_model import LanguageModel, fit_language_model
from tests.llm.texts import make_documents
from tests.support import assert_same_rows

ENGLISH = "the and that with this was from"
GERMAN = "und der die nicht mit das sich"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return fit_language_model(
        read_corpus(spark, corpus_dir, "documents").filter("doc_id % 2 = 0")
    )


def test_held_out_accuracy_without_metadata(spark, corpus_dir, model):
    held_out = read_corpus(spark, corpus_dir, "documents").filter("doc_id % 2 = 1")
    text_only = held_out.withColumns({"declared": F.lit(None), "host": F.lit(None)})
    predictions = identify_languages(text_only, ["doc_id", "lang"], model).collect()
    assert (
        np.mean([row.language == row.lang and row.accepted for row in predictions])
        >= 0.97
    )


def test_metadata_determines_language_only_for_ambiguous_text(spark, model):
    # Give two languages identical n-gram probabilities so that only metadata can break the tie.
    log_probs_by_language = dict(zip(model.languages, model.log_chances))
    log_probs = np.array(
        [log_probs_by_language[code] for code in ("en", "de", "en", "und")]
    )
    tied_model = LanguageModel(("aa", "de", "en", "und"), log_probs)
    pages = [
        (1, None, f"<html lang='EN-gb'>{ENGLISH}"),
        (2, None, f'<meta content="en" http-equiv="Content-Language">{ENGLISH}'),
        (
            3,
            None,
            f"<html lang=en><script>{ENGLISH * 9}</script><nav>{ENGLISH * 9}</nav>{GERMAN}",
        ),
        (4, None, ENGLISH),
        *((9, None, f"<html lang=de>{GERMAN}") for _ in range(60)),
    ]
    predictions = identify_pages(
        make_documents(spark, pages, "page_id long, url string, html string"),
        tied_model,
    )
    languages = dict(predictions.select("page_id", "language").collect())
    assert languages == {1: "en", 2: "en", 3: "de", 4: "aa", 9: "de"}


def test_priors_back_off_from_host_to_domain_to_suffix(spark, model):
    hosts = ["a.shop.co.at", "b.shop.co.at", "other.co.at", "elsewhere.org"]
    rows = [(doc_id, "in", None, host) for doc_id, host in enumerate(hosts)]
    rows += [(9, GERMAN, None, hosts[0])] * 30 + [
        (9, ENGLISH, None, "c.shop.co.at")
    ] * 15
    rows += [(9, ENGLISH, None, "third.co.at")] * 30 + [
        (9, ENGLISH, None, "big.com")
    ] * 200
    docs = make_documents(
        spark, rows, "doc_id long, text string, declared string, host string"
    )
    log_probs = np.array([model.log_chances[0]] * 2 + [model.log_chances[-1]])
    # Keep English and German distinguishable, except on the n-gram of the probe word "in".
    english_log_probs = model.log_chances[model.languages.index("en")]
    probe_log_probs = fit_language_model(
        make_documents(spark, [(0, "in", "en", None)], DOCUMENT_SCHEMA)
    ).log_chances[0]
    log_probs[1] = np.where(
        probe_log_probs == probe_log_probs.max(), log_probs[0], english_log_probs
    )

    predictions = identify_languages(
        docs, ["doc_id"], LanguageModel(("de", "en", "und"), log_probs)
    )
    probe_rows = sorted(predictions.filter("doc_id < 9").collect())
    german_probs = [
        row.probability if row.language == "de" else 1 - row.probability
        for row in probe_rows
    ]
    assert (
        german_probs == sorted(german_probs, reverse=True)
        and german_probs[0] > 0.7 > 0.3 > german_probs[-1]
    )


def test_filter_keeps_valid_rows_unchanged(spark, model):
    valid_rows = [
        (1, ENGLISH, "en", "a"),
        (1, ENGLISH, "en", "a"),
        (None, ENGLISH * 9000, None, None),
    ]
    rejected_texts = [
        None,
        "",
        "12 + 34 = 46",
        "это совсем другой язык и другие буквы",
        GERMAN,
    ]
    docs = make_documents(
        spark,
        [*valid_rows, *((1, text, "en", "a") for text in rejected_texts)],
        DOCUMENT_SCHEMA,
    )
    result = filter_by_language(docs, model, LanguageRules(languages=["en", "fr"]))
    assert result.columns == docs.columns
    assert_same_rows(
        result, make_documents(spark, valid_rows, DOCUMENT_SCHEMA).collect()
    )


def test_job_predictions_match_language_in_page_urls(spark, corpus_dir):
    pages = read_corpus(spark, corpus_dir, "pages")
    result = queries.language_id(spark, corpus_dir)
    predictions = result.join(pages, "page_id").collect()
    assert len(predictions) == pages.count() == result.filter("doc_id IS NULL").count()
    assert (
        result.count()
        == len(predictions) + read_corpus(spark, corpus_dir, "documents").count()
    )
    assert np.mean([f"/{row.language}/" in row.url for row in predictions]) >= 0.97
