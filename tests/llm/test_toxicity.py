import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.toxicity import TrainingConfig, fit_toxicity
from tests.llm.texts import make_documents, random_text

# Synthetic words used as placeholders for insults.
INSULTS = ["grobnik", "zlörp", "vexmud"]


def score_texts(spark, model, *texts):
    scored = make_documents(spark, enumerate(texts)).select(
        "doc_id", model.score(F.col("text"))
    )
    return [score for _, score in sorted(scored.collect())]


def test_detects_unlabelled_toxic_texts_from_few_labelled_positives(spark):
    rng = random.Random(1)
    vocabulary = random_text(1, 300).split()
    texts = [" ".join(rng.choices(vocabulary, k=30)) for _ in range(1500)]
    toxic_texts = [f"{text} {rng.choice(INSULTS)}" for text in texts[:450]]
    rows = [
        (None, text) for text in (*toxic_texts, *texts[450:], None, "", toxic_texts[0])
    ]
    positives = make_documents(spark, rows[:150])
    corpus = make_documents(spark, rows)

    # Two thirds of the toxic texts are unlabelled; treating them as negatives would bias scores low.
    model = fit_toxicity(
        positives, corpus, 0.3, TrainingConfig(max_positives=120, bag_size=800)
    )
    long_text = " ".join(texts[450:]) + " «ZLÖRP!»"
    *non_toxic_scores, long_text_score, unlabelled_score = score_texts(
        spark, model, None, "", texts[-1], long_text, toxic_texts[-1]
    )
    assert set(INSULTS) <= set(model.words)
    assert (
        0 <= non_toxic_scores[0] == non_toxic_scores[1] and max(non_toxic_scores) < 0.3
    )
    assert 0.7 < min(long_text_score, unlabelled_score) <= 1


def test_scores_fall_back_to_prior_without_training_examples(spark):
    empty_df = make_documents(spark, [])
    single_doc_df = make_documents(spark, [(1, "text")])
    for positives, unlabelled in ((empty_df, single_doc_df), (single_doc_df, empty_df)):
        model = fit_toxicity(positives, unlabelled, 0.2)
        assert score_texts(spark, model, "text", None) == pytest.approx([0.2, 0.2])
    assert score_texts(spark, model) == []
    with pytest.raises(ValueError, match="prior"):
        fit_toxicity(single_doc_df, single_doc_df, 1.5)


def test_held_out_precision_and_recall_on_sample_corpus(spark, larger_dir):
    result = queries.toxicity_scores(spark, larger_dir).toPandas()
    eval_df = result[result.held_out].merge(
        pd.read_parquet(f"{larger_dir}/labels.parquet")
    )
    assert result.doc_id.is_unique and result.score.between(0, 1).all()
    assert 0.3 < result.held_out.mean() < 0.37
    assert eval_df[eval_df.toxic == 1].predicted.mean() >= 0.8
    assert eval_df[eval_df.predicted == 1].toxic.mean() >= 0.9
