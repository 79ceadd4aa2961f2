"""Tests for toxicity features and scoring. The toxic terms used here are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    table,
    with_conflicting_columns,
)
from wardlake.llm.corpus import read_table
from wardlake.llm.queries import toxicity_scores
from wardlake.llm.toxicity import FEATURES, Lexicon, fit_toxicity_model, score_toxicity


def test_lexicon_features_match_expected_values():
    lexicon = Lexicon(["idiot"], pa.array(["zorg", "blarp "]), np.array([20.0, 9.0]))
    texts = ["YOU are an 1d!ot!!", "zorgling blarp blarpy fine", "you", "idiot", ""]
    features = dict(zip(FEATURES, lexicon.features(pa.array(texts)).T.tolist()))
    assert features["given_density"] == [1 / 4, 0, 0, 1, 0]
    assert features["certain_density"] == [1 / 4, 1 / 4, 0, 1, 0]
    assert features["lexicon_density"] == [1 / 4, 2 / 4, 0, 1, 0]
    assert features["second_person_proximity"] == pytest.approx([1 / 3 / 4, 0, 0, 0, 0])
    assert (
        features["capital_words"]
        == features["disguised_words"]
        == features["disguised_hits"]
        == [1 / 4, 0, 0, 0, 0]
    )
    assert features["emphatic_marks"] == [3 / 4, 0, 0, 0, 0]


def test_model_learns_toxic_stems_and_scores_edge_cases_low(spark):
    def make_toxic_text(seed):
        return f"{prose(seed, 40 + seed % 37)} zorgu{prose(seed + 1_000, 1)} zorgu{prose(seed + 2_000, 1)}"

    texts = [prose(n, 40 + n % 37) if n % 5 else make_toxic_text(n) for n in range(300)]
    train_df = create_documents_df(spark, enumerate([*texts, None]))
    labels = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        (300, 0),
        (3, None),
        (None, 1),
    ]
    model = fit_toxicity_model(
        with_conflicting_columns(train_df),
        table(spark, labels, doc_id=pa.int64(), toxic=pa.int32()),
    )

    toxic_rows = [
        (-1, make_toxic_text(500)),
        (-1, make_toxic_text(500)),
        (None, make_toxic_text(501).replace("zorgu", "Z0RGU")),
    ]
    test_df = with_conflicting_columns(
        create_documents_df(
            spark, [*toxic_rows, *enumerate([*EDGE_CASE_TEXTS, prose(502, 100_000)])]
        )
    )
    scores = score_toxicity(test_df, model).collect()
    assert len(scores) == len(toxic_rows) + len(EDGE_CASE_TEXTS) + 1
    assert all(
        0.9 < score <= 1 if doc_id in (-1, None) else 0 <= score < 0.1
        for doc_id, score in scores
    )


def test_holdout_precision_recall_and_calibration(spark, samples):
    input_dir = str(samples / "sf0.1")
    holdout_df = (
        toxicity_scores(spark, input_dir)
        .filter("held_out")
        .join(read_table(spark, input_dir, "labels"), "doc_id")
    )
    score, predicted, toxic = np.array(
        holdout_df.select("score", "predicted", "toxic").collect()
    ).T
    assert predicted[toxic == 1].mean() > 0.9 and toxic[predicted == 1].mean() > 0.9
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.02)
