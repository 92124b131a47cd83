"""Tests for the loan classifier, evaluated on held-out data."""

import math

import pandas as pd
import pytest

from tabforge.plans.loans.approve import loan_approval_job
from tests.support import read_pandas, roc_auc, to_pandas


def test_scores_new_applications_and_overwrites_output_file(
    spark, small_data, folder, tmp_path
):
    output_path = tmp_path / "decisions.csv"
    output_path.write_text("an earlier result\n")
    predictions = to_pandas(
        loan_approval_job(spark, small_data, folder.root, str(output_path), trees=20)
    )
    train_pdf = predictions[predictions.origin == "train"]
    new_pdf = predictions[predictions.origin == "new"]
    holdout_pdf = train_pdf[train_pdf.held_out.astype(bool)]
    labelled_pdf = new_pdf.dropna(subset="loan_status")
    assert sorted(train_pdf.id) == sorted(read_pandas(small_data, "loans").dropna().id)
    assert len(holdout_pdf) == math.ceil(len(train_pdf) / 5)
    assert (
        min(
            roc_auc(pdf.loan_status, pdf.probability)
            for pdf in (holdout_pdf, labelled_pdf)
        )
        > 0.7
    )
    accuracy = (holdout_pdf.predicted == holdout_pdf.loan_status).mean()
    assert folder.read_figures("held_out")["accuracy"] == pytest.approx(accuracy)
    output_pdf = pd.read_csv(output_path)
    assert list(output_pdf) == ["id", "loan_status"]
    assert output_pdf.to_numpy().tolist() == sorted(
        new_pdf[["id", "predicted"]].to_numpy().tolist()
    )
    assert set(to_pandas(folder.read_table("quarantine")).line_id).isdisjoint(
        new_pdf.row_key
    )
