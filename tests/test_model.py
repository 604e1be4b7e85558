"""The click model beats a constant guess on held-out days."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from adtrail.plans.model_jobs import TRAIN_BEFORE_MS, click_probability_model, labelled_requests
from tests.conftest import data_root


def test_model_quality_on_later_days(spark):
    folder = os.path.join(data_root(), "sf0.01")
    scored = click_probability_model(spark, folder).toPandas()
    assert scored.request_id.is_unique
    assert scored.p_click.between(0, 1).all()
    y = scored.label.values
    p = scored.p_click.values
    ranks = pd.Series(p).rank().values
    positives = y.sum()
    negatives = len(y) - positives
    auc = (ranks[y == 1].sum() - positives * (positives + 1) / 2) / (positives * negatives)
    assert auc >= 0.55
    rate = labelled_requests(spark, folder).where(F.col("impression_time") < TRAIN_BEFORE_MS).agg(F.avg("label")).first()[0]
    model_loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    constant_loss = -np.mean(y * np.log(rate) + (1 - y) * np.log(1 - rate))
    assert model_loss < constant_loss
