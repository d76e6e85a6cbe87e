"""Toxic text: a logistic regression over words, pairs and skip-grams with sparse weights."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gamelake.llm.linear import LinearModel, LinearSpec, fit_model

#: Words and their stems, neighbours, and pairs that leave out one or two words between them.
TOXICITY = LinearSpec(grams=((0,), (0, 1), (0, 2), (0, 3)), stems=(4, 6), alpha=1.0, l1=4.0)
#: Texts scored at or above this are toxic.
THRESHOLD = 0.3


def fit_toxicity(docs: DataFrame, labels: DataFrame, spec: LinearSpec = TOXICITY) -> LinearModel:
    """Learn what ``labels.toxic`` marks as toxic text (1)."""
    return fit_model(docs, labels, "toxic", spec)
