"""Text quality: a hashed word n-gram classifier, scored as a sparse dot product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.llm.linear import LinearModel, LinearSpec, fit_model, score

#: Single words, pairs and triples; runs of punctuation are words, repeated words share one mark.
QUALITY = LinearSpec(grams=((0,), (0, 1), (0, 1, 2)), mark_repeats=True, alpha=0.5)
#: Texts scored at or above this are good.
THRESHOLD = 0.7


def fit_quality(docs: DataFrame, labels: DataFrame, spec: LinearSpec = QUALITY) -> LinearModel:
    """Learn what ``labels.quality`` marks as good text (1)."""
    return fit_model(docs, labels, "quality", spec)


def keep_good(docs: DataFrame, model: LinearModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text the model takes for good. Null text is scored as empty."""
    return docs.where(score(model, F.col("text")) >= threshold)
