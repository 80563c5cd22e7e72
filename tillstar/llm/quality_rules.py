"""Quality filtering with fixed thresholds on text length, repetition and predicted quality probability."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillstar.llm.arrays import to_struct_array
from tillstar.llm.ngram_model import NgramModel
from tillstar.llm.text_statistics import COUNTS_DDL, count_texts
from tillstar.llm.texts import map_texts


class QualityThresholds(NamedTuple):
    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def evaluate_quality(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return `doc_id`, the `text_counts` fields, `base_failed`, `probability` and `kept` for every input row.

    `base_failed` flags texts that are too short or too repetitive, including null and empty texts. The rest are kept
    if the model's probability meets its threshold. Values exactly at a threshold pass. Duplicate rows are preserved,
    texts are never truncated, no other columns are read, and there is no shuffle. Empty input returns no rows.
    """
    return docs.select(
        "doc_id", _quality_verdict_column(model, thresholds).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all input columns."""
    return docs.filter(_quality_verdict_column(model, thresholds)["kept"])


def _quality_verdict_column(model: NgramModel, thresholds: QualityThresholds) -> Column:
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        counts = count_texts(texts)
        probability = model.probabilities(texts)
        too_short = counts["n_words"] < thresholds.min_words
        base_failed = too_short | (
            100 * counts["n_repeat_words"]
            > thresholds.max_repeat_percent * counts["n_words"]
        )
        passed = ~base_failed & (probability >= thresholds.min_probability)
        return to_struct_array(
            **counts, base_failed=base_failed, probability=probability, kept=passed
        )

    return map_texts(
        "text",
        evaluate_batch,
        f"{COUNTS_DDL}, base_failed boolean, probability double, kept boolean",
    )
