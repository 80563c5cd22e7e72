"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, redact and sample.

Each stage takes the Spark session, the previous stage's output, and the directory containing the corpus tables.
All stages process texts without truncation, pass extra columns through, and return empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.corpus import read_table
from tillstar.llm.decontamination import drop_contaminated
from tillstar.llm.jobs import MIX_TARGETS, MIX_TOKEN_SHARE, quality_labels
from tillstar.llm.mixing import sample_mixture
from tillstar.llm.near_dedup import drop_near_duplicates
from tillstar.llm.ngram_model import train_ngram_model
from tillstar.llm.quality_rules import drop_low_quality
from tillstar.llm.secret_examples import generate_synthetic_findings
from tillstar.llm.secret_scan import secret_scan, train_secret_forest
from tillstar.llm.topics import with_tokens_and_topic
from tillstar.sources.scratch import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or classified as low quality.

    Null and empty texts count as too short. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(
        docs, train_ngram_model(docs, quality_labels(spark, sf_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group.

    Rows sharing an ID are deduplicated. Null and empty texts never match other texts, and rows with a null ID are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept, and rows are not deduplicated."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys and passwords with a redaction marker and recompute `n_chars` for the redacted texts.

    Keeps all rows, including duplicates. Null and empty texts are unchanged; a null source is treated as an empty path.
    """
    scanned = docs.withColumn(
        "text", secret_scan(train_secret_forest(generate_synthetic_findings(spark)))
    )
    n_chars = F.expr("if(text.n_secrets > 0, length(text.text), n_chars)")
    return scanned.withColumns({"text": F.col("text.text"), "n_chars": n_chars})


def sample_to_target_mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample documents to match the target token shares by source, language and topic.

    Sets `n_tokens`, `topic` and `probability`, and drops any `sampled` column. A null source or language is a separate
    category, null and empty texts have zero tokens, and duplicate rows get the same sampling decision.
    """
    return sample_mixture(with_tokens_and_topic(docs), MIX_TARGETS, MIX_TOKEN_SHARE)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("mixing", sample_to_target_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs, _ = stage(apply_stage(spark, docs, sf_dir))
    return docs
