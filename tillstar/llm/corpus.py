"""Read corpus tables and take bounded samples of labelled documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.grouping import summarise


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(base_path).rstrip('/')}/{name}.parquet")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by id hash and return their `doc_id`, `text` and `label`.

    `labels` must have `doc_id` and `label`. Labels other than 0 and 1 are ignored, and conflicting labels resolve to 0.
    """
    valid_labels = labels.filter("label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample = (
        summarise(valid_labels, "doc_id", label="double(min(label))")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    sampled_docs = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return summarise(sampled_docs, "doc_id", "label", text="max(text)")
