"""Jobs that run each operator with production settings on a full table of the corpus in `source`."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.chat_format import format_reply_trees
from tillstar.llm.corpus import read_table
from tillstar.llm.decontamination import find_contamination
from tillstar.llm.license_scan import scan_licenses
from tillstar.llm.mixing import Tempered, build_sampling_plan
from tillstar.llm.near_dedup import find_near_duplicate_groups
from tillstar.llm.ngram_model import train_ngram_model
from tillstar.llm.quality_rules import evaluate_quality
from tillstar.llm.reply_trees import turns_as_messages
from tillstar.llm.rule_ensemble import score_quality, train_quality_classifier
from tillstar.llm.secret_examples import generate_synthetic_findings
from tillstar.llm.secret_scan import redact_secrets, train_secret_forest
from tillstar.llm.span_dedup import remove_repeated_spans
from tillstar.llm.topics import with_tokens_and_topic
from tillstar.llm.url_filter import build_url_index, classify_urls
from tillstar.sources.frames import create_small_df
from tillstar.sources.scratch import stage

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# The mix rebalances sources the most and topics the least, and samples MIX_TOKEN_SHARE of all tokens.
MIX_TARGETS = {"source": Tempered(0.3), "lang": Tempered(0.7), "topic": Tempered(0.9)}
MIX_TOKEN_SHARE = 0.4

# Selects the documents held out from quality classifier training.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 = 1"


def quality_labels(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "labels").selectExpr("doc_id", "quality AS label")


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_table(spark, source, "documents"))


def page_verdicts(
    spark: SparkSession, source: str, rules: str | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule. Unmatched pages are allowed.

    `rules` is the path to a Parquet table with `host`, `path` and `verdict` that replaces the default rules.
    """
    default_rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    index = build_url_index(spark.read.parquet(rules) if rules else default_rules)
    return classify_urls(read_table(spark, source, "pages"), index).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def documents_without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Remove spans that occur earlier in the corpus from each document, and report what was removed."""
    return remove_repeated_spans(read_table(spark, source, "documents"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's quality probability with a rule ensemble, holding out a third of the labels."""
    docs = read_table(spark, source, "documents")
    model = train_quality_classifier(
        docs, quality_labels(spark, source).filter(f"NOT {HOLDOUT_CONDITION}")
    )
    scores = score_quality(docs, model)
    return scores.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles, and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        read_table(spark, source, "documents"), shingle_words=4
    ).drop("n_rows")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document passes the quality filter, with the underlying metrics."""
    docs = read_table(spark, source, "documents")
    verdicts = evaluate_quality(
        docs, train_ngram_model(docs, quality_labels(spark, source))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts.select(
        "doc_id", *count_columns, "base_failed", "kept", "probability"
    )


def mixing_plan(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's sampling probability under the target mix, and whether it is sampled."""
    docs = with_tokens_and_topic(read_table(spark, source, "documents"))
    # The plan scans its input twice. Stage the few columns it needs so the texts are read only once.
    doc_metadata, _ = stage(docs.select("doc_id", *MIX_TARGETS, "n_tokens"))
    return build_sampling_plan(doc_metadata, MIX_TARGETS, MIX_TOKEN_SHARE)


def formatted_chats(spark: SparkSession, source: str) -> DataFrame:
    """Format conversations as training text with loss spans, splitting very long ones into parts."""
    chats = format_reply_trees(
        turns_as_messages(read_table(spark, source, "conversations"))
    )
    return chats.selectExpr(
        "tree_id AS conv_id", "part", "n_parts", "formatted", "loss_spans"
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches."""
    return find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Locate credentials in each document and redact them from its text."""
    redacted = redact_secrets(
        read_table(spark, source, "documents"),
        train_secret_forest(generate_synthetic_findings(spark)),
    )
    return redacted.select("doc_id", "n_candidates", "n_secrets", "secrets", "text")


JOBS = {
    job.__name__: job
    for job in (
        *(
            document_licenses,
            page_verdicts,
            documents_without_repeats,
            quality_scores,
            near_duplicates,
        ),
        *(
            quality_verdicts,
            mixing_plan,
            formatted_chats,
            benchmark_leaks,
            document_secrets,
        ),
    )
}
