"""Derive token counts and keyword-based topics in Spark SQL for corpora that lack them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillstar.functions.literals import quoted, quoted_list
from tillstar.operators.columns import with_column_computed_once

TOKEN_PATTERN = quoted(r"[^\x20\x09-\x0D]+")
DEFAULT_TOPIC = "general"

# Lowercase keywords for each topic.
TOPIC_WORDS = {
    "business": "bank company customer finance investment market price profit revenue sales",
    "computing": "algorithm code computer database function network program server software token",
    "health": "disease doctor health hospital medical medicine patient symptom therapy treatment",
    "law": "contract copyright court judge law legal license licensed regulation rights",
    "science": "biology chemistry equation experiment hypothesis physics research scientific species theorem",
    "sport": "championship coach football goal league match player season team tournament",
}


def with_tokens_and_topic(
    docs: DataFrame, topic_words: Mapping[str, str] = TOPIC_WORDS
) -> DataFrame:
    """Set `n_tokens` (whitespace-delimited word count) and `topic` (the one with most distinct keywords in `text`).

    Ties are broken by topic name, ascending. Text with no keywords is `general`, as is null text, which has 0 tokens.
    """
    keyword_arrays = {
        topic: f"array({quoted_list(keywords.split())})"
        for topic, keywords in topic_words.items()
    }
    matches_sql = f"array_intersect(split(lower(coalesce(text, '')), '[^a-z]+'), concat({', '.join(keyword_arrays.values())}))"
    scores = [
        f"struct(-size(array_intersect(used, {keywords})), {quoted(topic)})"
        for topic, keywords in keyword_arrays.items()
    ]
    best_topic_sql = f"array_min(array(struct(-0.5, {quoted(DEFAULT_TOPIC)}), {', '.join(scores)})).col2"
    with_counts = docs.drop("n_tokens", "topic").selectExpr(
        "*", f"coalesce(regexp_count(text, {TOKEN_PATTERN}), 0L) AS n_tokens"
    )
    return with_column_computed_once(
        with_counts,
        "topic",
        f"transform(array({matches_sql}), used -> {best_topic_sql})[0]",
    )
