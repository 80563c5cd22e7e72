"""Licence detection in pure Spark SQL, using the Dice coefficient of word bigrams.

A licence can be a whole file, a header paragraph or a footer sentence, so all of these passages are compared with
the templates. Dice = 2 |intersection(A, B)| / (|A| + |B|) can reach t only if each set shares at least t / (2 - t)
of its bigrams. This bound is used to prune texts, passages and templates without changing the result.
"""

from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.literals import is_in, quoted, quoted_list
from tillstar.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from tillstar.operators.grouping import summarise

# Delimiters for paragraphs (a line with no words), lines and sentences.
PASSAGE_BREAKS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?]\s")
WORD_PATTERN = quoted(r"[\p{L}\p{N}]+")

# Words too common to indicate that a text may contain a licence.
STOP_WORDS = frozenset(
    "a and any are as be by for in is it not of on or that the this to with you".split()
)

# Passages are joined only to templates in nearby size buckets. Each bucket is 25% larger than the previous one.
SIZE_BUCKET_SQL = "int(log(1.25, {}))"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the primary `license`, its `category` and `dice` score, and a sorted list of all `licenses` per `doc_id`.

    Texts are compared as lower-case alphanumeric tokens, with "licence" normalised to "license". Each passage matches
    its most similar template if their Dice coefficient reaches `threshold`. The primary licence comes from the passage
    sharing the most bigrams with its template. Ties are broken by highest Dice score, then by lowest identifier.

    If nothing matches, as with null or empty text, `license`, `category` and `dice` are null and `licenses` is empty.
    Rows with the same id, including null, are merged into one row. Empty input returns no rows. Texts of any length
    are scanned in full and never shuffled. Other columns are not read.
    """
    min_dice = Fraction(threshold).limit_denominator(10_000)
    min_overlap = min_dice / (2 - min_dice)
    numer, denom = min_overlap.as_integer_ratio()
    templates_df = _build_templates_df(docs.sparkSession, templates)
    bigram_sets = [row.wording for row in templates_df.select("wording").collect()]

    passages = docs.selectExpr(
        "doc_id",
        f"explode_outer({_candidate_passages(bigram_sets, min_overlap)}) AS bigrams",
    )
    min_size = f"ceil(size(wording) * {numer} / {denom})"
    max_size = f"size(wording) * {denom} div {numer}"
    size_buckets = f"sequence({SIZE_BUCKET_SQL.format(min_size)}, {SIZE_BUCKET_SQL.format(max_size)})"
    bucketed_templates = templates_df.selectExpr(
        "*", f"explode({size_buckets}) AS size_class"
    )
    join_condition = f"size_class = {SIZE_BUCKET_SQL.format('size(bigrams)')} AND size(bigrams) BETWEEN {min_size} AND {max_size}"
    overlaps = passages.join(
        F.broadcast(bucketed_templates), F.expr(join_condition), "left"
    ).selectExpr(
        *("doc_id", "xxhash64(bigrams) AS passage", "license", "category"),
        *(
            "size(array_intersect(wording, bigrams)) AS shared",
            "size(wording) + size(bigrams) AS total",
        ),
    )

    meets_threshold = (
        f"2 * shared * {min_dice.denominator} >= total * {min_dice.numerator}"
    )
    match = f"if({meets_threshold}, struct(-2 * shared / total AS by_dice, -shared AS by_size, license, category), NULL)"
    best_matches = summarise(overlaps, "doc_id", "passage", it=f"min({match})")
    doc_licenses = summarise(
        best_matches,
        "doc_id",
        main="min_by(it, struct(it.by_size, it.by_dice, it.license)) FILTER (WHERE it IS NOT NULL)",
        licenses="sort_array(collect_set(it.license))",
    )
    return doc_licenses.selectExpr(
        "doc_id", "main.license", "main.category", "-main.by_dice AS dice", "licenses"
    )


def _tokenise(text: str) -> str:
    return f"regexp_extract_all(replace(lower({text}), 'licenc', 'licens'), {WORD_PATTERN}, 0)"


def _bigram_sets(texts: str) -> str:
    """Return SQL for the distinct word bigrams of each text in an array."""
    bigrams = "transform(slice(words, 2, size(words)), (word, place) -> words[place] || ' ' || word)"
    return f"transform(transform({texts}, piece -> {_tokenise('piece')}), words -> array_distinct({bigrams}))"


def _build_templates_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    structs = ", ".join(f"struct({quoted_list(template)})" for template in templates)
    template_array = f"CAST(array({structs}) AS array<struct<license string, category string, text string>>)"
    templates_df = spark.range(1, numPartitions=1).selectExpr(
        f"inline({template_array})"
    )
    bigrams_df = templates_df.selectExpr(
        "license", "category", f"explode({_bigram_sets('array(text)')}) AS wording"
    )
    return bigrams_df.filter("size(wording) > 0")


def _candidate_passages(bigram_sets: list[list[str]], min_overlap: Fraction) -> str:
    """Return SQL for the bigram sets of passages in `text` that reach `min_overlap` with all templates combined."""
    splits = ", ".join(f"split(text, {quoted(pattern)})" for pattern in PASSAGE_BREAKS)
    passages = _bigram_sets(f"array_distinct(concat(array(text), {splits}))")
    in_templates = is_in(
        "bigram", sorted({bigram for bigrams in bigram_sets for bigram in bigrams})
    )
    numer, denom = min_overlap.as_integer_ratio()
    has_min_overlap = f"size(filter(it, bigram -> {in_templates})) * {denom} >= greatest(size(it), 1) * {numer}"
    anchors = sorted(
        {
            word
            for bigrams in bigram_sets
            for word in _select_anchor_words(bigrams, min_overlap)
        }
    )
    has_anchor = f"exists({_tokenise('text')}, word -> {is_in('word', anchors)})"
    return f"if({has_anchor}, filter({passages}, it -> {has_min_overlap}), NULL)"


def _select_anchor_words(bigrams: list[str], min_overlap: Fraction) -> Iterable[str]:
    """Yield a few long words from a template, such that a text containing none of them cannot reach `min_overlap`."""
    uncovered = [bigram.split(" ") for bigram in bigrams]
    while len(uncovered) >= min_overlap * len(bigrams):
        anchor = max(
            (word for pair in uncovered for word in pair),
            key=lambda word: (word not in STOP_WORDS, len(word)),
        )
        uncovered = [pair for pair in uncovered if anchor not in pair]
        yield anchor
