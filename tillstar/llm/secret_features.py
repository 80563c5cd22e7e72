"""Patterns for candidate secrets, and the features a random forest uses to separate secrets from false positives."""

from tillstar.functions.literals import quoted

# Number of context characters on each side of a candidate.
CONTEXT_CHARS = 40

# Credential prefixes of widely used services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "eyJ",
)
KEY_PREFIX_PATTERN = "|".join(KEY_PREFIXES)

# A candidate is a private key, a password in a URL, an assigned value, or a long token with a digit or a known prefix.
# A match includes the leading assignment operator, if any.
ASSIGNMENT_PATTERN = r"""[=:][=>]?[ \t]*+["'`]?"""
CANDIDATE_PATTERN = "|".join(
    (
        r"-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----(?:[^-]++|-(?!----))*+-----END [A-Z ]+-----",
        r""":[^\s:=@/"'`]{4,}+(?=@[a-z][\w-]*+[.:/])""",
        ASSIGNMENT_PATTERN
        + r"""(?!//|\w++://|-----|Bearer )(?:(?<=["'`])[^\s"'`]{6,}+|[^\s"'`,;&<>()\[\]]{6,}+)""",
        rf"""(?<![\w+/.-])(?=[\w+/.-]{{20}})(?={KEY_PREFIX_PATTERN}|[\w+/.-]*\d)[\w+/.-]*[\w+/-](?:==?(?![\w"']))?""",
    )
)

# Words common in identifiers, placeholders and prose, but unlikely in random keys.
DICTIONARY = """access account admin all and api app application are auth base build cache can change check class client
code com config content context create data database default demo dev doc dummy enter env error event example export
fake false field file first for form from get handler have header here home host http image import index info input
insert internal item json key last lib line link list load local log login main manager message mode model module name
new none not null number object option order output page param pass password path placeholder port private process
product project public read record redacted release replace report request required resource response result return
sample secret self server service session set setting source src start state static status store string system table
temp test text that the this time todo token true type undefined update url user util value version view was web will
with word work write your""".split()

# Keywords to look for in a candidate's context or file path, grouped by what they indicate.
SECRET_NAMES = "auth|bearer|credential|key|pass|pwd|secret|token"
NON_SECRET_NAMES = r"checksum|commit|digest|etag|hash|integrity|md5|public|revision|\bsha\d*\b|(?:\b|_|uu)id\b|version"
EXAMPLE_WORDS = r"dummy|\bexample\b(?!\.\w)|fake|placeholder|sample"
EXAMPLE_PATHS = r"docs?/|example|fixture|mock|readme|sample|test|\.lock|\.md$"
CONFIG_PATHS = (
    r"config|credential|deploy|secret|settings|\.env|\.ini|\.properties|\.ya?ml"
)


def build_feature_expressions(
    value: str, before: str, after: str, path: str
) -> dict[str, str]:
    """Build a SQL expression for each feature, keyed by feature name.

    The arguments are SQL expressions for the candidate, its surrounding text and its path. None may evaluate to null.
    """

    def match_rate(pattern: str) -> str:
        return (
            f"regexp_count({value}, {quoted(pattern)}) / greatest(length({value}), 1)"
        )

    def matches(text: str, pattern: str) -> str:
        return f"double({text} RLIKE {quoted(pattern)})"

    def is_preceded_by(name_pattern: str) -> str:
        return matches(before, rf"(?i)(?:{name_pattern})\w*(?:\W+\w+)?\W*$")

    dictionary_pattern = quoted("|".join(sorted(DICTIONARY, key=len, reverse=True)))
    unmatched_length_sql = (
        f"length(regexp_replace(lower({value}), {dictionary_pattern}, ''))"
    )
    return {
        "chars": f"double(length({value}))",
        "case_changes": match_rate("[a-z](?=[A-Z])"),
        "digit_changes": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "vowel_changes": match_rate("(?i)[b-df-hj-np-tv-z](?=[aeiou])"),
        "separators": match_rate(r"[^A-Za-z0-9]"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": f"1 - {unmatched_length_sql} / greatest(length({value}), 1)",
        "key_prefix": matches(value, f"^(?:-----BEGIN|{KEY_PREFIX_PATTERN})"),
        "in_quotes": matches(before, "[\"'`]$"),
        "secret_name": f"greatest({is_preceded_by(SECRET_NAMES)}, {matches(before, '://[^/: ]+:$')} * {matches(after, '^@')})",
        "harmless_name": is_preceded_by(NON_SECRET_NAMES),
        "example_nearby": matches(
            f"({before} || ' ' || {after})", f"(?i){EXAMPLE_WORDS}"
        ),
        "example_path": matches(path, f"(?i){EXAMPLE_PATHS}"),
        "settings_path": matches(path, f"(?i){CONFIG_PATHS}"),
    }
