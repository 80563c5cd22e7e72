"""Synthetic labelled findings to bootstrap the secret classifier when no reviewed findings are available.

All values are generated from hashes of the row number. They imitate keys and passwords, as well as common false
positives: checksums, ids, names, placeholders and ordinary words.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.literals import quoted_list
from tillstar.llm.secret_features import DICTIONARY, KEY_PREFIXES

# Values to sample from for each component of a finding.
CHOICES = {
    "prefix": KEY_PREFIXES,
    "word": DICTIONARY,
    "other_word": DICTIONARY,
    "last_word": DICTIONARY,
    "joint": ("_", "-", ".", "/"),
    "sign": (" = ", "=", ": "),
    "quote": ('"', "'", ""),
    "secret_name": (
        "api_key",
        "token",
        "password",
        "DB_PASSWORD",
        "client_secret",
        "accessKey",
        "auth",
        "pwd",
    ),
    "harmless_name": (
        "commit",
        "sha256",
        "checksum",
        "md5",
        "request_id",
        "uuid",
        "etag",
        "revision",
        "public_key",
    ),
    "plain_name": ("value", "x", "item", "result", "Note", "title", "entry", "default"),
    "prose": ("", "and so we have ", "see also ", "as shown in ", "use ", "with the "),
    "remark": (
        "",
        "",
        "",
        "\n",
        " and then",
        ", as before",
        " # example",
        " (a dummy)",
    ),
    "path": (
        "",
        "",
        "web",
        "src/app.py",
        "README.md",
        "tests/test_app.py",
        "config/settings.yml",
        ".env",
        "yarn.lock",
    ),
}

HEX_SQL = "left(if(coin, hex, upper(hex)), 32 + 8 * (size % 5))"
RANDOM_TOKEN_SQL = "left(if(coin, letters, base64), 20 + size)"
PASSWORD_SQL = (
    "left(letters, 5 + size % 8) || size || if(coin, '!', '') || right(letters, 2)"
)
UUID_SQL = "concat_ws('-', left(hex, 8), substr(hex, 9, 4), substr(hex, 13, 4), substr(hex, 17, 4), right(hex, 12))"
PRIVATE_KEY_SQL = "concat_ws('\\n', '-----BEGIN PRIVATE KEY-----', repeat(base64, 1 + size), '-----END PRIVATE KEY-----')"
IDENTIFIER_SQL = "if(coin, concat_ws(joint, word, other_word, last_word), word || initcap(other_word) || initcap(last_word))"
PLACEHOLDER_SQL = "if(coin, upper(concat_ws('_', 'your', word, 'here')), repeat(substr('x*0X', size % 4 + 1, 1), 6 + size))"
# A pronounceable string that is not in the dictionary, simulating a foreign-language word.
FOREIGN_WORD_SQL = "left(if(size % 4 = 0, upper(syllables), syllables), 6 + size % 20)"

ASSIGNMENT_CONTEXTS = {
    name: (f"prose || {name} || sign || quote", "quote")
    for name in CHOICES
    if name.endswith("_name")
}
QUOTED_CONTEXT = ("prose || if(size % 2 = 0, plain_name || sign, '') || '\"'", "'\"'")
BARE_CONTEXT = ("prose", "''")
URL_CONTEXT = ("'postgres://' || word || ':'", "'@db.example.org/main'")

# One template per finding type: (label, value SQL, (preceding text SQL, following text SQL)).
FINDING_TEMPLATES = (
    *(
        (1, value, ASSIGNMENT_CONTEXTS["secret_name"])
        for value in (
            HEX_SQL,
            HEX_SQL,
            RANDOM_TOKEN_SQL,
            PASSWORD_SQL,
            UUID_SQL,
            f"prefix || {RANDOM_TOKEN_SQL}",
        )
    ),
    *(
        (1, value, BARE_CONTEXT)
        for value in (
            f"prefix || {RANDOM_TOKEN_SQL}",
            "prefix || upper(left(letters, 16))",
            PRIVATE_KEY_SQL,
        )
    ),
    *((1, value, QUOTED_CONTEXT) for value in (HEX_SQL, RANDOM_TOKEN_SQL)),
    (1, RANDOM_TOKEN_SQL, ("'Authorization: Bearer '", "''")),
    (1, PASSWORD_SQL, URL_CONTEXT),
    *(
        (0, value, ASSIGNMENT_CONTEXTS["harmless_name"])
        for value in (HEX_SQL, HEX_SQL, RANDOM_TOKEN_SQL, UUID_SQL)
    ),
    *(
        (0, value, ASSIGNMENT_CONTEXTS["secret_name"])
        for value in (
            IDENTIFIER_SQL,
            PLACEHOLDER_SQL,
            "word || other_word",
            FOREIGN_WORD_SQL,
        )
    ),
    *(
        (0, value, ASSIGNMENT_CONTEXTS["plain_name"])
        for value in (IDENTIFIER_SQL, FOREIGN_WORD_SQL, "string(crc32(hex))")
    ),
    *(
        (0, value, BARE_CONTEXT)
        for value in (
            HEX_SQL,
            UUID_SQL,
            f"{IDENTIFIER_SQL} || joint || size",
            f"{FOREIGN_WORD_SQL} || joint || size",
        )
    ),
    (0, "prefix || repeat('x', 20 + size)", ASSIGNMENT_CONTEXTS["secret_name"]),
    (0, "word || other_word", URL_CONTEXT),
)


def generate_synthetic_findings(
    spark: SparkSession, num_rows: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate `num_rows` synthetic findings with `value`, `before`, `after`, `path` and `label` (1 for a secret)."""

    def random_index_sql(name: str, num_options: int) -> str:
        return f"int(pmod(xxhash64({int(seed)}, id, '{name}'), {num_options}))"

    def select_by_template(exprs: list[str]) -> str:
        return f"elt(kind + 1, {', '.join(exprs)})"

    digest_sql = f"sha2(concat_ws(' ', {int(seed)}, id), 512)"
    hex_to_letters_sql = "split(translate(hex, '0123456789abcdef', '{}'), '')"
    consonants = hex_to_letters_sql.format("bcdghlmnnprrsstt")
    vowels = hex_to_letters_sql.format("aeiouaeiouaeehnr")
    components = spark.range(num_rows, numPartitions=1).selectExpr(
        *(
            f"array({quoted_list(options)})[{random_index_sql(name, len(options))}] AS {name}"
            for name, options in CHOICES.items()
        ),
        *(
            f"int(id % {len(FINDING_TEMPLATES)}) AS kind",
            f"{random_index_sql('size', 40)} AS size",
            f"{random_index_sql('coin', 2)} = 0 AS coin",
        ),
        *(
            f"{digest_sql} AS hex",
            f"left(base64(unhex({digest_sql})), 64) AS base64",
            "translate(base64, '+/', '') AS letters",
        ),
        f"array_join(zip_with({consonants}, reverse({vowels}), (first, second) -> first || second), '') AS syllables",
    )
    return components.selectExpr(
        f"{select_by_template([value for _, value, _ in FINDING_TEMPLATES])} AS value",
        f"{select_by_template([before for _, _, (before, _) in FINDING_TEMPLATES])} AS before",
        f"{select_by_template([after if label else f'{after} || remark' for label, _, (_, after) in FINDING_TEMPLATES])} AS after",
        "path",
        f"array({', '.join(str(label) for label, _, _ in FINDING_TEMPLATES)})[kind] AS label",
    )
