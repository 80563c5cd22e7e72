"""SQL expressions for decoding raw file bytes and parsing fields into typed values."""

from tillstar.functions.literals import quoted, quoted_list
from tillstar.schemas import MONEY

RAW_ENCODING = "windows-1254"

# Values treated as null: the empty string and common markers from spreadsheets and export tools.
MISSING_VALUE_TOKENS = (
    "",
    *("NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>"),
    *("NULL", "null", "None"),
    *("NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

# Plain numbers that each type can represent without rounding. A cast alone would also accept '1e3', ' 7' or '1.239'.
WHOLE_NUMBER = r"\A-?\d+(\.0+)?\z"
NUMBER_PATTERNS = {
    "int": WHOLE_NUMBER,
    "bigint": WHOLE_NUMBER,
    MONEY: r"\A-?\d+(\.\d\d?0*)?\z",
}


def decode_single_byte(raw: str, encoding: str = RAW_ENCODING) -> str:
    """Return SQL that decodes a single-byte encoding not supported by Spark's built-in readers.

    Decodes the bytes as Latin-1, then translates the few characters that differ between the encodings.
    Bytes undefined in the encoding become U+FFFD. Most lines are plain ASCII and skip both steps.
    """
    decoded = bytes(range(256)).decode(encoding, errors="replace")
    replacements = {
        chr(byte): character
        for byte, character in enumerate(decoded)
        if chr(byte) != character
    }
    from_chars = quoted("".join(replacements))
    to_chars = quoted("".join(replacements.values()))
    is_ascii = f"is_valid_utf8(string({raw})) AND length(string({raw})) = length({raw})"
    return f"if({is_ascii}, string({raw}), translate(decode({raw}, 'ISO-8859-1'), {from_chars}, {to_chars}))"


def null_if_missing(field: str) -> str:
    return f"if({field} IN ({quoted_list(MISSING_VALUE_TOKENS)}), NULL, {field})"


def parse_exact_number(field: str, sql_type: str) -> str:
    """Return SQL that parses `field` as `sql_type`, or null if it is not exactly representable. '17.0' parses as 17."""
    digits = field if sql_type == MONEY else f"substring_index({field}, '.', 1)"
    return f"if({field} RLIKE r'{NUMBER_PATTERNS[sql_type]}', try_cast({digits} AS {sql_type}), NULL)"
