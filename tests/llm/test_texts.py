import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillstar.llm.text_statistics import count_texts
from tillstar.llm.texts import SLICE_BYTES, Words, apply_in_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")

TOKENS = [
    "a",
    "b",
    "A",
    "é",
    "😀",
    "#",
    "\x00",
    "\u00a0",
    "longerthaneightbytes",
    " ",
    " ",
    " ",
    "\n",
    "\r",
    "\t",
]
BATCHES = st.lists(
    st.lists(st.sampled_from(TOKENS), max_size=60).map("".join), max_size=6
)


@settings(deadline=None)
@given(BATCHES)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = Words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in WORD.findall(text)]
    assert [
        tokenized.data[start:end].tobytes().decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ] == expected
    assert (
        len(set(zip(expected, tokenized.hashes)))
        == len(set(expected))
        == len(set(tokenized.hashes))
    )


@settings(deadline=None)
@given(BATCHES)
def test_counts_match_python_reference(texts):
    texts = [*texts, *(text * 3 for text in texts)]
    counts = count_texts(pa.array(texts, pa.string()))
    for row, text in enumerate(texts):
        words = WORD.findall(text)
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = {
            "n_words": len(words),
            "word_chars": len("".join(words)),
            "n_symbols": text.count("#"),
            "n_distinct_words": len(set(words)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(
                {
                    i + offset
                    for i, trigram in enumerate(trigrams)
                    if trigram_counts[trigram] > 1
                    for offset in range(3)
                }
            ),
        }
        assert {name: counts[name][row] for name in expected} == expected


def test_slicing_keeps_texts_intact_and_converts_null_to_empty():
    texts = ["x" * (SLICE_BYTES + 1), None, *["y" * 1000] * 2000]
    sizes = []
    result = apply_in_slices(
        lambda batch: sizes.append(len(batch)) or batch, pa.array(texts)
    )
    assert result.to_pylist() == [text or "" for text in texts]
    assert sizes[0] == 1 and max(sizes) < 1000
