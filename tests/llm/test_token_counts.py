"""Tests for trie-based token counts against brute force and a reference unigram tokenizer."""

import os

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from ebbwatch.llm.queries import TOKENIZER_FILE
from ebbwatch.llm.token_counts import (
    ReversePieceTrie,
    PrefixTrie,
    UnigramModel,
    count_tokens,
)
from tests.llm.corpus import (
    MANY_EXAMPLES,
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    documents,
    generate_text,
    records,
)

TOY_MODEL = UnigramModel(
    {"a": -2.03, "b": -2.11, "ab": -3.007, "bab": -3.5003, "abc": -4.70001}
)


def enumerate_segmentations(word: str):
    """Yield the score and token count of every possible segmentation of ``word``."""
    if not word:
        yield 0.0, 0
    for end in range(1, len(word) + 1):
        in_vocab = word[:end] in TOY_MODEL.scores
        if in_vocab or end == 1:
            fallback = TOY_MODEL.unknown_score, len(word[0].encode())
            head = (TOY_MODEL.scores[word[:end]], 1) if in_vocab else fallback
            yield from (
                (head[0] + score, head[1] + n)
                for score, n in enumerate_segmentations(word[end:])
            )


@MANY_EXAMPLES
@given(st.lists(st.text("abcéè", min_size=1, max_size=9)))
def test_terminal_nodes_match_best_segmentation(words):
    trie = PrefixTrie(pa.array(words, pa.string()))
    scores, counts = trie.forward(ReversePieceTrie(TOY_MODEL))
    for word, node in zip(words, trie.terminals, strict=True):
        assert (scores[node], counts[node]) == pytest.approx(
            max(enumerate_segmentations(word))
        )
    prefixes = {word.encode()[:end] for word in words for end in range(1, 20)}
    assert len(counts) == 1 + len(prefixes)


def test_counts_match_reference_tokenizer(spark):
    model = UnigramModel.from_sentencepiece(
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    fallback = [(f"<0x{byte:02X}>", -1.0) for byte in range(256)]
    pieces = [("<unk>", -1.0), *fallback, *model.scores.items()]
    reference = tokenizers.Tokenizer(
        tokenizers.models.Unigram(pieces, 0, byte_fallback=True)
    )

    rows = [
        (1, "The  quick\n\nbrown   fox ▁jumps. "),
        (2, "𒀀𒀁 antidisestablishmentarianism"),
    ]
    rows += [(n, generate_text(n, 50)) for n in range(3, 30)] + EDGE_CASE_ROWS
    result = records(count_tokens(documents(spark, rows), model))
    assert_rows_preserved(result, rows, "n_tokens")
    for row in result:
        text = f" {row['text']}".replace("▁", " ") if row["text"] else ""
        assert row["n_pre_tokens"] <= row["n_tokens"] == len(reference.encode(text).ids)


def test_handles_empty_input_and_null_text(spark):
    assert records(count_tokens(documents(spark, []), TOY_MODEL)) == []
    (row,) = records(count_tokens(documents(spark, [(1, None)]), TOY_MODEL))
    assert (row["n_pre_tokens"], row["n_tokens"], row["log_probability"]) == (0, 0, 0)
