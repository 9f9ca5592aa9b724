"""Tests for CRF inference against brute force, and for toxicity accuracy on held-out data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbwatch.llm.crf import TokenSequences, CrfTagger, forward_backward
from ebbwatch.llm.token_labels import tag_tokens
from ebbwatch.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    MANY_EXAMPLES,
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    documents,
    generate_text,
    records,
)
from tests.support import table

# Synthetic insults: two fixed words and a stem that takes any suffix.
INSULTS = ("grumph", "Blarg", "snork{}")


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for index in rng.sample(range(80), 4):
        words[index] = rng.choice(INSULTS).format(words[index])
    return " ".join(words)


def make_training_rows(ids: range) -> list[tuple]:
    return [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 80)) for n in ids
    ]


def generate_rare_words(n_words: int) -> list[str]:
    """Generate synthetic words that share no stem with the output of ``generate_text``."""
    rng = random.Random(0)
    return ["".join(rng.choices("cdfhjpqwxy", k=14)) for _ in range(n_words)]


def fit_toxicity_model(
    spark, rows: list[tuple], labels: list[tuple], **kwargs
) -> ToxicityModel:
    ids, toxic = zip(*labels)
    labels = spark.createDataFrame(pa.table({"doc_id": ids, "toxic": toxic}))
    return ToxicityModel.fit(documents(spark, rows), labels, **kwargs)


def assert_filters_toxic_documents(spark, model: ToxicityModel) -> None:
    clean_df = model.drop_toxic(
        documents(spark, make_training_rows(range(1000, 1200))), 0.3
    )
    assert {row["doc_id"] for row in records(clean_df)} == {
        n for n in range(1000, 1200) if n % 5
    }


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    edge_cases = [(None, 1), (9001, 0), (9002, None), (9005, 0), (0, 1), (777_777, 1)]
    docs = documents(spark, make_training_rows(range(300)) + EDGE_CASE_ROWS)
    return ToxicityModel.fit(
        docs, table(spark, "doc_id bigint, toxic int", *labels, *edge_cases)
    )


@MANY_EXAMPLES
@given(
    st.lists(st.tuples(st.floats(-25, 25), st.floats(-6, 6)), min_size=1, max_size=9)
)
def test_marginals_match_brute_force(chain):
    scores, couplings = np.array(chain).T
    tag_sequences = np.array(list(product((0, 1), repeat=len(chain))))
    adjacent_pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
    weights = np.exp(tag_sequences @ scores + adjacent_pairs @ couplings[1:])
    unary_marginals, pairwise_marginals, log_partition = forward_backward(
        scores, couplings[1:]
    )
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ adjacent_pairs / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()), abs=1e-9)


def test_long_chain_avoids_overflow_and_respects_sequence_boundaries():
    scores = np.tile([29.0, -29.0, 0.5, 3.0], 100_000)
    couplings = np.tile([4.0, 4.0, -2.0, 0.0], 100_000)[:-1]
    expected = forward_backward(scores[:4], couplings[:3])[0]
    assert np.allclose(forward_backward(scores, couplings)[0].reshape(-1, 4), expected)


def test_coupling_extends_span_beyond_feature_window():
    tokens = [["grumph", "so", "so", "so"], ["fine", "so", "so", "so"]] * 40
    tagger = CrfTagger.fit(
        TokenSequences.of(pa.array(tokens)), np.tile([1, 1, 1, 1, 0, 0, 0, 0], 40)
    )
    marginals = tagger.marginals(TokenSequences.of(pa.array(tokens[:2])))
    assert tagger.coupling > 2 and list(marginals.round()) == [1, 1, 1, 1, 0, 0, 0, 0]


def test_classifies_held_out_documents(spark, model):
    held_out_df = documents(spark, make_training_rows(range(1000, 1200)))
    clean_df = model.drop_toxic(held_out_df, 0.3)
    assert clean_df.columns == held_out_df.columns
    assert {row["doc_id"] for row in records(clean_df)} == {
        n for n in range(1000, 1200) if n % 5
    }


def test_spans_locate_insults_regardless_of_text_length(spark, model):
    insult = "Çé 🙂 “GRUMPH”, ke—snorkxyz! ba mo Blarg."
    rows = [(1, insult), (2, f"{generate_text(2, 400_000)} {insult}"), *EDGE_CASE_ROWS]
    result = records(model.score(documents(spark, rows)))
    assert_rows_preserved(result, rows, "score", "spans")
    for row in result:
        span_texts = [row["text"][span["start"] : span["end"]] for span in row["spans"]]
        is_toxic = row["doc_id"] in (1, 2)
        assert span_texts == (["GRUMPH", "snorkxyz", "Blarg"] if is_toxic else [])
        assert 0 <= row["score"] <= 1 and (row["score"] >= 0.3) == is_toxic


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    docs = documents(spark, make_training_rows(range(20)))
    before, after = (
        sorted(scorer.score(docs).select("doc_id", "score").collect())
        for scorer in (model, ToxicityModel.load(spark, str(tmp_path)))
    )
    assert before == after


@pytest.mark.parametrize(
    "labels", [[], [(1, 0)], [(5, 1)]], ids=["none", "clean", "toxic"]
)
def test_flags_nothing_when_a_label_class_is_missing(spark, labels):
    docs = documents(spark, make_training_rows(range(10)))
    model = ToxicityModel.fit(docs, table(spark, "doc_id bigint, toxic int", *labels))
    assert model.drop_toxic(docs, 0.3).count() == 10
    assert records(model.score(documents(spark, []))) == []


def test_fit_deduplicates_repeated_toxic_text(spark):
    toxic_text = " ".join([*generate_rare_words(2000), "grumph"])
    rows = make_training_rows(range(300)) + [(n, toxic_text) for n in range(300, 450)]
    labels = [(n, int(n % 5 == 0 or n >= 300)) for n in range(450)]
    with_duplicates = fit_toxicity_model(spark, rows, labels, max_documents=301)
    assert_filters_toxic_documents(spark, with_duplicates)
    without_duplicates = fit_toxicity_model(spark, rows[:301], labels[:301])
    assert np.array_equal(
        with_duplicates.tagger.weights, without_duplicates.tagger.weights
    )
    assert np.array_equal(with_duplicates.coefficients, without_duplicates.coefficients)


def test_tags_toxic_token_despite_many_higher_ranked_candidates(spark):
    rare_words = generate_rare_words(1200)
    tokens = [[*rare_words, str(n)] for n in range(12)] + [["ba", "grumph"]] * 8
    tokens += [generate_text(n, 500).split() for n in range(200)]
    columns = {
        "doc_id": range(220),
        "toxic": [n < 20 for n in range(220)],
        "tokens": tokens,
    }
    tagged_df = tag_tokens(spark.createDataFrame(pa.table(columns))).filter(
        "size(tokens) = 2"
    )
    assert [row["tags"] for row in records(tagged_df)] == [[False, True]] * 8


def test_unmatched_labels_do_not_count_toward_sample_limit(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(30_000)]
    assert_filters_toxic_documents(
        spark,
        fit_toxicity_model(
            spark, make_training_rows(range(300)), labels, max_documents=300
        ),
    )


def test_distinguishes_long_tokens_by_suffix(spark):
    def make_long_token(n: int) -> str:
        return "ba" * 50 + ("fine" if n % 5 else "grumph")

    rows = [
        (n, f"{generate_text(n, 20)} {make_long_token(n)} {generate_text(n + 500, 20)}")
        for n in range(250)
    ]
    model = fit_toxicity_model(
        spark, rows[:200], [(n, int(n % 5 == 0)) for n in range(200)]
    )
    for row in records(model.score(documents(spark, rows[200:]))):
        span_texts = [row["text"][span["start"] : span["end"]] for span in row["spans"]]
        is_toxic = row["doc_id"] % 5 == 0
        assert span_texts == ([make_long_token(0)] if is_toxic else [])
        assert (row["score"] >= 0.3) == is_toxic
