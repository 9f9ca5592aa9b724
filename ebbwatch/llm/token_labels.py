"""Derive token-level labels from document-level labels.

A cue is a word or word prefix that occurs in toxic documents but rarely in clean ones. Its
occurrences in toxic documents are tagged toxic, and all other tokens are tagged clean.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    expr,
    lit,
    size,
    substring,
    transform,
    when,
)

from ebbwatch.functions import literal_rows
from ebbwatch.llm.crf import PREFIX_LENGTHS

# End-of-word marker for whole-word cues. Never appears in a token.
_WORD_END = " "
# Expected and minimum fraction of a true cue's occurrences that are in toxic documents.
_EXPECTED_PURITY = 0.95
_MIN_PURITY = 0.75
# Minimum log-likelihood ratio for a cue, and the decay in a document's weight per matching cue.
_MIN_EVIDENCE = 7.0
_EXPLAINED_WEIGHT_DECAY = 0.8
# Number of word forms whose postings are collected at a time. Does not affect the selected cues.
_FORMS_PER_PAGE = 5_000


def tag_tokens(docs: DataFrame) -> DataFrame:
    """Add a ``tags`` array column. Requires ``doc_id``, boolean ``toxic`` and ``tokens``."""
    cues = find_cues(docs)

    def is_cue(token: Column) -> Column:
        return exists(_get_word_forms(token), lambda form: form.isin(cues))

    clean_tags = array_repeat(lit(False), size("tokens"))
    tags = when(col("toxic"), transform("tokens", is_cue)).otherwise(clean_tags)
    return docs.withColumn("tags", tags)


def find_cues(docs: DataFrame) -> list[str]:
    """Select cues from word forms with a high enough log-likelihood ratio, strongest first."""
    doc_words = docs.select(
        "doc_id", "toxic", explode(array_distinct("tokens")).alias("word")
    )
    n_distinct = size(array_distinct("tokens"))
    totals = dict(docs.groupBy("toxic").agg(F.sum(n_distinct)).collect())
    if not (totals.get(True) and totals.get(False)):
        return []
    toxic_prior = totals[True] / (totals[True] + totals[False])
    toxic_weight = math.log(_EXPECTED_PURITY / toxic_prior)
    clean_weight = math.log((1 - toxic_prior) / (1 - _EXPECTED_PURITY))

    word_counts = doc_words.groupBy("word").agg(
        count("*").alias("n"), count_if("toxic").alias("toxic")
    )
    forms = word_counts.withColumn(
        "form", explode(_get_word_forms(col("word")))
    ).groupBy("form")
    forms = forms.agg(
        F.sum("toxic").alias("toxic"), F.sum(expr("n - toxic")).alias("clean")
    )
    log_likelihood_ratio = toxic_weight * col("toxic") - clean_weight * col("clean")
    meets_min_purity = col("toxic") >= _MIN_PURITY * (col("toxic") + col("clean"))
    candidates = forms.filter(
        meets_min_purity & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    penalties = {row.form: clean_weight * row.clean for row in candidates.collect()}
    if not penalties:
        return []
    return _select_cues_greedily(
        _build_inverted_index(doc_words.filter("toxic"), list(penalties)),
        toxic_weight,
        penalties,
    )


def _build_inverted_index(
    doc_words: DataFrame, forms: list[str]
) -> dict[str, np.ndarray]:
    """Map each form to one document index per occurrence, zero-based in ``doc_id`` order."""
    doc_ids = np.sort(
        doc_words.select("doc_id").distinct().toArrow()["doc_id"].to_numpy()
    )
    doc_forms = doc_words.select(
        "doc_id", explode(_get_word_forms(col("word"))).alias("form")
    )
    postings = {}
    index_dtype = np.min_scalar_type(len(doc_ids))
    for start in range(0, len(forms), _FORMS_PER_PAGE):
        page = ({"form": form} for form in forms[start : start + _FORMS_PER_PAGE])
        page_forms = broadcast(
            literal_rows(doc_words.sparkSession, page, "form:string")
        )
        page_postings = (
            doc_forms.join(page_forms, "form")
            .groupBy("form")
            .agg(collect_list("doc_id"))
        )
        for form, ids in zip(*page_postings.toArrow().columns):
            doc_indices = np.searchsorted(doc_ids, np.sort(ids.values.to_numpy()))
            postings[form.as_py()] = doc_indices.astype(index_dtype)
    return postings


def _get_word_forms(word: Column) -> Column:
    """Return an array of the whole word and its prefixes."""
    full_word = concat(word, lit(_WORD_END))
    return array_distinct(
        array(full_word, *(substring(full_word, 1, n) for n in PREFIX_LENGTHS))
    )


def _select_cues_greedily(
    postings: dict[str, np.ndarray], toxic_weight: float, penalties: dict[str, float]
) -> list[str]:
    """Select cues greedily, down-weighting the documents that each selected cue matches.

    Otherwise every rare word in a heavily duplicated toxic document would qualify as a cue. When
    one form is a prefix of another, only the higher-scoring one is kept; ties prefer the longer.
    """
    doc_weights = np.ones(
        1 + max(int(doc_indices.max()) for doc_indices in postings.values())
    )

    def build_heap_entry(form: str) -> tuple[float, int, str]:
        return (
            penalties[form] - toxic_weight * doc_weights[postings[form]].sum(),
            -len(form),
            form,
        )

    heap = sorted(map(build_heap_entry, postings))
    cues = []
    while heap and -heap[0][0] >= _MIN_EVIDENCE:
        updated_entry = build_heap_entry(form := heap[0][-1])
        if updated_entry != heap[0]:
            heapq.heapreplace(heap, updated_entry)
            continue
        heapq.heappop(heap)
        if not any(form.startswith(cue) or cue.startswith(form) for cue in cues):
            cues.append(form)
            doc_weights[postings[form]] *= _EXPLAINED_WEIGHT_DECAY
    return cues
