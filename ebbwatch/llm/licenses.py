"""Detect license notices using conditional compression.

A block of text that quotes a template compresses far better when Zstandard uses that template as a
raw dictionary. Templates are ranked by the bytes they save, and the top candidates are verified
word by word. Documents are scanned within their partitions, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from ebbwatch.llm.arrays import merge_spans
from ebbwatch.llm.license_templates import LicenseTemplate, build_standard_templates
from ebbwatch.llm.rows import valid_text
from ebbwatch.llm.tasks import with_udf_columns

# Every template contains one of these keywords, and only the text around a keyword is compressed.
LICENSE_KEYWORD_PATTERN = (
    r"\b(?:licen[cs]e|copyright|permission|rights\W+reserved|public\W+domain|creative\W+commons"
    r"|cc\W+by|cc0)"
)
# Words that change which license is meant, or whether it is granted. Version numbers do too.
_DISTINGUISHING_WORDS = frozenset(
    "not no never without lesser affero library only later nc nd sa noncommercial noderivatives "
    "noderivs sharealike".split()
)
# Matches a negation just before a notice, as in "is no longer distributed under ...".
_NEGATION_PATTERN = re.compile(
    r"(?i:\b(?:not|cannot|never|no\s+longer)|n['’]t)\s+(?:(?:be|been)\s+)?"
    r"(?:licen[cs]ed|released|(?:re)?distributed|published|offered|available)\s+\Z"
)
_NEGATION_WINDOW_CHARS = 80
_WORD_PATTERN = re.compile(r"[^\W_]+(?:(?<=\d)\.\d+)*")
_BLOCK_CHARS = 1 << 13
_FINDINGS_SCHEMA = (
    "licenses array<string>, findings array<struct<license:string, start:bigint, end:bigint, "
    "saved_bytes:int, missing_words:array<string>, added_words:array<string>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_saving: float = 0.3,
    max_difference: float = 0.1,
) -> DataFrame:
    """Add the detected ``licenses`` (sorted) and their ``findings`` (in text order) to ``docs``.

    A finding holds its code-point offsets, the bytes its template saved, and the words missing or
    added relative to the template. A template is a candidate for a block if it saves at least
    ``min_saving`` of what it saves on its own text. It is confirmed if the differing words are at
    most ``max_difference`` of its word count and none is a distinguishing word or a missing
    version number. Where matches overlap, the one with the most matching words is kept. Case,
    punctuation, line breaks and comment markers are ignored. A notice preceded by a negation such
    as "not licensed" is skipped.

    A null or empty text has no findings, and each row is scanned independently.
    """
    templates = build_standard_templates() if templates is None else list(templates)
    for template in templates:
        if not re.search(LICENSE_KEYWORD_PATTERN, template.wording, re.IGNORECASE):
            raise ValueError(
                f"the template of {template.license} has none of the cues {LICENSE_KEYWORD_PATTERN}"
            )
    scanner = _LicenseScanner(templates, min_saving, max_difference)
    return with_udf_columns(docs, scanner, _FINDINGS_SCHEMA, valid_text())


def _tokenize(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Return the normalized words and their offsets. "Under the terms of" becomes "under"."""
    words, spans = [], []
    for match in _WORD_PATTERN.finditer(text):
        word = match[0].lower().replace("licence", "license")
        if word == "of" and words[-2:] == ["under", "terms"]:
            del words[-1], spans[-1]
        elif word not in ("the", "a", "an"):
            words.append(word)
            spans.append(match.span())
    return words, spans


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with no entropy coding of literals, so short matches are detectable."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=4,
        window_log=17,
        hash_log=14,
    )
    padded = bytes(256) + dictionary + bytes(16)
    raw_dict = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


def _get_compressed_size(compressor: zstandard.ZstdCompressor, encoded: bytes) -> int:
    # Zero padding makes any block compressible and lets a match extend to the block's last word.
    return len(compressor.compress(encoded + bytes(64)))


class _TemplateMatcher:
    """Matches one template, held as both a compression dictionary and a list of words."""

    def __init__(
        self, template: LicenseTemplate, baseline: zstandard.ZstdCompressor
    ) -> None:
        self.license = template.license
        self.words, _ = _tokenize(template.wording)
        encoded = _encode_words(self.words)
        self.compressor = _build_compressor(encoded)
        self.full_saving = _get_compressed_size(
            baseline, encoded
        ) - _get_compressed_size(self.compressor, encoded)

    def confirm(self, words: list[str], max_difference: float) -> Iterator[dict]:
        """Yield each match of the template in ``words`` that is within ``max_difference``."""
        max_edits = int(max_difference * len(self.words))
        start_words = set(self.words[: max_edits + 1])
        for offset in (i for i, word in enumerate(words) if word in start_words):
            candidate = words[offset : offset + len(self.words) + max_edits]
            if len(set(self.words).difference(candidate)) > max_edits:
                continue
            edits = SequenceMatcher(
                None, self.words, candidate, autojunk=False
            ).get_opcodes()
            matches = [edit for edit in edits if edit[0] == "equal"]
            start, end = matches[0][3], matches[-1][4]
            changes = [edit[1:] for edit in edits if edit[0] != "equal"]
            missing = [word for a, b, _, _ in changes for word in self.words[a:b]]
            added = [
                word
                for _, _, a, b in changes
                for word in candidate[max(a, start) : min(b, end)]
            ]
            # The words replacing a missing prefix or suffix may include a negation such as "not".
            n_prefix = matches[0][1]
            n_suffix = len(self.words) - matches[-1][2]
            replacements = (
                words[: offset + start][::-1][:n_prefix]
                + words[offset + end :][:n_suffix]
            )
            alters_meaning = _DISTINGUISHING_WORDS.intersection(
                missing + added + replacements
            ) or any(word[0].isdigit() for word in missing)
            if len(missing) + len(added) <= max_edits and not alters_meaning:
                yield {
                    "license": self.license,
                    "words": range(offset + start, offset + end),
                    "n_matching": len(self.words) - len(missing),
                    "missing_words": missing,
                    "added_words": added,
                }


class _LicenseScanner:
    """Scans batches of text for licenses. Compressors are created lazily on the executor."""

    def __init__(
        self, templates: list[LicenseTemplate], min_saving: float, max_difference: float
    ) -> None:
        self._templates = templates
        self._min_saving = min_saving
        self._max_difference = max_difference
        self._cues = re.compile(LICENSE_KEYWORD_PATTERN, re.IGNORECASE)
        # Indentation and comment markers can make a notice twice as long as its template.
        gaps = (
            gap for template in templates for gap in self._cues.split(template.wording)
        )
        self._reach = 16 + 2 * max(map(len, gaps), default=0)
        self._overlap = 2 * max(
            (len(template.wording) for template in templates), default=0
        )

    @cached_property
    def _plain(self) -> zstandard.ZstdCompressor:
        return _build_compressor(b"")

    @cached_property
    def _matchers(self) -> list[_TemplateMatcher]:
        return [_TemplateMatcher(template, self._plain) for template in self._templates]

    def __call__(self, texts: pa.Array) -> tuple:
        keyword_mask = pc.match_substring_regex(
            texts, LICENSE_KEYWORD_PATTERN, ignore_case=True
        ).to_pylist()
        findings = [
            self._findings(text.as_py()) if has_keyword else []
            for text, has_keyword in zip(texts, keyword_mask)
        ]
        return [
            sorted({finding["license"] for finding in row}) for row in findings
        ], findings

    def _findings(self, text: str) -> list[dict]:
        confirmed = [
            finding
            for start, end in self._blocks(text)
            for finding in self._scan_block(text[start:end], start)
        ]
        confirmed.sort(
            key=lambda finding: (-finding["n_matching"], len(finding["added_words"]))
        )
        covered, findings = bytearray(len(text)), []
        for finding in confirmed:
            start, end = finding["start"], finding["end"]
            if 1 not in covered[start:end]:
                covered[start:end] = b"\x01" * (end - start)
                findings.append(finding)
        return sorted(findings, key=lambda finding: finding["start"])

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans around keywords, in blocks that overlap by more than any template."""
        keyword_spans = (match.span() for match in self._cues.finditer(text))
        context_spans = [
            (max(0, start - self._reach), end + self._reach)
            for start, end in keyword_spans
        ]
        for span_start, end in merge_spans(context_spans):
            for start in range(span_start, end, _BLOCK_CHARS):
                yield start, min(end, start + _BLOCK_CHARS + self._overlap)

    def _scan_block(self, block: str, offset: int) -> Iterator[dict]:
        words, spans = _tokenize(block)
        encoded = _encode_words(words)
        baseline_size = _get_compressed_size(self._plain, encoded)
        savings = [
            (baseline_size - _get_compressed_size(m.compressor, encoded), m)
            for m in self._matchers
        ]
        for saved_bytes, matcher in sorted(
            savings, key=lambda pair: -pair[0] / pair[1].full_saving
        ):
            if saved_bytes < self._min_saving * matcher.full_saving:
                break
            for finding in matcher.confirm(words, self._max_difference):
                start = spans[finding["words"][0]][0]
                end = spans[finding["words"][-1]][1]
                if _NEGATION_PATTERN.search(
                    block, max(0, start - _NEGATION_WINDOW_CHARS), start
                ):
                    continue
                yield finding | {
                    "start": offset + start,
                    "end": offset + end,
                    "saved_bytes": saved_bytes,
                }
