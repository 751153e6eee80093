"""Detect and redact secrets using a single automaton that scans for all rules in one pass."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strandwise.llm.arrays import flatten_bytes, to_list_array
from strandwise.llm.automata import SEPARATOR, compile_matcher, compile_start_finder
from strandwise.llm.frames import chunked_text_udf, text_or_empty

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule that matches ``pattern`` right after the longest match of prefix ``lead``.

    Matches are leftmost-longest and do not overlap within a rule. The secret is the part after
    the prefix and is reported only if it is at least ``min_length`` bytes long; a shorter match
    still consumes its input. The span covers the secret, or the full match if ``spans_lead`` is set.
    """

    kind: str
    pattern: str
    lead: str = ""
    min_length: int = 1
    spans_lead: bool = False


# Assignments to credential-like names, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        min_length=6,
        spans_lead=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Adds well-known key and token formats, and credentials in HTTP headers and URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=30),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", min_length=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=24),
    Rule("stripe", r"[sr]k_live_[A-Za-z0-9]+", min_length=24),
    Rule("google", r"AIza[\w-]+", min_length=39),
    Rule(
        "bearer", r"[\w.~+/=-]+", lead=r"(?i:authorization: *bearer) +", min_length=16
    ),
    Rule("url_login", r"[\w.%+-]+:[\w.%+!$*=~-]+@", lead="://"),
)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    text_col: str = "text",
    output_col: str = "secrets",
) -> DataFrame:
    """Add a column listing the secret spans (``kind``, ``start``, ``end``) in each full text.

    Offsets are zero-based code point indices, and ``end`` is exclusive. Spans are sorted by start,
    then by the order of ``rules``; spans from different rules may overlap. No shuffle is required.

    Null and empty texts have no spans. Rows are processed independently, so duplicate rows and
    null IDs pass through. An existing ``output_col`` is overwritten. Empty input gives empty output.
    """
    spans_udf = chunked_text_udf(Scanner(rules).spans, SPANS_SCHEMA)
    return documents.withColumn(output_col, spans_udf(text_or_empty(text_col)))


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    text_col: str = "text",
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace the secrets detected by :func:`find_secrets` with ``mask``.

    Overlapping or adjacent spans are merged into one mask. Rule prefixes, such as the name in an
    assignment, are preserved, as are all rows, columns and null texts.
    """
    scanner = Scanner(rules)
    redact_udf = chunked_text_udf(lambda texts: scanner.redact(texts, mask), "string")
    return documents.withColumn(
        text_col, redact_udf(documents[text_col].cast("string"))
    )


class Scanner:
    """Compiled rules: one shared start finder, plus a full matcher and a prefix matcher per rule."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = tuple(rules)
        patterns = [f"(?:{rule.lead})(?:{rule.pattern})" for rule in rules]
        self.starts = compile_start_finder(patterns)
        self.wholes = [compile_matcher(pattern) for pattern in patterns]
        self.leads = [compile_matcher(rule.lead) for rule in rules]

    def _matches(self, data: bytes, leads: bool) -> Iterator[tuple[int, int, int]]:
        """Yield the start byte offset, rule index and end byte offset of each secret."""
        reverse_offsets, rule_masks = self.starts.scan(data[::-1])
        for rule_idx, rule in enumerate(self.rules):
            end = 0
            for start in np.sort(
                len(data) - 1 - reverse_offsets[rule_masks >> rule_idx & 1 > 0]
            ).tolist():
                if start >= end:
                    end = self.wholes[rule_idx].longest_match(data, start)
                    secret_start = self.leads[rule_idx].longest_match(data, start)
                    if end - secret_start >= rule.min_length:
                        yield (
                            start if leads and rule.spans_lead else secret_start
                        ), rule_idx, end

    def spans(self, texts: pa.Array, leads: bool = True) -> pa.Array:
        """Return each text's secret spans in code points. ``leads=False`` excludes all prefixes."""
        data, offsets = flatten_bytes(texts, SEPARATOR)
        matches = np.array(
            sorted(self._matches(data.tobytes(), leads)), np.int64
        ).reshape(-1, 3)
        starts, rule_indices, ends = matches.T
        span_offsets = np.searchsorted(starts, offsets)
        byte_offsets = np.stack(
            [np.repeat(offsets[:-1], np.diff(span_offsets)), starts, ends]
        )
        text_starts, starts, ends = byte_offsets - np.flatnonzero(
            data & 0xC0 == 0x80
        ).searchsorted(byte_offsets)
        kinds = pa.array([rule.kind for rule in self.rules], pa.string()).take(
            rule_indices
        )
        fields = [kinds, starts - text_starts, ends - text_starts]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["kind", "start", "end"]), span_offsets
        )

    def redact(self, texts: pa.Array, mask: str) -> pa.Array:
        """Return the texts with their secrets replaced by ``mask``."""
        redacted = texts.to_pylist()
        for row_idx, spans in enumerate(self.spans(texts, leads=False).to_pylist()):
            text, parts, max_end = redacted[row_idx], [], 0
            for span in spans:
                if span["start"] > max_end or not parts:
                    parts.append(text[max_end : span["start"]])
                max_end = max(max_end, span["end"])
            if parts:
                redacted[row_idx] = mask.join([*parts, text[max_end:]])
        return pa.array(redacted, pa.string())
