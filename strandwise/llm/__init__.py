"""Prepare text corpora for training language models: score, deduplicate, redact, encode and pack.

Operators take a DataFrame with a ``text`` column. Those that compare documents also need an
integer ``doc_id``. Intermediate tables are written to the folder set in ``spark.checkpoint.dir``.
"""

from strandwise.llm.exact_dedup import exact_duplicates, fold_case_and_space
from strandwise.llm.fingerprints import likeness, with_fingerprints
from strandwise.llm.line_dedup import remove_repeated_lines
from strandwise.llm.near_dedup import NearRule, near_duplicates
from strandwise.llm.packing import pack_documents
from strandwise.llm.passage_dedup import PassageRule, find_passages, remove_passages
from strandwise.llm.quality import QualityModel, fit_quality_model, score_quality
from strandwise.llm.secret_scan import Rule, find_secrets, redact_secrets
from strandwise.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    round_trip_pieces,
)
from strandwise.llm.suffix_dedup import remove_repeated_strings

__all__ = [
    "NearRule",
    "PassageRule",
    "QualityModel",
    "Rule",
    "decode_pieces",
    "encode_pieces",
    "exact_duplicates",
    "find_passages",
    "find_secrets",
    "fit_quality_model",
    "fold_case_and_space",
    "likeness",
    "near_duplicates",
    "pack_documents",
    "redact_secrets",
    "remove_passages",
    "remove_repeated_lines",
    "remove_repeated_strings",
    "round_trip_pieces",
    "score_quality",
    "with_fingerprints",
]
