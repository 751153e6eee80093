"""Document fingerprints using improved consistent weighted sampling (Ioffe, 2010)."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, length, lit, sequence, substr, zip_with

from strandwise.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    mix64,
    run_offsets,
    split_words,
)
from strandwise.llm.frames import require_positive, chunked_text_udf, text_or_empty

SAMPLE_BYTES = 2
TABLE_BITS = 16
TERM_BATCH_SIZE = 512


def with_fingerprints(
    documents: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    samples: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Add a binary fingerprint of each text's words, weighted by term frequency.

    Two fingerprints match at a given sample with probability sum(min(a, b)) / sum(max(a, b)) over
    the word counts a and b, i.e. the generalised Jaccard similarity. Samples are two bytes, so
    distinct samples collide once in 65,536. Words are split on ASCII whitespace and are
    case-sensitive.

    Each row is processed independently and in full, without a shuffle, so duplicate rows and null
    ids pass through. Null, empty and blank texts share one fingerprint that is dissimilar to all
    others. An existing ``output_col`` is replaced, and empty input produces an empty result.
    """
    require_positive(samples=samples)
    fingerprint_udf = chunked_text_udf(
        WeightedSampler(samples, seed).fingerprints, "binary"
    )
    return documents.withColumn(output_col, fingerprint_udf(text_or_empty(text_col)))


def likeness(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching samples between two fingerprint columns."""

    def match_fraction(a: Column, b: Column) -> Column:
        size = lit(SAMPLE_BYTES)
        positions = sequence(lit(1), length(a), size)
        matches = F.filter(
            positions, lambda pos: substr(a, pos, size) == substr(b, pos, size)
        )
        return F.size(matches) * size / length(a)

    # Inside a lambda, a column name would resolve to a same-named alias in the same select.
    return zip_with(array(first), array(second), match_fraction)[0]


@dataclass
class WeightedSampler:
    """Weighted sampler that looks up variates by term hash, so a term always gets the same ones."""

    samples: int
    seed: int

    @cached_property
    def _variates(self) -> list[np.ndarray]:
        """Lookup tables for r ~ Gamma(2, 1), ln c with c ~ Gamma(2, 1), and beta ~ Uniform(0, 1)."""
        counters = np.arange(5 * ((1 << TABLE_BITS) + self.samples), dtype=np.uint64)
        bits = mix64(
            mix64(counters * GOLDEN_GAMMA)
            + np.uint64(self.seed % (1 << 64))
            + GOLDEN_GAMMA
        )
        uniform = (((bits >> 12) + 0.5) / (1 << 52)).reshape(5, -1)
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        tables = (table.astype(np.float32) for table in (r, np.log(c), uniform[4]))
        return [
            np.lib.stride_tricks.sliding_window_view(table, self.samples)
            for table in tables
        ]

    def draw(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the minimum ln a per sample, given hashed terms and their positive weights.

        The minimum depends only on the selected term and its quantised weight, so it identifies
        that pair.
        """
        min_log_a = np.full(self.samples, np.inf, np.float32)
        table_indices = np.ascontiguousarray(terms, "<u8").view("<u2").reshape(-1, 4)
        log_weights = np.log(weights).astype(np.float32)[:, None]
        for start in range(0, len(terms), TERM_BATCH_SIZE):
            batch = slice(start, start + TERM_BATCH_SIZE)
            r, log_a, beta = (
                table[table_indices[batch, i]] for i, table in enumerate(self._variates)
            )
            log_z = log_weights[batch] / r
            log_z += beta
            np.floor(log_z, out=log_z)
            log_z -= beta
            log_z += 1
            log_z *= r
            log_a -= log_z
            np.minimum(min_log_a, log_a.min(axis=0), out=min_log_a)
        return min_log_a

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Compute the fingerprint of each text."""
        words = split_words(texts)
        minima = np.empty((len(texts), self.samples), np.float32)
        for row, (start, stop) in enumerate(pairwise(words.offsets.tolist())):
            hashes = np.sort(words.hashes[start:stop])
            runs = run_offsets(hashes)
            minima[row] = self.draw(hashes[runs[:-1]], runs[1:] - runs[:-1])
        sample_hashes = mix64(minima.view(np.uint32).ravel().astype(np.uint64)).astype(
            "<u2"
        )
        return to_binary_array(sample_hashes, np.arange(len(texts) + 1) * self.samples)
