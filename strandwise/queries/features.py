"""Queries that build shingles, vocabularies and feature vectors from sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    equal_null,
    posexplode,
    size,
)

from strandwise.execution import new_scratch_path, repartition_small_scan
from strandwise.functions.text import (
    STANDARD_RESIDUES,
    shingle_count,
    shingles,
    token_count,
)
from strandwise.functions.vectors import (
    format_counts,
    nonzero_count,
    value_sum,
    vector_fields,
    weighted_sum,
)
from strandwise.jobs.featurize import (
    count_totals,
    featurize_exports,
    featurize_groups,
    featurize_sequences,
    with_stored_totals,
)
from strandwise.operators import vocabulary
from strandwise.operators.coverage import compute_cap_coverage, find_dropped_sequences
from strandwise.operators.sequences import alphabet, count_terms, select_sequences
from strandwise.operators.vectorize import Vectorizer, featurize, hash_shingles
from strandwise.plans.grids import (
    DEFAULT_FEATURES,
    SHINGLE_SIZES,
    VOCABULARY_SIZE,
    FeatureSetting,
)
from strandwise.queries.inputs import (
    for_each_shingle_size,
    read_proteins,
    load_saved_vectorizer,
)
from strandwise.sources.exports import write_exports
from strandwise.sources.feature_sets import read_features
from strandwise.sources.tables import read_table

CAPS = (64, 1024, 16384, VOCABULARY_SIZE)


def featurize_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the featurization job on the archived exports and summarize its six feature sets."""
    exports_dir = new_scratch_path(spark, "exports")
    output_dir = new_scratch_path(spark, "features")
    write_exports(read_table(spark, folder, "export_lines"), exports_dir)
    report = featurize_exports(spark, exports_dir, output_dir, DEFAULT_FEATURES)
    return with_stored_totals(report, output_dir, DEFAULT_FEATURES).drop(
        "attempt", "stored_rows"
    )


def residue_alphabet(spark: SparkSession, folder: str) -> DataFrame:
    """List the characters in the protein sequences to detect unexpected ones before shingling."""
    return alphabet(read_proteins(spark, folder)).withColumnRenamed(
        "sequences", "proteins"
    )


def sequence_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each protein's overlapping 3-shingles in order, delimited by ``|``."""
    shingled_proteins = read_proteins(spark, folder).withColumn(
        "cut", shingles("sequence", 3)
    )
    return shingled_proteins.select(
        "entry",
        token_count("sequence").alias("tokens"),
        size("cut").alias("shingle_count"),
        size(array_distinct("cut")).alias("distinct_shingles"),
        array_join("cut", "|").alias("shingles"),
    )


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a vocabulary per shingle size, including each term's protein count."""
    sequences = read_proteins(spark, folder)
    path = new_scratch_path(spark, "vocabularies")
    terms = for_each_shingle_size(
        spark,
        lambda n: vocabulary.rank_terms(
            count_terms(sequences, shingles("sequence", n))
        ),
    )
    protein_count = col("sequences").alias("proteins")
    terms.select(
        "n_shingles", "term_index", "term", "term_count", protein_count
    ).write.parquet(path)
    return spark.read.parquet(path)


def count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a 5-shingle vocabulary on the proteins and return their count vectors."""
    return _format_vectors(featurize(read_proteins(spark, folder), 5))


def binary_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a 4-shingle vocabulary on the proteins and return their binary vectors."""
    return _format_vectors(featurize(read_proteins(spark, folder), 4, binary=True))


def _format_vectors(vectors: DataFrame) -> DataFrame:
    vector = vector_fields(vectors)
    output_cols = vector["size"].alias("width"), format_counts(vector).alias("features")
    return vectors.select("entry", "entry_name", *output_cols)


def featurize_dense_residues(spark: SparkSession, folder: str) -> DataFrame:
    """Write dense counts of the 20 most frequent residues, few enough features for mixture models.

    Returns one row per stored value, including zeros.
    """
    setting = FeatureSetting(1, dense=True)
    output_dir = new_scratch_path(spark, "features")
    featurize_sequences(
        read_proteins(spark, folder),
        output_dir,
        [setting],
        max_size=len(STANDARD_RESIDUES),
    )
    dense_vectors = read_features(spark, setting.path(output_dir))
    values = posexplode(vector_fields(dense_vectors)["values"]).alias(
        "position", "value"
    )
    return dense_vectors.select("entry", "entry_name", values)


def vectorize_with_saved_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Vectorize proteins with the saved vocabulary and count in- and out-of-vocabulary shingles."""
    vectorizer = load_saved_vectorizer(spark, folder)
    vectors = vectorizer.transform(read_proteins(spark, folder))
    vector = vector_fields(vectors)
    unknown_count = shingle_count("sequence", vectorizer.n) - col("known_shingles")
    return vectors.withColumn("known_shingles", value_sum(vector).cast("int")).select(
        "entry",
        "known_shingles",
        unknown_count.alias("unknown_shingles"),
        format_counts(vector).alias("features"),
    )


def hashed_shingle_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Count 5-shingles using feature hashing, so no protein is dropped by a vocabulary cap."""
    vectors = hash_shingles(
        read_proteins(spark, folder).filter(token_count("sequence") >= 5), 5
    )
    vector = vector_fields(vectors)
    return vectors.select(
        "entry",
        value_sum(vector).cast("int").alias("value_sum"),
        nonzero_count(vector).alias("nonzeros"),
        format_counts(vector).alias("features"),
    )


def dropped_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the proteins dropped during featurization at each shingle size, with the reason."""
    sequences = read_proteins(spark, folder)
    return for_each_shingle_size(
        spark, lambda n: find_dropped_sequences(sequences, Vectorizer.fit(sequences, n))
    )


def featurize_per_organism(spark: SparkSession, folder: str) -> DataFrame:
    """Write and summarize 5-shingle vectors, fitting a separate vocabulary per organism."""
    sequences = read_table(spark, folder, "proteins")
    output_dir = new_scratch_path(spark, "proteomes")
    sequences = sequences.select("entry", "entry_name", "organism", "sequence")
    terms, vectors = featurize_groups(sequences, "organism", 5, output_dir)
    top_terms = terms.filter(col("term_index") == 0).withColumnRenamed(
        "term", "top_term"
    )
    report = sequences.groupBy("organism").agg(count("*").alias("total_rows"))
    for stats in (top_terms, count_totals(vectors, "organism")):
        renamed_stats = stats.withColumnRenamed("organism", "other")
        report = report.join(
            renamed_stats, equal_null("organism", "other"), "left"
        ).drop("other")
    dropped_rows = (col("total_rows") - col("stored_rows")).alias("dropped_rows")
    return report.fillna(0).select(
        "organism",
        "total_rows",
        dropped_rows,
        "width",
        "top_term",
        "nonzeros",
        "value_sum",
        "index_sum",
    )


def featurize_text_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build 5-shingle vectors from text documents and return checksums for each vector."""
    documents = select_sequences(
        read_table(spark, folder, "documents"), "doc_id", "source", "text"
    )
    vectors = featurize(repartition_small_scan(documents), 5)
    vector = vector_fields(vectors)
    return vectors.select(
        col("entry").alias("doc_id"),
        col("entry_name").alias("source"),
        nonzero_count(vector).alias("nonzeros"),
        value_sum(vector).cast("bigint").alias("value_sum"),
        weighted_sum(vector).cast("bigint").alias("weighted_sum"),
    )


def vocabulary_cap_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the coverage of four vocabulary sizes per shingle size to help choose a cap."""
    sequences = read_proteins(spark, folder)
    return for_each_shingle_size(
        spark, lambda n: compute_cap_coverage(sequences, n, CAPS)
    )


def vocabulary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the saved vocabulary with a refitted one to decide whether to rebuild features."""
    current_vocabulary = vocabulary.fit_vocabulary(read_proteins(spark, folder), 3)
    return vocabulary.compare_vocabularies(
        read_table(spark, folder, "saved_vocabulary"), current_vocabulary
    )


def approx_distinct_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct shingles per organism and overall."""
    sequences = read_table(spark, folder, "proteins")
    return vocabulary.estimate_distinct_shingles(sequences, SHINGLE_SIZES, "organism")


def approx_frequent_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent 5-shingles as a cheap preview of the top vocabulary terms."""
    return vocabulary.estimate_frequent_shingles(read_proteins(spark, folder), 5)
