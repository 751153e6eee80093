"""Command-line interface for running jobs directly or through ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from strandwise.errors import StrandwiseError
from strandwise.functions.settings import BISECTING, DISTANCES, KMEANS, MODELS
from strandwise.jobs.end_to_end import choose_cluster_count
from strandwise.jobs.experiment import run_experiment
from strandwise.jobs.featurize import evenly_read_exports, featurize_exports
from strandwise.jobs.summary import summarize_results
from strandwise.operators.mixtures import MAX_MIXTURE_WIDTH
from strandwise.operators.scaling import MAX_DENSE_WIDTH
from strandwise.plans import grids
from strandwise.session import build_session
from strandwise.streaming.ingest import ingest_exports, ingest_report
from strandwise.streaming.replay import BATCH_BYTES

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments, run the job, and print its report."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("strandwise").setLevel(logging.INFO)
    try:
        report_df = options.run(
            spark or build_session(f"strandwise {options.job}"), options
        )
    except StrandwiseError as error:
        parser.error(str(error))
    report_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _featurize(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn tab-separated sequence exports into stored sets of shingle vectors."""
    return featurize_exports(
        spark,
        options.exports,
        options.output,
        _feature_grid(options),
        max_size=options.vocabulary_size,
        max_dense_width=options.max_dense_width,
        resume=options.resume,
    )


def _cluster(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fit and score a grid of models on stored feature sets, and store the results."""
    features = _feature_grid(options)
    run = run_experiment(
        spark,
        options.data,
        grids.TrialGrid(
            features, options.distances, options.ks, options.models, options.seed
        ),
        results_folder=options.results,
        progress_folder=options.progress,
        max_mixture_width=options.max_mixture_width,
    )
    return run.trials.groupBy(lit(run.results_path).alias("results"), "status").count()


def _summarize(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rank stored results, export them as CSV, and show each run's five best trials."""
    ranked_df = summarize_results(spark, options.results, options.export)
    return ranked_df.filter(col("trial_rank") <= 5).orderBy("run_id", "trial_rank")


def _choose_k(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run all three stages with cosine k-means on count vectors, and mark the k to choose."""
    sequences_df = evenly_read_exports(spark, options.exports)
    scores_df = choose_cluster_count(
        sequences_df, options.output, options.shingles, options.ks
    )
    return scores_df.orderBy("n_shingles", "k")


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load each export that appears in a folder exactly once."""
    paths = options.inbox, options.output
    ingest_exports(spark, *paths, options.every, options.batch_bytes).awaitTermination()
    return ingest_report(spark, options.output)


def _feature_grid(options: argparse.Namespace) -> tuple[grids.FeatureSetting, ...]:
    binary_flags = [weighting == "binary" for weighting in options.weightings]
    dense_flags = [storage == "dense" for storage in options.storage]
    return grids.feature_grid(options.shingles, binary_flags, dense_flags)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "strandwise", description="Cluster sequences by shingles."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_subcommand(name: str, handler, *path_args: str) -> argparse.ArgumentParser:
        job = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job.set_defaults(run=handler)
        for path_arg in path_args:
            job.add_argument(path_arg)
        return job

    featurize = add_subcommand("featurize", _featurize, "exports", "output")
    cluster = add_subcommand("cluster", _cluster, "data")
    add_subcommand("summarize", _summarize, "results", "export")
    choose_k = add_subcommand("choose-k", _choose_k, "exports", "output")
    ingest = add_subcommand("ingest", _ingest, "inbox", "output")

    for job in (featurize, cluster, choose_k):
        job.add_argument("--shingles", nargs="+", type=int, default=grids.SHINGLE_SIZES)
    for job in (featurize, cluster):
        weightings = ["binary", "count"]
        job.add_argument(
            "--weightings", nargs="+", choices=weightings, default=weightings
        )
        job.add_argument(
            "--storage", nargs="+", choices=["sparse", "dense"], default=["sparse"]
        )
    for job in (cluster, choose_k):
        job.add_argument("--ks", nargs="+", type=int, default=grids.CLUSTER_COUNTS)

    featurize.add_argument("--vocabulary-size", type=int, default=grids.VOCABULARY_SIZE)
    featurize.add_argument("--max-dense-width", type=int, default=MAX_DENSE_WIDTH)
    featurize.add_argument(
        "--resume", action="store_true", help="keep what the last run finished"
    )
    cluster.add_argument("--distances", nargs="+", choices=DISTANCES, default=DISTANCES)
    cluster.add_argument(
        "--models", nargs="+", choices=MODELS, default=[KMEANS, BISECTING]
    )
    cluster.add_argument("--seed", type=int, default=grids.SEED)
    cluster.add_argument("--max-mixture-width", type=int, default=MAX_MIXTURE_WIDTH)
    cluster.add_argument(
        "--results", help="folder for the results; by default the data folder"
    )
    cluster.add_argument(
        "--progress", help="folder for finished trials, to restart from"
    )
    ingest.add_argument(
        "--every", help='keep watching at this interval, such as "1 minute"'
    )
    ingest.add_argument("--batch-bytes", type=int, default=BATCH_BYTES)
    return parser
