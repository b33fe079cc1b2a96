"""The command line: train or score from a config, run a ready-made query, or follow a folder."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from assayfold.jobs.score import run_scoring
from assayfold.jobs.train import run_training
from assayfold.operators.scoring import Ensemble
from assayfold.plans.catalog import discover_queries
from assayfold.session import build_session
from assayfold.sources.configs import Config, ScoreConfig, TrainConfig, parse_config
from assayfold.sources.files import SharedPath
from assayfold.sources.manifests import FileRegistry
from assayfold.streaming.intake import AssayIntake, MedianStream, UploadInbox
from assayfold.streaming.monitoring import EpochMetricsStream, FoldProgressStream
from assayfold.streaming.scoring import CandidateScorer, FoldCombiner

STREAMS = {
    "medians": MedianStream,
    "intake": AssayIntake,
    "uploads": UploadInbox,
    "progress": FoldProgressStream,
    "metrics": EpochMetricsStream,
    "combine": FoldCombiner,
    "score": CandidateScorer,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("assayfold").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"assayfold: {error}") from error


def _run_train(spark: SparkSession, options: argparse.Namespace) -> None:
    vocab_df = spark.read.parquet(options.vocab) if options.vocab else None
    release = run_training(
        spark, _load_config(spark, options.config, TrainConfig), vocab_df
    )
    release.fold_report.drop("epoch_scores").show()
    print(release.manifest_path)


def _run_score(spark: SparkSession, options: argparse.Namespace) -> None:
    print(run_scoring(spark, _load_config(spark, options.config, ScoreConfig)).path)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = discover_queries()[options.name](spark, options.data)
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    stream_cls = STREAMS[options.name]
    if stream_cls is not CandidateScorer:
        job = stream_cls(spark, options.out)
    elif options.manifest:
        job = stream_cls(
            spark, options.out, Ensemble.load(FileRegistry(spark), options.manifest)
        )
    else:
        raise ValueError("the score stream needs --manifest")
    if options.once:
        job.catch_up(options.inbox)
    else:
        job.start(options.inbox, processingTime=options.every).awaitTermination()


def _load_config(spark: SparkSession, path: str, config_cls: type[Config]) -> Config:
    return parse_config(SharedPath(spark, path).read_text(), config_cls)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="assayfold", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    train = subparsers.add_parser(
        "train", help="cross-validate fold models on an assay CSV"
    )
    train.add_argument("--config", required=True)
    train.add_argument(
        "--vocab", help="Parquet table of token and token_id; learnt if omitted"
    )
    train.set_defaults(run=_run_train)

    score = subparsers.add_parser(
        "score", help="write a submission for a candidate CSV"
    )
    score.add_argument("--config", required=True)
    score.set_defaults(run=_run_score)

    query = subparsers.add_parser(
        "query", help="run a ready-made query over the standard tables"
    )
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query.add_argument("--data", required=True, help="folder of the Parquet tables")
    query.add_argument(
        "--out", help="new Parquet folder for the result; shown if omitted"
    )
    query.set_defaults(run=_run_query)

    stream = subparsers.add_parser(
        "stream", help="follow a folder of arriving Parquet files"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--inbox", required=True)
    stream.add_argument(
        "--out", required=True, help="folder for the results and the progress"
    )
    stream.add_argument("--manifest", help="the ensemble of the score stream")
    stream.add_argument(
        "--every", default="1 minute", help="the time between two batches"
    )
    stream.add_argument(
        "--once", action="store_true", help="stop when no files are left"
    )
    stream.set_defaults(run=_run_stream)
    return parser
