"""Command-line interface. Run with `python -m marketloom <command>` or through spark-submit."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom import settings
from marketloom.models import answering, line_ranker, sentences
from marketloom.models.lstm import Network
from marketloom.models.scoring import saved_network
from marketloom.models.training import Training
from marketloom.operators.embeddings import word_vector_encoder
from marketloom.operators.folds import WalkForwardConfig
from marketloom.operators.resolution import Resolver, resolve_by_rule
from marketloom.plans import (
    backtest,
    compaction,
    datasets,
    evaluation,
    factors,
    fundamentals,
    index_history,
    landing,
    modelling,
    prices,
    refresh,
    resolvers,
    retraining,
    technicals,
    walk_forward,
    wordings,
)
from marketloom.plans.audit import report_audit
from marketloom.session import get_session
from marketloom.settings import Period
from marketloom.sources.inputs import Inputs
from marketloom.sources.tables import BY_DAY, BY_MONTH, BY_YEAR, Store
from marketloom.sources.ticker_list import read_ticker_file, read_ticker_list
from marketloom.streaming import bars, feed, filings, indicators, scores

Arguments = argparse.Namespace

_QUERY_MODULES = (
    *(
        prices,
        landing,
        technicals,
        fundamentals,
        resolvers,
        datasets,
        modelling,
        backtest,
        walk_forward,
        evaluation,
    ),
    *(
        refresh,
        factors,
        compaction,
        index_history,
        retraining,
        wordings,
        bars,
        indicators,
        filings,
        scores,
    ),
)

_PERIODS = {"day": BY_DAY, "month": BY_MONTH, "year": BY_YEAR}

# Each factory takes the store, the static tables, the partition period and the number of buckets.
_LIVE_JOBS: dict[str, Callable[[Store, Inputs, str, int], feed.LiveJob]] = {
    "bars": lambda store, *_: bars.LiveBars(store),
    "quote-files": lambda store, _, __, buckets: bars.LiveQuoteFiles(store, buckets),
    "coverage": lambda store, inputs, _, buckets: bars.LiveCoverage(
        store, inputs["constituents"], buckets=buckets
    ),
    "rolling-indicators": lambda store, *_: indicators.LiveRollingIndicators(store),
    "recursive-indicators": lambda store, *_: indicators.LiveRecursiveIndicators(store),
    "fundamentals": lambda store, inputs, _, buckets: filings.LiveFundamentals(
        store, fundamentals.build_line_matcher(inputs), buckets
    ),
    "top-picks": lambda store, _, period, __: scores.LiveTopPicks(store, period),
    "accuracy": lambda store, inputs, *_: scores.LiveAccuracy(
        store, evaluation.build_labelled_bars(inputs)
    ),
}


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first two parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _run_prices(spark: SparkSession, args: Arguments) -> None:
    """Screen the constituents and write their bars, the accepted ticker list and the benchmarks."""
    prices.ingest_prices(
        spark,
        args.data,
        args.store,
        Period(args.start, args.end),
        args.missing_day_limit,
    )


def _run_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write bars and the accepted ticker list from CSV and JSON quote files, quarantining malformed records."""
    constituents = Inputs(spark, args.data)["constituents"]
    period = Period(args.start, args.end)
    return prices.ingest_quote_feed(
        args.files,
        constituents,
        Store(spark, args.store),
        period,
        args.missing_day_limit,
    )


def _run_fundamentals(spark: SparkSession, args: Arguments) -> None:
    """Write ten fundamental metrics for every accepted ticker and calendar day."""
    store = Store(spark, args.store)
    tickers = (
        read_ticker_file(spark, args.tickers)
        if args.tickers
        else read_ticker_list(store)
    )
    period = Period(args.start, args.end)
    models = {"resolver": _get_resolver(store, args)}
    if args.sentence_model:
        models["encoder"] = sentences.sentence_encoder(
            sentences.onnx_model(args.sentence_model)
        )
    elif args.learnt_encoder:
        models["encoder"] = wordings.learnt_encoder(store)
        models["heading_encoder"] = word_vector_encoder(
            Inputs(spark, args.data)["word_vectors"]
        )
    backfill = not args.point_in_time
    fundamentals.daily_fundamentals(
        spark, args.data, args.store, tickers, period, args.since, backfill, **models
    )


def _run_indicators(spark: SparkSession, args: Arguments) -> None:
    """Compute the indicator table from the stored prices."""
    technicals.store_indicators(Store(spark, args.store), args.rate_periods)


def _run_datasets(spark: SparkSession, args: Arguments) -> None:
    """Split the stored indicator table into scaled, labelled folds for one year."""
    datasets.build_datasets(Store(spark, args.store), _build_walk_forward_config(args))


def _run_train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a network on each stored fold."""
    store = Store(spark, args.store)
    history = modelling.train_folds(
        store, args.year, _get_folds(store, args), _build_training_config(args)
    )
    return history.orderBy("fold", "epoch", "split")


def _run_retrain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a network on the latest stored indicators, or resume an interrupted run."""
    store = Store(spark, args.store)
    study = retraining.retrain(store, _build_training_config(args))
    history = modelling.history_table(store, study).read().orderBy("epoch", "split")
    print(f"To score with this network, pass: --retrained {study}")
    return history


def _run_evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score the stored test rows with saved networks and evaluate the daily top picks."""
    store = Store(spark, args.store)
    folds = _get_folds(store, args)
    weights = _load_weights(store, args)
    return backtest.evaluate_folds(
        store, args.year, folds, weights, saved_network(weights), args.top
    ).orderBy("fold")


def _run_portfolios(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a daily backtest of portfolios of the top-scoring tickers over the stored folds."""
    store = Store(spark, args.store)
    folds = _get_folds(store, args)
    weights = _load_weights(store, args)
    daily_results = backtest.backtest_folds(
        store, args.year, folds, weights, saved_network(weights), args.sizes
    )
    return daily_results.orderBy("k", "date")


def _run_signals(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank the current tickers for the next trading day with the latest saved network."""
    store = Store(spark, args.store)
    weights = (
        modelling.trained_weights(store, args.retrained)
        if args.retrained
        else _load_weights(store, args)
    )
    return backtest.rank_tickers(
        store, args.retrained or args.year, weights, saved_network(weights)
    ).orderBy("place")


def _run_merge(spark: SparkSession, args: Arguments) -> None:
    """Merge quote files landed since the last run into the stored bars and report rejected records."""
    store = Store(spark, args.store)
    landing.merge_landed(Inputs(spark, args.data), store)
    report_audit(store)


def _run_append(spark: SparkSession, args: Arguments) -> None:
    """Append a folder's daily quotes to the bar store as one batch."""
    compaction.DeliveredBars(Store(spark, args.store)).append(
        Inputs(spark, args.data)["daily_quotes"], args.batch
    )


def _run_compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the bar store and list the obsolete folders that a retention job can delete."""
    bar_store = compaction.DeliveredBars(Store(spark, args.store))
    bar_store.compact()
    print(*bar_store.unused_folders(), sep="\n")


def _run_ticker(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show one ticker's latest bars from the bar store."""
    history = compaction.DeliveredBars(Store(spark, args.store)).read_ticker(
        args.symbol
    )
    return history.orderBy(history.date.desc())


def _run_refresh(spark: SparkSession, args: Arguments) -> None:
    """Update the stored indicators with landed quote files and newly added tickers."""
    inputs = Inputs(spark, args.data)
    requested_tickers = (
        read_ticker_file(spark, args.tickers).distinct() if args.tickers else None
    )
    tickers = (
        None
        if requested_tickers is None
        else requested_tickers.join(inputs["constituents"], "ticker", "left")
    )
    refresh.refresh_indicators(inputs, Store(spark, args.store), args.end, tickers)


def _run_daily(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest landed quote files, refresh the indicators and rank the tickers for each new day."""
    period = Period(args.start, args.end)
    signals = refresh.daily_signal_run(
        spark, args.data, args.store, period, args.year, retrained=args.retrained
    )
    return signals.orderBy(signals.as_of.desc(), "place")


def _run_walk_forward(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the pipeline from raw quotes to out-of-sample results, skipping completed stages."""
    period = Period(args.start, args.end)
    inputs = Inputs(spark, args.data)
    store = Store(spark, args.store)
    results = walk_forward.run_study(
        inputs,
        store,
        _build_walk_forward_config(args),
        _build_training_config(args),
        period,
        args.missing_day_limit,
    )
    return results.orderBy("fold")


def _run_follow(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates a table from Parquet files in a landing folder."""
    store = Store(spark, args.store)
    job = _LIVE_JOBS[args.job](
        store, Inputs(spark, args.data), _PERIODS[args.period], args.buckets
    )
    checkpoint_dir = store.folder / f"progress/{args.job}"
    feed.run_stream(
        spark, job, args.landing, checkpoint_dir.path, args.files_per_batch, args.every
    )


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a named query on the input tables, and show its first rows or write the full result."""
    query = named_queries()[args.name]
    accepts_out_dir = "out_dir" in inspect.signature(query).parameters
    result = (
        query(spark, args.data, out_dir=args.store)
        if accepts_out_dir
        else query(spark, args.data)
    )
    return result.write.parquet(args.output) if args.output else result


def _get_resolver(store: Store, args: Arguments) -> Resolver:
    if args.language_model:
        return answering.model_resolver(
            pkgutil.resolve_name(args.language_model), store
        )
    if args.reply_log:
        return answering.logged_resolver(
            Inputs(store.spark, args.data)["model_replies"]
        )
    return (
        line_ranker.ranker_resolver(line_ranker.load_ranker(store))
        if args.ranker
        else resolve_by_rule
    )


def _build_walk_forward_config(args: Arguments) -> WalkForwardConfig:
    return WalkForwardConfig(
        args.year, args.train_dates, args.validation_dates, args.test_dates
    )


def _build_training_config(args: Arguments) -> Training:
    network = Network(units=args.units, dense_units=args.dense_units)
    return Training(
        network,
        args.epochs,
        workers=args.workers,
        batches_per_round=args.batches_per_round,
        seed=args.seed,
    )


def _get_folds(store: Store, args: Arguments) -> list[int]:
    stored_folds = datasets.list_stored_folds(store, args.year)
    if not stored_folds:
        raise SystemExit(
            f"{store.path} has no folds for {args.year}; run the datasets command first"
        )
    if unknown_folds := set(args.folds or []) - set(stored_folds):
        raise SystemExit(
            f"{args.year} has the folds {stored_folds}, but not {sorted(unknown_folds)}"
        )
    return args.folds or stored_folds


def _load_weights(store: Store, args: Arguments) -> DataFrame:
    if args.weights_from:
        return Inputs(store.spark, args.weights_from)["model_weights"]
    return modelling.trained_weights(store, args.year)


def _add_period_args(parser: argparse.ArgumentParser, default: Period) -> None:
    parser.add_argument(
        "--start", type=date.fromisoformat, default=default.start, help="first day"
    )
    parser.add_argument(
        "--end", type=date.fromisoformat, default=default.end, help="last day"
    )


def _add_training_args(parser: argparse.ArgumentParser) -> None:
    default = Training()
    parser.add_argument(
        "--units", type=int, default=default.network.units, help="LSTM units"
    )
    parser.add_argument(
        "--dense-units",
        type=int,
        default=default.network.dense_units,
        help="ReLU units",
    )
    parser.add_argument(
        "--epochs", type=int, default=default.epochs, help="most epochs per fold"
    )
    parser.add_argument(
        "--workers",
        type=int,
        default=default.workers,
        help="tasks that train a fold side by side",
    )
    parser.add_argument(
        "--batches-per-round",
        type=int,
        default=default.batches_per_round,
        help="between averagings",
    )
    parser.add_argument(
        "--seed",
        type=int,
        default=default.seed,
        help="for initial weights, shuffling and dropout",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketloom", description="Equity time-series analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser

    price = add_command("prices", _run_prices)
    fundamental = add_command("fundamentals", _run_fundamentals)
    indicator = add_command("indicators", _run_indicators)
    dataset = add_command("datasets", _run_datasets)
    train = add_command("train", _run_train)
    evaluate = add_command("evaluate", _run_evaluate)
    signals = add_command("signals", _run_signals)
    study = add_command("walk-forward", _run_walk_forward)
    follow = add_command("follow", _run_follow)
    query = add_command("query", _run_query)
    text_feed = add_command("feed", _run_feed)
    portfolios = add_command("portfolios", _run_portfolios)
    update = add_command("refresh", _run_refresh)
    daily = add_command("daily", _run_daily)
    merge = add_command("merge", _run_merge)
    retrain = add_command("retrain", _run_retrain)
    append = add_command("append", _run_append)
    ticker = add_command("ticker", _run_ticker)
    add_command("compact", _run_compact)

    for subparser in (
        price,
        fundamental,
        study,
        query,
        text_feed,
        update,
        daily,
        merge,
        append,
    ):
        subparser.add_argument(
            "--data", required=True, help="folder of delivered tables"
        )
    for subparser in set(subparsers.choices.values()) - {query}:
        subparser.add_argument(
            "--store", required=True, help="folder in which the jobs keep their tables"
        )
    for subparser in (price, study, text_feed):
        _add_period_args(subparser, settings.PRICE_HISTORY)
        subparser.add_argument(
            "--missing-day-limit",
            type=int,
            default=settings.MISSING_DAY_LIMIT,
            help="missing weekdays that reject",
        )
    for subparser in (dataset, train, evaluate, signals, study, portfolios, daily):
        subparser.add_argument(
            "--year", type=int, default=settings.TEST_YEAR, help="year to test on"
        )
    for subparser in (dataset, study):
        for split in ("train", "validation", "test"):
            subparser.add_argument(
                f"--{split}-dates",
                type=int,
                default=getattr(WalkForwardConfig, split),
                help="per fold",
            )
    for subparser in (train, evaluate, portfolios):
        subparser.add_argument(
            "--folds", type=int, nargs="+", help="fold numbers, if not all"
        )
    for subparser in (evaluate, signals, portfolios):
        subparser.add_argument(
            "--weights-from",
            help="folder with a model_weights table, if not the trained ones",
        )
    for subparser in (train, study, retrain):
        _add_training_args(subparser)
    for subparser in (signals, daily):
        subparser.add_argument(
            "--retrained",
            metavar="STUDY",
            help="use the network that `retrain` stored by this name",
        )
    append.add_argument(
        "--batch",
        type=int,
        help="the batch's number from 1, so that a repeated call adds nothing",
    )
    ticker.add_argument("symbol", help="the ticker, exactly as it is quoted")
    evaluate.add_argument("--top", type=int, default=1, help="tickers picked each day")
    portfolios.add_argument(
        "--sizes",
        type=int,
        nargs="+",
        default=[1, 3, 10],
        help="tickers in each portfolio",
    )
    text_feed.add_argument(
        "--files",
        required=True,
        help="folder of files or folders named *.csv or *.json",
    )
    update.add_argument(
        "--end",
        type=date.fromisoformat,
        default=settings.LANDING_CUTOFF_DATE,
        help="last day",
    )
    update.add_argument(
        "--tickers", help="JSON list of the tickers to hold, if not all constituents"
    )
    _add_period_args(
        daily, Period(settings.PRICE_HISTORY.end, settings.LANDING_CUTOFF_DATE)
    )
    indicator.add_argument(
        "--rate-periods",
        type=int,
        default=1,
        help="252 makes the annual risk-free rate daily",
    )

    _add_period_args(fundamental, settings.FUNDAMENTALS_PERIOD)
    fundamental.add_argument(
        "--since",
        type=date.fromisoformat,
        default=settings.FILINGS_START_DATE,
        help="oldest filing",
    )
    fundamental.add_argument(
        "--tickers", help="file with a JSON list of tickers, if not the accepted ones"
    )
    fundamental.add_argument(
        "--point-in-time",
        action="store_true",
        help="never fill a day from a later filing",
    )
    encoder_group = fundamental.add_mutually_exclusive_group()
    encoder_group.add_argument(
        "--sentence-model",
        help="folder with model.onnx and tokenizer.json, to match lines with",
    )
    encoder_group.add_argument(
        "--learnt-encoder",
        action="store_true",
        help="match lines with the store's learnt encoder",
    )
    resolver_group = fundamental.add_mutually_exclusive_group()
    resolver_group.add_argument(
        "--language-model",
        metavar="MODULE:NAME",
        help="a LanguageModel that chooses the lines",
    )
    resolver_group.add_argument(
        "--reply-log",
        action="store_true",
        help="choose the lines by the delivered model_replies",
    )
    resolver_group.add_argument(
        "--ranker",
        action="store_true",
        help="choose the lines with the store's learnt ranker",
    )

    follow.add_argument("job", choices=_LIVE_JOBS)
    follow.add_argument(
        "--landing", required=True, help="folder in which the files land"
    )
    follow.add_argument(
        "--data", default=".", help="folder of the static tables that some jobs need"
    )
    follow.add_argument(
        "--period",
        choices=_PERIODS,
        default="month",
        help="parts of a new table of picks",
    )
    follow.add_argument(
        "--buckets", type=int, default=64, help="hash buckets of a new table's tickers"
    )
    follow.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )
    follow.add_argument(
        "--files-per-batch", type=int, default=1000, help="most files in one batch"
    )

    summaries = (
        f"  {name}\n      {inspect.getdoc(func).splitlines()[0]}"
        for name, func in named_queries().items()
    )
    query.epilog, query.formatter_class = (
        "\n".join(["queries:", *summaries]),
        argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "--store", help="folder for the tables and models that the query stores, if any"
    )
    query.add_argument("--output", help="new folder for the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("marketloom").setLevel(logging.INFO)
    result = args.run(get_session(), args)
    if result is not None:
        result.show(50)
