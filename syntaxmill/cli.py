"""The command line: `python -m syntaxmill COMMAND`. Cluster settings come from `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from syntaxmill.functions.render import Style
from syntaxmill.model import DependencyRules, Grammar
from syntaxmill.operators.analysis import Analyzer
from syntaxmill.operators.dispatch import waiting_jobs
from syntaxmill.operators.tasks import expand_manifests
from syntaxmill.plans import annotate, downloads, publishing, results, service, training
from syntaxmill.queries import corpus, jobs, logs, models, streams, trees
from syntaxmill.queries.inputs import read_valid_trees, read_web_documents
from syntaxmill.scratch import stage, staging_scope
from syntaxmill.session import session_builder
from syntaxmill.sources import conll, inbox
from syntaxmill.sources.document_index import DocumentIndex
from syntaxmill.sources.fetch import FetchPolicy
from syntaxmill.sources.manifests import read_manifest_files, read_manifest_pieces
from syntaxmill.sources.pacing import Pacing
from syntaxmill.sources.recording import Recording
from syntaxmill.sources.tables import read_table, stream_table, write_table
from syntaxmill.sources.versions import Versions
from syntaxmill.streaming import coordinator, monitoring, runner, worker
from syntaxmill.streaming.grammar import GrammarUpdater
from syntaxmill.streaming.service import QueueWorker, Service
from syntaxmill.streaming.task_queue import TASKS_PER_BATCH, TaskQueue

QUERIES = {
    name: function
    for module in (jobs, corpus, trees, models, logs, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
# The tables that each streaming job follows.
STREAMS = {
    "intake": ["job_messages"],
    "analysis": ["task_messages"],
    "completion": ["task_attempts", "manifests"],
    "status-counts": ["worker_messages"],
    "durations": ["worker_messages"],
    "trees": ["web_texts"],
    "grammar": ["treebank"],
}

Arguments = argparse.Namespace


def _load_manifests(
    spark: SparkSession, args: Arguments, read_files: Callable = read_manifest_pieces
) -> DataFrame:
    if args.text_manifests:
        return read_files(spark, args.input)
    return read_table(spark, args.input, "manifests")


def _build_network_policy(spark: SparkSession, args: Arguments) -> downloads.Network:
    is_paced = not args.replay if args.paced is None else args.paced
    pacing = Pacing(args.interval_ms, tuple(args.pauses_ms), args.max_rest_ms)
    policy = FetchPolicy(
        tuple(args.schemes.split(",")),
        args.max_seconds,
        args.max_bytes,
        max_redirects=args.max_redirects,
        check_length=args.check_length,
        pacing=pacing if is_paced else None,
    )
    if args.replay:
        return Recording(read_table(spark, args.replay, "http_answers"), policy)
    return policy


def _build_document_lookup(
    spark: SparkSession, args: Arguments
) -> runner.DocumentLookup:
    if args.index:
        return partial(DocumentIndex.open, spark, args.index)
    if args.fetched:
        return lambda: Versions(spark, args.fetched).open().table("web_texts")
    if args.fetch or args.replay:
        network = _build_network_policy(spark, args)
        return lambda: network
    return partial(read_table, spark, args.input, "web_texts")


def _load_analyzer(spark: SparkSession, args: Arguments) -> Analyzer:
    return Analyzer.load(spark, args.model, args.style)


def run(spark: SparkSession, args: Arguments) -> None:
    """Run every manifest and write one HTML report per job."""
    manifests = _load_manifests(spark, args)
    documents = _build_document_lookup(spark, args)()
    service.run_jobs(
        manifests, documents, _load_analyzer(spark, args), args.output, args.n
    )


def resume(spark: SparkSession, args: Arguments) -> None:
    """Finish the jobs that the table task_attempts leaves incomplete."""
    manifests = _load_manifests(spark, args)
    attempts = read_table(spark, args.input, "task_attempts")
    analyzer = _load_analyzer(spark, args)
    service.resume_jobs(
        manifests,
        attempts,
        _build_document_lookup(spark, args)(),
        analyzer,
        args.output,
    )


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the reports of the jobs that the table task_attempts completes as a new version."""
    attempts = read_table(spark, args.input, "task_attempts")
    parts = results.merge_complete_jobs(_load_manifests(spark, args), attempts)
    publishing.publish_reports(parts, args.output)


def versions(spark: SparkSession, args: Arguments) -> None:
    """List the current, superseded and abandoned folders of OUTPUT, or restore a version."""
    history = Versions(spark, args.output)
    current = history.restore(args.restore) if args.restore else history.open()
    print("current", current.number, current.folder, sep="\t")
    for version in history.superseded():
        print("superseded", version.number, version.folder, sep="\t")
    for folder in history.abandoned_folders():
        print("abandoned", "-", folder, sep="\t")


def fetch(spark: SparkSession, args: Arguments) -> None:
    """Download every URL of the manifests, with a log of the tries; later use --fetched OUTPUT."""
    urls = expand_manifests(_load_manifests(spark, args))
    downloads.publish_downloads(urls, _build_network_policy(spark, args), args.output)


def index_documents(spark: SparkSession, args: Arguments) -> None:
    """Lay out the table web_texts for lookups by URL; later use --index OUTPUT."""
    DocumentIndex.build(read_table(spark, args.input, "web_texts"), args.output)


def submit(spark: SparkSession, args: Arguments) -> None:
    """Put manifests in the inbox OUTPUT and announce them."""
    inbox.submit(
        stage(_load_manifests(spark, args, read_manifest_files)), args.output, args.n
    )
    if args.terminate:
        inbox.request_termination(spark, args.output)


def drain(spark: SparkSession, args: Arguments) -> None:
    """Run the unfinished jobs of the inbox INPUT, up to its next terminate message, and end."""
    manifests = partial(inbox.Inbox, args.input)
    job = coordinator.Drain(
        manifests,
        _build_document_lookup(spark, args),
        _load_analyzer(spark, args),
        args.output,
    )
    job.run(
        stream_table(spark, args.input, "job_messages"), obey_terminate=not args.restart
    )


def serve(spark: SparkSession, args: Arguments) -> None:
    """Keep turning the jobs of the inbox INPUT into reports, until a terminate message."""
    manifests = partial(inbox.Inbox, args.input)
    documents = _build_document_lookup(spark, args)
    analyzer = _load_analyzer(spark, args)
    job = Service(manifests, documents, analyzer, args.output, args.tasks_per_batch)
    job.run(
        stream_table(spark, args.input, "job_messages"), poll_seconds=args.poll_seconds
    )


def dispatch(spark: SparkSession, args: Arguments) -> None:
    """Write the tasks of all announced jobs, by turns, to the new queue OUTPUT."""
    queue = TaskQueue(spark, args.output, args.tasks_per_batch)
    if queue.n_groups:
        raise FileExistsError(f"{args.output} holds a queue already")
    inputs = (
        read_table(spark, args.input, name) for name in ("job_messages", "manifests")
    )
    queue.add(stage(waiting_jobs(*inputs)))


def work(spark: SparkSession, args: Arguments) -> None:
    """Work off a queue batch by batch, and deliver each job with the batch of its last task."""
    queue = TaskQueue(spark, args.queue)
    QueueWorker(
        queue,
        _build_document_lookup(spark, args),
        _load_analyzer(spark, args),
        args.output,
    ).work_off()


def follow(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that arrive in its table."""
    manifests = partial(inbox.Inbox, args.input)
    documents = _build_document_lookup(spark, args)
    output = args.output
    job = {
        "intake": lambda: coordinator.JobIntake(spark, manifests, output),
        "analysis": lambda: worker.TaskAnalysis(
            documents, _load_analyzer(spark, args), output
        ),
        "completion": lambda: coordinator.JobCompletion(spark, output, args.style),
        "status-counts": lambda: monitoring.StatusCounts(spark, output),
        "durations": lambda: monitoring.TaskDurations(spark, output),
        "trees": lambda: worker.TreeStore(Grammar.load(spark, args.model), output),
        "grammar": lambda: GrammarUpdater(spark, output),
    }[args.job]()
    writer = job.follow(
        *(stream_table(spark, args.input, name) for name in STREAMS[args.job])
    )
    if args.every:
        runner.start(writer.trigger(processingTime=args.every)).awaitTermination()
    else:
        runner.process_available(writer)


def annotate_corpus(spark: SparkSession, args: Arguments) -> None:
    """Store the units, trees, tags and dependencies of the table web_texts."""
    model = Grammar.load(spark, args.model), DependencyRules.load(spark, args.model)
    annotate.annotate_corpus(
        read_table(spark, args.input, "web_texts"), *model, args.output
    )


def refresh_corpus(spark: SparkSession, args: Arguments) -> None:
    """Download the URLs of web_texts again, and update what annotate-corpus wrote to OUTPUT."""
    model = Grammar.load(spark, args.model), DependencyRules.load(spark, args.model)
    urls = read_table(spark, args.input, "web_texts")
    annotate.refresh_corpus(
        urls, _build_network_policy(spark, args), *model, args.output
    )


def compare_models(spark: SparkSession, args: Arguments) -> None:
    """List the analyses and the tasks that another grammar and lexicon would change."""
    current = _load_analyzer(spark, args)
    documents = _build_document_lookup(spark, args)()
    candidate = Analyzer(
        Grammar.load(spark, args.candidate), current.rules, current.style
    )
    service.compare_models(
        _load_manifests(spark, args), documents, current, candidate, args.output
    )


def train(spark: SparkSession, args: Arguments) -> None:
    """Estimate a grammar from the table treebank into the model folder OUTPUT."""
    treebank = read_table(spark, args.input, "treebank")
    if args.corpus:
        documents = read_web_documents(spark, args.corpus)
        training.train_and_parse(treebank, args.output, documents, args.output)
    else:
        training.train(treebank, args.output)


def train_latent(spark: SparkSession, args: Arguments) -> None:
    """Learn a grammar with hidden subcategories from the table treebank into OUTPUT."""
    training.train_latent(read_valid_trees(spark, args.input), args.output, args.splits)


def train_markov(spark: SparkSession, args: Arguments) -> None:
    """Estimate a grammar that also has unseen rules from the table treebank into OUTPUT."""
    training.train_markov(read_valid_trees(spark, args.input), args.output)


def train_tagger(spark: SparkSession, args: Arguments) -> None:
    """Train a tagger on the table treebank into OUTPUT."""
    training.train_tagger(read_valid_trees(spark, args.input), args.output)


def adapt(spark: SparkSession, args: Arguments) -> None:
    """Adapt a model's rule costs to the table web_texts, into the model folder OUTPUT."""
    documents = read_web_documents(spark, args.input)
    grammar = Grammar.load(spark, args.model)
    training.self_train(documents, grammar, args.output, args.passes)


def export_jobs(spark: SparkSession, args: Arguments) -> None:
    """Write the complete jobs of the table task_attempts as ordered part files with an index."""
    attempts = read_table(spark, args.input, "task_attempts")
    results.export_jobs(_load_manifests(spark, args), attempts, args.output)


def export_conll(spark: SparkSession, args: Arguments) -> None:
    """Write the tags and dependencies of the table treebank as CoNLL-U files."""
    rules = DependencyRules.load(spark, args.model)
    conll.write_conll(
        read_valid_trees(spark, args.input), rules, args.output, "tree_id"
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a query on the tables of INPUT and store its result under its name."""
    write_table(QUERIES[args.name](spark, args.input), args.output, args.name)


def _manifest_options(command: argparse.ArgumentParser) -> None:
    about = "INPUT is a <job_id>.txt file, or a folder of them, instead of a folder of tables"
    command.add_argument("--text-manifests", action="store_true", help=about)


def _size_option(command: argparse.ArgumentParser) -> None:
    command.add_argument("n", type=int, help="tasks per worker, at least 1")


def _queue_option(command: argparse.ArgumentParser) -> None:
    command.add_argument("--tasks-per-batch", type=int, default=TASKS_PER_BATCH)


def _model_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--model", help="folder of the model's tables (default: INPUT)"
    )


def _analysis_options(command: argparse.ArgumentParser) -> None:
    _model_option(command)
    _download_options(command)
    command.add_argument(
        "--style", type=Style, choices=list(Style), default=Style.COMPAT
    )
    command.add_argument(
        "--fetch", action="store_true", help="download instead of using web_texts"
    )
    command.add_argument(
        "--fetched", help="take the documents from this output of fetch"
    )
    command.add_argument(
        "--index", help="take the documents from this output of index-documents"
    )


def _download_options(command: argparse.ArgumentParser) -> None:
    limits, pacing = FetchPolicy(), Pacing()
    command.add_argument(
        "--replay", help="download from the table http_answers of this folder"
    )
    command.add_argument(
        "--schemes", default=",".join(limits.schemes), help="allowed in URLs"
    )
    command.add_argument(
        "--max-seconds", type=float, default=limits.max_seconds, help="per URL"
    )
    command.add_argument(
        "--max-bytes", type=int, default=limits.max_bytes, help="per URL"
    )
    command.add_argument(
        "--max-redirects", type=int, default=limits.max_redirects, help="per URL"
    )
    command.add_argument(
        "--check-length", action="store_true", help="hold to Content-Length"
    )
    about = "spare hosts and retry (default: unless --replay is given)"
    command.add_argument("--paced", action=argparse.BooleanOptionalAction, help=about)
    command.add_argument(
        "--interval-ms", type=int, default=pacing.interval_ms, help="per host"
    )
    about = "the pause before each further try"
    command.add_argument(
        "--pauses-ms", type=int, nargs="*", default=pacing.pauses_ms, help=about
    )
    about = "obey a host's Retry-After up to this long"
    command.add_argument(
        "--max-rest-ms", type=int, default=pacing.max_rest_ms, help=about
    )


def build_argument_parser() -> argparse.ArgumentParser:
    """All commands with their options."""
    parser = argparse.ArgumentParser("syntaxmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(action: Callable, *option_groups: Callable) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action, model=None)
        command.add_argument("input", metavar="INPUT", help="folder of input tables")
        command.add_argument("output", metavar="OUTPUT", help="folder to write to")
        for add_options in option_groups:
            add_options(command)
        return command

    add(run, _size_option, _manifest_options, _analysis_options)
    add(resume, _manifest_options, _analysis_options)
    add(publish, _manifest_options)
    listing = commands.add_parser(
        "versions", help=versions.__doc__, description=versions.__doc__
    )
    listing.set_defaults(action=versions, model=None, input=None)
    listing.add_argument(
        "output", metavar="OUTPUT", help="folder that a command published to"
    )
    listing.add_argument(
        "--restore", type=int, metavar="N", help="make version N current again"
    )
    add(fetch, _manifest_options, _download_options)
    add(index_documents)
    add(submit, _size_option, _manifest_options).add_argument(
        "--terminate",
        action="store_true",
        help="ask the service to stop after these jobs",
    )
    add(drain, _analysis_options).add_argument(
        "--restart", action="store_true", help="ignore terminate messages"
    )
    add(serve, _analysis_options, _queue_option).add_argument(
        "--poll-seconds", type=float, default=20.0
    )
    add(dispatch, _queue_option)
    add(work, _analysis_options).add_argument(
        "queue", help="folder that dispatch wrote"
    )
    streaming = add(follow, _analysis_options)
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "--every", help="keep running, with a batch every e.g. '30 seconds'"
    )
    add(annotate_corpus, _model_option)
    add(refresh_corpus, _model_option, _download_options)
    add(compare_models, _manifest_options, _analysis_options).add_argument(
        "candidate", help="folder of the other model's tables"
    )
    add(train).add_argument(
        "--corpus", help="folder whose web_texts to parse with the new model"
    )
    add(train_latent).add_argument("--splits", type=int, default=2)
    add(train_markov)
    add(train_tagger)
    add(adapt, _model_option).add_argument("--passes", type=int, default=3)
    add(export_jobs, _manifest_options)
    add(export_conll, _model_option)
    add(query).add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_argument_parser().parse_args(argv)
    args.model = args.model or args.input
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("syntaxmill").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    with staging_scope(spark):
        args.action(spark, args)
