"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallymill.analysis.audits import verify_export
from tallymill.analysis.export_diff import diff_exports
from tallymill.analysis.text_search import SearchIndex
from tallymill.functions.file_names import KeyedNames
from tallymill.jobs import word_count, words_by_length
from tallymill.jobs.doubling import double_range
from tallymill.jobs.keyed_import import import_keyed_files
from tallymill.jobs.outputs import WordJobResult
from tallymill.jobs.replay import Quarantine
from tallymill.jobs.sales_report import publish_daily_reports
from tallymill.plans.catalog import all_queries
from tallymill.runtime.scratch import write_table
from tallymill.runtime.session import get_or_create_session
from tallymill.sinks.compaction import compact
from tallymill.sinks.export import ExportResult
from tallymill.sinks.frame import FileFraming
from tallymill.sinks.keyed import KEYED_NAMES, write_per_key
from tallymill.sources.inline import from_rows
from tallymill.streaming.inputs import read_file_listing_stream
from tallymill.streaming.words import RunningWordCount

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. Usage errors are reported before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "staging" in args and not (args.output or args.staging):
        parser.error("give --output or --staging")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(args)


def _count_inline(args: Arguments) -> None:
    """Count the words of the given lines."""
    _print_word_job_summary(
        word_count.count_inline(get_or_create_session(), args.lines, args.output)
    )


def _count(args: Arguments) -> None:
    """Count the words of text files."""
    _print_word_job_summary(
        word_count.count_files(
            get_or_create_session(), args.input, args.output, args.staging
        )
    )


def _words_by_length(args: Arguments) -> None:
    """Export the words of text files to one file per word length."""
    spark = get_or_create_session()
    result = words_by_length.export_files(
        spark, args.input, args.output, args.staging, args.uid
    )
    _save_manifest(result.manifest, args)
    _print_word_job_summary(result)


def _watch(args: Arguments) -> None:
    """Keep a running count of the words of the files that appear in a folder."""
    spark = get_or_create_session()
    job = RunningWordCount(spark, args.state)
    job.run(read_file_listing_stream(spark, args.input), args.interval)
    print(f"distinctWords={job.read().count()} damagedFiles={job.damaged().count()}")


def _double_range(args: Arguments) -> None:
    """Print twice each integer of a range, on the executors."""
    print_value = partial(print, flush=True)
    double_range(
        get_or_create_session(),
        print_value,
        args.start,
        args.end,
        args.step,
        args.slices,
    )


def _export(args: Arguments) -> None:
    """Export a column of a Parquet table to one text file per key."""
    result = write_per_key(
        get_or_create_session().read.parquet(args.input),
        args.key,
        args.value,
        args.output,
        order_by=args.order_by,
        quarantine=args.quarantine,
        strict=args.strict,
        **_get_layout_options(args),
    )
    _save_manifest(result.manifest, args)
    _print_export_summary(result)


def _verify(args: Arguments) -> None:
    """Check a folder against the manifest of its export, and fail if they differ."""
    files = verify_export(
        get_or_create_session().read.parquet(args.manifest), args.folder
    )
    status_counts = dict(files.groupBy("status").count().collect())
    print(*(f"{status}={n}" for status, n in sorted(status_counts.items())))
    if status_counts.keys() - {"ok"}:
        raise SystemExit(1)


def _import(args: Arguments) -> None:
    """Load a folder of per-key text files into a new Parquet table."""
    options = {"quarantine": args.quarantine, **_get_layout_options(args)}
    print(
        f"pairs={import_keyed_files(get_or_create_session(), args.input, args.output, **options).count()}"
    )


def _compact(args: Arguments) -> None:
    """Merge each key's files into one, and print the files that can then be removed."""
    result = compact(get_or_create_session(), args.folder, **_get_layout_options(args))
    for file in result.superseded.toLocalIterator():
        print(file.file_path)


def _diff(args: Arguments) -> None:
    """Store the lines that each key gained and lost between two exports in a new Parquet table."""
    changes = diff_exports(
        get_or_create_session(), args.old, args.new, _get_layout_options(args)["names"]
    )
    print(f"changedLines={write_table(changes, args.output).count()}")


def _replay(args: Arguments) -> None:
    """Repair the rows that exports have quarantined, and publish those that are then fit."""
    quarantine = Quarantine(
        get_or_create_session(), args.quarantine, args.key, args.value
    )
    repair_exprs = {column: expr(expression) for column, expression in args.set}
    quarantine.replay(repair_exprs, args.output, **_get_layout_options(args))
    print(
        f"files={quarantine.published().count()} quarantined={quarantine.held().count()}"
    )


def _index(args: Arguments) -> None:
    """Store the word counts of a Parquet table with text_id and line, for later searches."""
    index = SearchIndex.build(
        get_or_create_session().read.parquet(args.input), args.index
    )
    print(f"texts={index.totals.first().n_texts} distinctWords={index.words.count()}")


def _search(args: Arguments) -> None:
    """Print the ids and scores of the texts in an index that best match some words."""
    spark = get_or_create_session()
    query_df = from_rows(spark, [(0, " ".join(args.words))], "search int, line string")
    for hit in sorted(
        SearchIndex.load(spark, args.index).search(query_df, "search").collect()
    ):
        print(f"{hit.text_id} {hit.score:.3f}")


def _sales_report(args: Arguments) -> None:
    """Write a report per day from a Parquet table of sales."""
    sales = get_or_create_session().read.parquet(args.input)
    _print_export_summary(
        publish_daily_reports(sales, args.output, quarantine=args.quarantine)
    )


def _list_queries(args: Arguments) -> None:
    """List the ready-made queries and what each returns."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")


def _query(args: Arguments) -> None:
    """Run a ready-made query on a folder of tables."""
    result = all_queries()[args.name](get_or_create_session(), args.tables)
    if args.output:
        print(f"rows={write_table(result, args.output).count()}")
    else:
        result.show()


def _get_layout_options(args: Arguments) -> dict:
    return {
        "names": KeyedNames(prefix=args.prefix, uid=args.uid, extension=args.extension),
        "frame": FileFraming(args.header, args.footer),
    }


def _save_manifest(manifest: DataFrame, args: Arguments) -> None:
    if args.manifest:
        write_table(manifest, args.manifest)


def _print_word_job_summary(result: WordJobResult) -> None:
    damaged_suffix = (
        "" if result.damaged is None else f" damagedFiles={result.damaged.count()}"
    )
    print(f"files={result.manifest.count()} {result.counters}{damaged_suffix}")


def _print_export_summary(result: ExportResult) -> None:
    print(f"files={result.manifest.count()} quarantined={result.quarantined.count()}")


def _build_parser() -> argparse.ArgumentParser:
    text_opts, table_opts, layout_opts, publish_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    text_opts.add_argument(
        "--input", required=True, help="a file, folder or glob pattern"
    )
    text_opts.add_argument(
        "--output", help="path prefix of the files (default: STAGING/counts.txt)"
    )
    text_opts.add_argument("--staging", help="a folder for temporary files")
    table_opts.add_argument("--input", required=True)
    table_opts.add_argument("--output", required=True)
    table_opts.add_argument(
        "--quarantine", help="a table for unusable input, which is otherwise fatal"
    )
    layout_opts.add_argument(
        "--prefix", default=KEYED_NAMES.prefix, help="the start of each file name"
    )
    layout_opts.add_argument("--extension", default=KEYED_NAMES.extension)
    layout_opts.add_argument("--header", help="the first line of each file")
    layout_opts.add_argument("--footer", help="the last line of each file")
    publish_opts.add_argument(
        "--uid", default=KEYED_NAMES.uid, help="names this export's files"
    )
    publish_opts.add_argument(
        "--manifest", help="a new Parquet table that lists the published files"
    )

    parser = argparse.ArgumentParser(prog="tallymill")
    parser.set_defaults(uid=KEYED_NAMES.uid)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    inline = add_command("count-inline", _count_inline)
    inline.add_argument("--output", required=True, help="path prefix of the files")
    inline.add_argument("lines", nargs="+")

    add_command("count", _count, text_opts)
    add_command("words-by-length", _words_by_length, text_opts, publish_opts)

    watch = add_command("watch", _watch)
    watch.add_argument("--input", required=True, help="the folder to watch")
    watch.add_argument(
        "--state", required=True, help="a folder for the counts and the checkpoint"
    )
    watch.add_argument(
        "--interval", help='such as "1 minute"; without it, catch up and stop'
    )

    doubling = add_command("double-range", _double_range)
    for option, default in {
        "start": 1,
        "end": 100_000,
        "step": 1,
        "slices": 10,
    }.items():
        doubling.add_argument(
            f"--{option}", type=int, default=default, help="default: %(default)s"
        )

    export = add_command("export", _export, table_opts, layout_opts, publish_opts)
    export.add_argument("--key", required=True, help="the column that picks the file")
    export.add_argument("--value", required=True, help="the column to write")
    export.add_argument("--order-by", nargs="+", default=[], metavar="COLUMN")
    export.add_argument("--strict", action="store_true", help="fail on a null key")

    verify = add_command("verify", _verify)
    verify.add_argument("folder")
    verify.add_argument(
        "--manifest", required=True, help="the table that the export wrote"
    )

    add_command("import", _import, table_opts, layout_opts)
    add_command("compact", _compact, layout_opts).add_argument("folder")
    add_command("sales-report", _sales_report, table_opts)

    diff = add_command("diff", _diff, layout_opts)
    diff.add_argument("old")
    diff.add_argument("new")
    diff.add_argument("--output", required=True)

    replay = add_command("replay", _replay, layout_opts)
    for option in ("quarantine", "key", "value", "output"):
        replay.add_argument(
            f"--{option}", required=True, help="as given to the exports"
        )
    replay.add_argument(
        "--set", nargs=2, action="append", default=[], metavar=("COLUMN", "SQL")
    )

    index = add_command("index", _index)
    index.add_argument("--input", required=True)
    index.add_argument("--index", required=True, help="a new folder")

    search = add_command("search", _search)
    search.add_argument("--index", required=True)
    search.add_argument("words", nargs="+")

    add_command("queries", _list_queries)
    query = add_command("query", _query)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument(
        "--tables", required=True, help="the folder of <table>.parquet files"
    )
    query.add_argument(
        "--output", help="a new Parquet table; without it, a few rows are shown"
    )
    return parser
