"""Load, report on and analyse registered property sales."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from deedbook import commands
from deedbook.catalog import discover_queries
from deedbook.session import get_spark_session

# Arguments are defined once because most are shared by several commands.
_ARGUMENTS = {
    "source": {
        "help": "a CSV extract, a folder of them, or a .parquet archive of their lines"
    },
    "inbox": {"help": "the folder in which files arrive"},
    "table": {"help": "the folder of the table"},
    "output": {"help": "the folder in which results are kept"},
    "quarantine": {"help": "the folder for lines that are set aside"},
    "market": {"help": "the folder of the table of market sales"},
    "excluded": {"help": "the folder of the table of excluded records"},
    "ledger": {"help": "the folder that records finished files"},
    "checkpoint": {"help": "the folder in which the stream records its progress"},
    "changes": {"help": "Parquet change records"},
    "history": {"help": "Parquet sales records"},
    "figures": {"choices": commands.LIVE_FIGURES, "help": "what to keep current"},
    "url": {
        "help": f"a JDBC address; {' and '.join(commands.LOGIN_VARIABLES.values())} give the login"
    },
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "one of those that `queries` lists",
    },
    "data_dir": {"help": "a data folder with transfers.parquet and the other datasets"},
    "--out-dir": {
        "default": ".",
        "help": "where the summary and the lists go (default: here)",
    },
    "--charts-dir": {
        "help": "where the chart datasets go (default: charts inside the output folder)"
    },
    "--no-charts": {"action": "store_true", "help": "write no chart datasets"},
    "--year": {"type": int, "help": "report on this calendar year only"},
    "--database": {
        "help": "the catalog database in which to store the dashboard's views"
    },
    "--jdbc-class": {
        "help": "the class that serves the address, if its jar was given with --jars or --packages"
    },
    "--max-files": {"type": int, "help": "stop after this many files"},
    "--start-from": {
        "help": "Parquet sales records with which to start the table if it does not exist"
    },
    "--every": {
        "help": "keep running and look for input this often, such as '5 minutes'"
    },
    "--save": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
}

_REPORT_OPTIONS = ("--out-dir", "--charts-dir", "--no-charts")
_COMMANDS = {
    "load": (commands.load, ["source", "table", "--database"]),
    "load-database": (commands.load_database, ["source", "url", "--jdbc-class"]),
    "load-years": (commands.load_years, ["source", "table"]),
    "load-backlog": (
        commands.load_backlog,
        ["source", "table", "ledger", "--max-files"],
    ),
    "salvage": (commands.salvage, ["source", "table", "quarantine"]),
    "report": (commands.report, ["source", *_REPORT_OPTIONS]),
    "report-table": (commands.report_table, ["table", "--year", *_REPORT_OPTIONS]),
    "dashboard": (commands.dashboard, ["table", "--database"]),
    "database-dashboard": (commands.database_dashboard, ["url", "--jdbc-class"]),
    "merge": (commands.merge, ["changes", "table", "--start-from"]),
    "release": (commands.release, ["changes", "table", "--out-dir", "--database"]),
    "curate": (commands.curate, ["table", "market", "excluded"]),
    "compact": (commands.compact, ["table"]),
    "expired": (commands.expired, ["table"]),
    "versions": (commands.versions, ["history", "changes", "output"]),
    "summarise": (commands.summarise, ["history", "changes", "output"]),
    "follow-extracts": (
        commands.follow_extracts,
        ["inbox", "table", "quarantine", "checkpoint", "--every"],
    ),
    "follow-changes": (
        commands.follow_changes,
        ["inbox", "table", "checkpoint", "--start-from", "--every"],
    ),
    "follow-sales": (
        commands.follow_sales,
        ["figures", "inbox", "output", "checkpoint", "--every"],
    ),
    "follow-alerts": (
        commands.follow_alerts,
        ["history", "inbox", "output", "checkpoint", "--every"],
    ),
    "query": (commands.query, ["name", "data_dir", "--save"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = vars(_build_parser().parse_args(argv))
    name = arguments.pop("command")
    spark_conf = dict(arguments.pop("conf"))
    if name == "queries":
        _list_queries()
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("deedbook").setLevel(logging.INFO)
    handler, _ = _COMMANDS[name]
    return handler(get_spark_session(spark_conf), **arguments) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="deedbook", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _list_queries() -> None:
    for name, query in discover_queries().items():
        print(f"{name:33}{_get_docstring_summary(query)}")


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
