"""Command-line interface: ``export`` runs one export from the live API, ``run`` runs any job on the input tables."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Sequence

from pagelift.errors import ApiError, RequestMismatchError
from pagelift.functions.requests import FORMATS
from pagelift.plans.single_export import export_entity
from pagelift.session import build_session
from pagelift.sinks.tables import publish


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Omitted options fall back to the defaults of the underlying function."""
    options = vars(_build_parser().parse_args(argv))
    try:
        options.pop("command")(**options)
    except (ApiError, RequestMismatchError) as error:
        raise SystemExit(f"Export failed: {error}") from error


def _run_export(**options) -> None:
    export_result = export_entity(build_session(), **options)
    print(f"{export_result.record_count} records written to {export_result.path}")


def _run(job: str, data_dir: str, result: str | None = None, **options) -> None:
    job_fn = pkgutil.resolve_name(f"pagelift.{job}")
    if "out_dir" in inspect.signature(job_fn).parameters and "out_dir" not in options:
        raise SystemExit(
            f"{job} writes its results to files; say where with --out-dir."
        )
    result_df = job_fn(build_session(), data_dir, **options)
    if result:
        publish(result_df, result)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pagelift")
    subparsers = parser.add_subparsers(required=True)

    export_parser = subparsers.add_parser(
        "export",
        argument_default=argparse.SUPPRESS,
        help="export one entity of one account",
    )
    export_parser.set_defaults(command=_run_export)
    for name in ("entity", "base_url"):
        export_parser.add_argument(name)
    export_parser.add_argument(
        "out_dir",
        nargs="?",
        default=None,
        help="write a folder of parts here instead of one file",
    )
    export_parser.add_argument(
        "--output",
        "--output-path",
        dest="output_path",
        help="<entity>.<format> by default",
    )
    export_parser.add_argument(
        "--landing-dir",
        help="keep the pages here, and go on behind those of a stopped run",
    )
    for name in ("--take", "--max-records", "--num-partitions", "--pages-per-task"):
        export_parser.add_argument(name, type=int)
    for name in (
        "--endpoint",
        "--pagination",
        "--default-body",
        "--timeout",
        "--transport",
    ):
        export_parser.add_argument(name)
    export_parser.add_argument("--format", dest="out_format", choices=FORMATS)
    export_parser.add_argument("--filter", dest="filters", type=json.loads)
    export_parser.add_argument("--single-file", action="store_true")

    run_parser = subparsers.add_parser(
        "run",
        argument_default=argparse.SUPPRESS,
        help="run a job over the input tables",
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("job", help="such as plans.sync.current_records")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--out-dir", help="where a job that writes puts its tables and exports"
    )
    run_parser.add_argument(
        "--result", help="publish the returned rows here instead of showing the first"
    )
    return parser


if __name__ == "__main__":
    main()
