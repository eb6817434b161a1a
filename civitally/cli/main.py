"""Parse command-line arguments, run the selected job and report its result."""

import argparse
import json
import logging
from collections.abc import Sequence
from contextlib import ExitStack

import civitally
from civitally.cli import cube_commands, report_commands, stream_commands, sync_commands
from civitally.cli.options import JobContext, UsageError
from civitally.operators.dedup import DuplicateKeyError
from civitally.plans.impact.cube import TotalsMismatchError
from civitally.plans.models.training import NotConvergedError
from civitally.plans.sync.licensing_summary import SummaryNotLoadedError
from civitally.sources.catalog import MissingSourceError
from civitally.sources.destination import DestinationError
from civitally.sources.ledger import ConcurrentRunError

log = logging.getLogger("civitally")

# These errors have self-explanatory messages, so they are logged without a traceback.
HANDLED_ERRORS = (
    ConcurrentRunError,
    DestinationError,
    MissingSourceError,
    NotConvergedError,
    DuplicateKeyError,
    SummaryNotLoadedError,
    TotalsMismatchError,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="civitally", description=civitally.__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for command_module in (
        sync_commands,
        stream_commands,
        cube_commands,
        report_commands,
    ):
        command_module.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, printing its metrics to stdout as a single JSON line and logging to stderr."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        with ExitStack() as exit_stack:
            result = options.job(JobContext(options, exit_stack))
    except UsageError as error:
        parser.error(str(error))
    except HANDLED_ERRORS as error:
        log.error("%s", error)
        return 1
    if result is not None:
        print(json.dumps(result))
    return 0
