"""Helper for running a script in a session whose Python workers can't import the library."""

import os
import subprocess
import sys
from pathlib import Path

from tests.conftest import SHORT_RUN_JVM_OPTIONS

_PREAMBLE = """
import importlib.util, sys

repository, data_dir, options = sys.argv[1:]
sys.path.insert(0, repository)
from civitally.session import build_session

settings = {"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": "shared"}
spark = build_session("local[4]", settings | {"spark.driver.memory": "2g", "spark.driver.extraJavaOptions": options})
assert spark.sparkContext.range(1, numSlices=1).map(lambda _: importlib.util.find_spec("civitally")).collect() == [None]
"""


def run_without_the_package(script: str, data_dir: str, working_dir: Path) -> None:
    """Run the script in ``working_dir``, with ``spark`` (the session) and ``data_dir`` (the tables) predefined."""
    args = [
        str(Path(__file__).parent.parent),
        data_dir,
        " ".join(SHORT_RUN_JVM_OPTIONS),
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", _PREAMBLE + script, *args]
    result = subprocess.run(
        command, cwd=working_dir, env=env, capture_output=True, text=True, timeout=900
    )
    assert result.returncode == 0, result.stderr[-4000:]
