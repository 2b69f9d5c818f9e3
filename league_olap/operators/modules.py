"""Sending this package to the executors, for operators that run Python there."""

from __future__ import annotations

import tempfile
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark import SparkContext


@lru_cache(maxsize=4)
def ship_modules(context: SparkContext) -> tempfile.TemporaryDirectory:
    """Send this package's modules to the executors, once for each Spark context, so that
    they need no installation of it. The folder goes when the process ends."""
    folder = tempfile.TemporaryDirectory(prefix="modules-")
    package = Path(__file__).parent.parent
    archive = Path(folder.name) / f"{package.name}_modules.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted(package.rglob("*.py")):
            out.write(path, path.relative_to(package.parent))
    context.addPyFile(str(archive))
    return folder
