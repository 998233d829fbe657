"""Where jobs keep the tables they write when called with only a session and an input folder.

Tables live under the session's shared storage root, in a folder per job and input, so reruns
over the same input replace their own earlier output and never touch another job's.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from layerwise.session import storage_root


def job_dir(spark: SparkSession, job: str, input_dir: str, fresh: bool = False) -> str:
    """``<storage root>/<job>/<digest of input_dir>``; with ``fresh`` a new sub folder per call,
    for jobs whose output is what one run adds to an empty target."""
    digest = hashlib.sha1(input_dir.rstrip("/").encode()).hexdigest()[:12]
    path = f"{storage_root(spark)}/{job}/{digest}"
    return f"{path}/run-{uuid.uuid4().hex[:12]}" if fresh else path
