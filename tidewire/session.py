"""Session helpers: where jobs keep durable intermediate state.

Jobs that write sinks, stream checkpoints or lineage-cutting checkpoints put
them under the shared folder named by ``spark.checkpoint.dir``.  On a cluster
that folder must be set by whoever runs the job (it has to be on storage every
executor can reach); only a local session without it gets a private temporary
folder so that notebooks and tests work out of the box.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Part of every job folder's identity: a change to how jobs lay out their
# sinks and checkpoints starts new folders instead of resuming old ones.
OUTPUT_LAYOUT = "5"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  When neither is set and the session runs in local mode, a fresh
    temporary folder is registered as the context's checkpoint folder; on a
    cluster an unset value is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewire-ckpt-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *identity: str) -> str:
    """A stable folder for one job over one input, under the checkpoint root.

    The same job over the same inputs maps to the same folder, so a rerun
    resumes from its stream checkpoint instead of starting over; different
    inputs never share state.
    """
    digest = hashlib.sha1("\x1f".join((OUTPUT_LAYOUT, *identity)).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tidewire/{job}/{digest}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it.

    Used where a plan would otherwise be recomputed (and re-sampled) by two
    consumers, and to let long jobs survive executor loss without replaying
    their whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
