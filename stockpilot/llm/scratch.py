"""Folders and intermediate tables in the shared checkpoint folder.

Writing a stage and reading it back cuts its lineage: a lost executor
costs the tasks it ran, not the stages before them, and every later reader
sees the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from stockpilot.session import ensure_checkpoint_dir, written

__all__ = ["new_path", "written"]


def new_path(spark: SparkSession, name: str) -> str:
    """A folder for `name` that no other run uses."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
