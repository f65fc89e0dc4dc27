"""Fingerprints and completion markers that tell a restarted job which outputs it can reuse."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from wellpanel.functions.text import quoted
from wellpanel.sources import files


def fingerprint_rows(df: DataFrame) -> str:
    """Return a fingerprint of the rows in ``df``, independent of row order and partitioning."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL" for name in map(quoted, df.columns)
    )
    # Sum the hashes in 16-bit chunks so the sums cannot overflow below 2**47 rows.
    sum_exprs = [f"sum((hash >> {shift}) & 65535)" for shift in range(0, 64, 16)]
    totals = (
        df.selectExpr(f"xxhash64({hash_inputs}) AS hash")
        .selectExpr("count(*)", *sum_exprs)
        .first()
    )
    return ":".join(map(str, totals))


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of each file in ``paths`` without reading rows."""
    file_metadata = [files.list_file_metadata(spark, path) for path in paths]
    return hashlib.sha256(repr(file_metadata).encode()).hexdigest()


def write_completion_marker(
    spark: SparkSession, output_dir: str, input_fingerprint: str
) -> None:
    """Mark the current files in ``output_dir`` as the complete output for ``input_fingerprint``."""
    files.touch(spark, _completion_marker_path(spark, output_dir, input_fingerprint))


def has_valid_completion_marker(
    spark: SparkSession, output_dir: str, input_fingerprint: str
) -> bool:
    """Return whether ``output_dir`` was built from the same input and still has the same files."""
    return files.exists(
        spark, _completion_marker_path(spark, output_dir, input_fingerprint)
    )


def _completion_marker_path(
    spark: SparkSession, output_dir: str, input_fingerprint: str
) -> str:
    # Markers are empty files, so writing one does not change the directory size.
    names = [
        name
        for name in files.list_folder(spark, output_dir)
        if not name.startswith(("_", "."))
    ]
    hash_inputs = [
        input_fingerprint,
        str(files.get_total_bytes(spark, output_dir)),
        *names,
    ]
    digest = hashlib.sha256("\n".join(hash_inputs).encode()).hexdigest()
    return files.child_path(output_dir, f"_RECEIPT_{digest}")
