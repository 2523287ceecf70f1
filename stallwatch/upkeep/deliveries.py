"""Detect which yearly files still need to be merged into a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from stallwatch.sinks.tables import Table


def find_pending_deliveries(
    table: Table, source_df: DataFrame, columns: Sequence[str]
) -> dict[str, str]:
    """Return the fingerprint of each new or changed `source_file`, ordered by file name.

    A yearly file grows during its year and may be corrected later, so its name cannot reveal
    changes. Fingerprinting costs one scan of `columns` and shuffles one row per file and task.
    """
    checksum = F.sum(xxhash64(*columns).cast("decimal(20)"))
    file_stats = source_df.groupBy("source_file").agg(F.count("*"), checksum)
    merged_files = table.deliveries()
    fingerprints = {
        name: f"{count}:{hash_sum}"
        for name, count, hash_sum in sorted(file_stats.dropna().collect())
    }
    return {
        name: fingerprint
        for name, fingerprint in fingerprints.items()
        if merged_files.get(name) != fingerprint
    }
