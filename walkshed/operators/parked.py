"""Stage wide rows in a bucketed table so results can be joined back without shuffling them.

Each task writes its input rows to a bucket and gives every row an address (partition id and row
id). Results derived from the narrow columns carry that address and are later shuffled to the
matching bucket. The wide columns are written once, read once and never shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from walkshed.operators.frames import task_count
from walkshed.session import configured
from walkshed.sources.buckets import MAX_BUCKETS, CatalogPermissionError, write_bucketed
from walkshed.sources.scratch import materialize, new_scratch_folder

ADDRESS_COLUMNS = ("_parked_task", "_parked_row")

log = logging.getLogger(__name__)


@contextmanager
def parked(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage the rows with ``ADDRESS_COLUMNS`` added and yield the staged DataFrame.

    Inside the ``with`` block, joins on those columns use bucketing to avoid shuffling the rows.
    """
    spark = rows.sparkSession
    address = (spark_partition_id(), monotonically_increasing_id())
    rows = rows.withColumns(dict(zip(ADDRESS_COLUMNS, address)))
    # Buckets are assigned by hash. Using twice as many buckets as tasks limits collisions.
    num_buckets = min(2 * task_count(rows), MAX_BUCKETS)
    try:
        staged = write_bucketed(
            rows, new_scratch_folder(spark), ADDRESS_COLUMNS[0], num_buckets
        )
    except CatalogPermissionError:
        log.warning(
            "Without a table in the catalog, the parked rows will have to be shuffled."
        )
        staged = materialize(rows)
    # By default, Spark uses bucketing only if the bucket columns cover the full join key.
    with configured(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}):
        yield staged
