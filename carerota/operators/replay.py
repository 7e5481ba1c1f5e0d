"""Sequential processing within groups, for rules where each row's outcome depends on earlier ones.

No task receives more than one block of any group. The caller iterates on the remaining rows, after
filtering out in parallel all rows whose outcome is determined by the results so far.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carerota.operators.ordering import with_position_and_lag
from carerota.sources.shipping import ship_library

BLOCK_ROWS = 50_000

ReplayFunction = Callable[[Iterator[dict]], Iterable[dict]]

_ROWS_PER_BATCH = 10_000


def split_next_block(
    df: DataFrame, group_col: str, order_by: Sequence[str], block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the first ``block_size`` rows of each group and the rest. ``order_by`` must have no ties."""
    numbered_df = with_position_and_lag(df, group_col, order_by, group_col)
    in_block = F.col("position") <= block_size
    return (
        numbered_df.where(in_block)[df.columns],
        numbered_df.where(~in_block)[df.columns],
    )


def replay_groups(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    replay_func: ReplayFunction,
    schema: StructType,
) -> DataFrame:
    """Pass each group's rows to ``replay_func`` in order, as dictionaries, and return the rows it yields."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter(group_col),
        )
        results = (
            result for _, group_rows in groups for result in replay_func(group_rows)
        )
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    ship_library(df.sparkSession)
    return (
        df.repartition(group_col)
        .sortWithinPartitions(group_col, *order_by)
        .mapInArrow(process_partition, schema)
    )
