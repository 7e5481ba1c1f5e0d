"""Isolate hot keys so that the remaining rows can be shuffled by key without skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carerota.session import SHUFFLE_PARTITIONS

# A shuffle partition is hot if its row count would exceed this multiple of the mean.
_SKEW_FACTOR = 1.5


def split_hot_partitions(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into non-skewed rows and rows that a shuffle by ``key`` would send to hot partitions.

    Scans the key column and collects one count per shuffle partition. Rows with the same key stay together.
    Each result scans ``df`` separately, except that the hot one reads nothing if no partition is hot.
    """
    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    partition_id = F.pmod(F.hash(key), num_partitions)
    partition_sizes = dict(df.groupBy(partition_id).count().collect())
    threshold = _SKEW_FACTOR * sum(partition_sizes.values()) / num_partitions
    is_hot = partition_id.isin(
        [index for index, size in partition_sizes.items() if size > threshold]
    )
    return df.filter(~is_hot), df.filter(is_hot)
