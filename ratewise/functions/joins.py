"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts into which the rows of one key are dealt.
SALTS = 16


def join_reference(rows: DataFrame, reference: DataFrame, key: str, reference_key: str, spread_by: Column,
                   salts: int = SALTS) -> DataFrame:
    """``rows`` with every reference row of the same key, for keys as few as the states.

    A join on such a key alone would put all rows of a large state into one
    task.  The rows of a key are dealt into ``salts`` parts by
    ``spread_by`` and the reference rows are repeated for each part, so the
    same plan holds at any size of either side.  The rows are few but
    expensive to pair, so they are dealt over all tasks first.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int")).repartition(tasks)
    repeated = reference.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(repeated, (dealt[key] == repeated[reference_key]) & (dealt["_salt"] == repeated["_part"])).drop(
        "_salt", "_part")
