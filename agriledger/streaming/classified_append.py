"""Streaming append of classified rows, stored by day.

Each arriving source row is mapped to the classified layout exactly as the batch
mapping does and appended to a Parquet table partitioned by the day of the
transaction. The file sink records every committed micro-batch in its own log,
so a restarted stream neither loses nor repeats rows, and readers of the table
see only committed files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agriledger.plans.classified import MODULE_TABLES, UNION_COLUMNS, classify, union_modules
from agriledger.streaming.lines import files_of, source_stream

WRITERS_A_DAY = 2


def start_classified_append(spark: SparkSession, folders: Mapping[str, str], sink: str, checkpoint: str,
                            max_files: int | Mapping[str, int] | None = None) -> StreamingQuery:
    """Stream raw source files (module name -> folder) into the day-partitioned table at ``sink``.

    A micro-batch takes up to ``max_files`` files of each source, or as many as it says for the module.
    """
    streams = []
    for module, folder in folders.items():
        streams.append(classify(source_stream(spark, folder, MODULE_TABLES[module], files_of(max_files, module)), module))
    # Each day goes to a few tasks, so that a batch writes few files a day.
    rows = (union_modules(streams).withColumn("load_day", F.to_date("date_of_transaction"))
            .repartition("load_day", F.pmod(F.xxhash64("transaction_id"), F.lit(WRITERS_A_DAY))))
    return (rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .partitionBy("load_day").trigger(availableNow=True).start())


def read_appended(spark: SparkSession, sink: str) -> DataFrame:
    """The appended rows in the classified layout."""
    return spark.read.parquet(sink).select(*UNION_COLUMNS)
