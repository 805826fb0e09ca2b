"""Streaming ingest of quote file lines into the clean price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optmargin.streaming.deal_streams import append_batch
from optmargin.sources.quotes import closing_prices, read_raw_quotes
from optmargin.sources.tables import table_path
from optmargin.streaming.sources import QUOTE_LINES_SCHEMA, read_stream, stream_dir


def stream_price_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge quote lines into one price per (equity, date) as they arrive.

    Parsing and drop rules are those of the batch job. The per-(equity, date)
    choice (lowest line number wins, repeated deliveries merge) is keyed
    streaming state. Each batch appends the prices that it touched, partitioned
    by equity and clustered so that an equity gets one file. Readers take each
    price from its newest batch, so a replayed batch changes nothing and no
    stored file is deleted.
    """
    src = source or table_path(data_dir, "quote_lines")
    base = stream_dir(spark, "stream_price_ingest", src, out)
    lines = read_stream(spark, src, QUOTE_LINES_SCHEMA, max_files_per_trigger)
    priced = closing_prices(read_raw_quotes(lines))
    best = priced.groupBy("equity", "date").agg(
        F.min_by("price", F.struct("line_no", "file_name")).alias("price")
    )

    def write_prices(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.repartition("equity"), f"{base}/prices", batch_id, "equity")

    query = (
        best.writeStream.outputMode("update").foreachBatch(write_prices)
        .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    schema = "date date, price double, batch_id long, equity string"
    stored = spark.read.schema(schema).parquet(f"{base}/prices")
    return stored.groupBy("equity", "date").agg(F.max_by("price", "batch_id").alias("price"))
