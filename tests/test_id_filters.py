"""The fare store reads only the folders that may hold a batch's ids."""

import os

from pyspark.sql import functions as F

from transitflow.operators.dedupe import FARE_COLUMNS, first_arrival
from transitflow.streaming.flows import new_fares, store_fare_batch
from transitflow.streaming.id_filters import bucket_of, stored_near


def test_batches_read_only_folders_that_may_hold_their_ids(spark, sf001, scratch_dir):
    fares = first_arrival(
        spark.read.parquet(f"{sf001}/fare_taps.parquet").select(*FARE_COLUMNS), "transaction_id", "received_at"
    ).withColumn("part", F.pmod(F.hash("transaction_id"), F.lit(4)))
    store = os.path.join(scratch_dir, "fares")
    batches = [fares.where(F.col("part") == i).drop("part") for i in range(4)]
    for i in range(3):
        store_fare_batch(spark, batches[i], store, i).unpersist()

    def files(rows):
        near = stored_near(spark, rows.withColumn("bucket", bucket_of("transaction_id")), "transaction_id", store, 3)
        return {r[0] for r in near.select(F.input_file_name()).distinct().collect()}

    stored = {r[0] for r in spark.read.parquet(store).select(F.input_file_name()).distinct().collect()}
    assert len(stored) > 150
    # New ids: hardly any folder.  Three fares sent again: their own folders.
    assert len(files(batches[3])) <= 2
    again = batches[1].orderBy("transaction_id").limit(3)
    read = files(again)
    assert 1 <= len(read) <= 4 and any("batch_id=1" in f for f in read)

    # Sent again later and with another date, a fare is still known.
    later = again.withColumns({c: F.col(c) + F.expr("INTERVAL 2 DAYS") for c in ("ts", "received_at")})
    fresh = new_fares(spark, batches[3].unionByName(later), store, 3)
    assert fresh.count() == batches[3].count()
    # Every stored id is found, whatever the batch it came in.
    assert new_fares(spark, fares.where("part < 3"), store, 3).count() == 0


def test_crowded_filters_cost_reads_but_no_rows(spark, sf001, scratch_dir):
    fares = spark.read.parquet(f"{sf001}/fare_taps.parquet").select(*FARE_COLUMNS)
    store = os.path.join(scratch_dir, "fares")
    old, new = fares.where("transaction_type = 'tap_in'"), fares.where("transaction_type <> 'tap_in'")
    store_fare_batch(spark, old, store, 0, expected_ids=1).unpersist()
    store_fare_batch(spark, new, store, 1, expected_ids=10**9).unpersist()
    assert spark.read.parquet(store).count() == fares.select("transaction_id").distinct().count()
