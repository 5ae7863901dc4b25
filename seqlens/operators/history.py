"""Training-history analysis: best epoch and early-stop epoch per run.

A run's history is small (one row per epoch), so the walk is a window per
run: the running best is a running minimum of earlier losses, and the
counter is the distance to the last improving epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PATIENCE = 5


def latest_epochs(log: DataFrame) -> DataFrame:
    """Epochs logged more than once keep the row with the latest ``logged_at``."""
    latest = F.max(F.struct("logged_at", "train_loss", "train_acc", "val_loss", "val_acc"))
    return log.groupBy("run_id", "epoch").agg(latest.alias("cur")).select("run_id", "epoch", "cur.*")


def early_stop_from_log(log: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Per run: distinct epochs, best epoch and loss at the stop (or the end), and the stop epoch."""
    ep = latest_epochs(log)
    order = Window.partitionBy("run_id").orderBy("epoch")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    loss = F.when(~F.isnan(F.col("val_loss")), F.col("val_loss"))
    walked = (
        ep.withColumn("_loss", loss)
        .withColumn("_pos", F.row_number().over(order))
        .withColumn("_prev_best", F.min("_loss").over(before))
    )
    improves = F.col("_loss").isNotNull() & (F.col("_prev_best").isNull() | (F.col("_loss") < F.col("_prev_best")))
    walked = walked.withColumn("_imp", improves).withColumn(
        "_last_imp", F.max(F.when(F.col("_imp"), F.col("_pos"))).over(upto)
    )
    walked = walked.withColumn("_counter", F.col("_pos") - F.coalesce(F.col("_last_imp"), F.lit(0)))
    stops = walked.groupBy("run_id").agg(
        F.min(F.when(F.col("_counter") >= patience, F.col("_pos"))).alias("_stop_pos"),
        F.count(F.lit(1)).cast("int").alias("n_epochs"),
    )
    joined = walked.join(stops, "run_id")
    in_range = F.col("_stop_pos").isNull() | (F.col("_pos") <= F.col("_stop_pos"))
    best = F.max(F.when(in_range & F.col("_imp"), F.struct(F.col("_pos"), F.col("epoch"), F.col("_loss"))))
    return joined.groupBy("run_id").agg(
        F.first("n_epochs").alias("n_epochs"),
        best.alias("_best"),
        F.max(F.when(F.col("_pos") == F.col("_stop_pos"), F.col("epoch"))).alias("stop_epoch"),
    ).select(
        "run_id",
        "n_epochs",
        F.col("_best.epoch").cast("int").alias("best_epoch"),
        F.col("_best._loss").alias("best_val_loss"),
        F.col("stop_epoch").cast("int"),
    )
