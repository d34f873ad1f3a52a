"""State of the incremental jobs: which records have arrived, and what each invoice has collected.

Two streams keep it as aggregates.  The first keeps the first copy of every
record and stores what is new; the second adds that to its invoices.  Each
only touches the keys of its own rows, so its work does not grow with what
arrived before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import MONEY
from ledgerline.plans.cleaning import CLEAN_COLUMNS
from ledgerline.policy import Policy
from ledgerline.sources.extracts import typed
from ledgerline.streaming.ledger import write_batch

#: State on disk, as it holds every record; a batch stores its changes, and not whole files of state.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows of the state would take one more lookup for each change.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
INVOICE = CLEAN_COLUMNS["clean_invoices"]
_INVOICE_TYPES = f"invoice_id string, customer_id string, invoice_date date, due_date date, invoice_amount {MONEY}, currency string, status string"
#: Valid invoices and payments in one form; a payment's date and amount are in the columns of its own.
EVENT = f"kind string, record_id string, {_INVOICE_TYPES}, payment_amount {MONEY}, payment_date date, valid boolean, place string, extracted_at timestamp"
_PAID = "decimal(38,2)"
#: What a batch adds to an invoice by one day (UTC): the invoice itself, payments, and how far each extract has got.
_ARRIVED = (
    f"invoice_id string, day date, invoice struct<{_INVOICE_TYPES.replace(' ', ': ').replace(',: ', ', ')}>, "
    f"paid {_PAID}, payment_date date, invoices_until timestamp, payments_until timestamp"
)


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Start queries in here with state on disk, as it holds every record; each keeps the setting it started with.

    Each batch opens and stores every partition of the state, however few keys it
    touches, so there is one for each core.  A query keeps the number it began with.
    """
    settings = _STATE_STORE | {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``handler(batch_df, batch_id)`` over everything available, then stop."""
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _events(rows: DataFrame, kind: str, record: str, valid: Column, own: Sequence[str]) -> DataFrame:
    place = F.concat_ws("/", "_ord.file", *[F.lpad(F.col(f"_ord.{c}").cast("string"), 12, "0") for c in ("block", "row")])
    given = {"kind": F.lit(kind), "record_id": F.col(record), "valid": F.coalesce(valid, F.lit(False)), "place": place}
    given |= {c: F.col(c) for c in [*own, "extracted_at"]}
    fields = [field.split(" ") for field in EVENT.replace("(18,2)", "(18;2)").split(", ")]
    return rows.select(*[given.get(name, F.lit(None)).cast(kind.replace(";", ",")).alias(name) for name, kind in fields])


def invoice_events(raw: DataFrame, customer_keys: DataFrame, policy: Policy) -> DataFrame:
    """Arriving invoices as events, valid by the rules of the clean invoice table."""
    known = customer_keys.select(F.col("customer_id").alias("_customer"), F.lit(True).alias("_known"))
    rows = typed(raw, "invoices").join(known, F.col("customer_id").eqNullSafe(F.col("_customer")), "left")
    dates = F.col("due_date") >= F.col("invoice_date")
    valid = (F.col("invoice_amount") >= 0) & dates & F.col("status").isin(*policy.invoice_statuses) & F.col("_known")
    return _events(rows, "invoice", "invoice_id", valid, INVOICE)


def payment_events(raw: DataFrame) -> DataFrame:
    """Arriving payments as events, valid with an amount, a date and an invoice id."""
    valid = (F.col("payment_amount") >= 0) & F.col("payment_date").isNotNull() & F.col("invoice_id").isNotNull()
    return _events(typed(raw, "payments"), "payment", "payment_id", valid, ["invoice_id", "payment_amount", "payment_date"])


def first_arrivals(events: DataFrame, state_root: str) -> DataFrame:
    """Store the first copy of each valid record once, summed up by invoice and day, and return that table as a stream.

    All rows of a micro-batch carry its time, which stays the same if the batch
    is replayed.  So a record is new if it has been seen in one batch only.
    """
    spark, table = events.sparkSession, f"{state_root}/arrived"
    rest = [c for c in events.columns if c not in ("kind", "record_id", "extracted_at", "place")]
    firsts = (
        events.withColumn("_batch", F.current_timestamp())
        .groupBy("kind", "record_id")
        .agg(
            F.min(F.struct("extracted_at", "place", *rest)).alias("first"),
            F.min("_batch").alias("since"),
            F.max("_batch").alias("now"),
            F.max("extracted_at").alias("until"),
        )
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("kind", "until", (F.col("first.valid") & (F.col("since") == F.col("now"))).alias("new"), "first.*")
        invoice, payment = F.col("kind") == "invoice", F.col("kind") == "payment"
        day = F.date_from_unix_date(F.floor(F.unix_seconds("extracted_at") / 86400).cast("int"))
        arrived = rows.groupBy("invoice_id", day.alias("day")).agg(
            F.max(F.when(F.col("new") & invoice, F.struct(*INVOICE))).alias("invoice"),
            F.sum(F.when(F.col("new") & payment, F.col("payment_amount"))).cast(_PAID).alias("paid"),
            F.max(F.when(F.col("new") & payment, F.col("payment_date"))).alias("payment_date"),
            F.max(F.when(invoice, F.col("until"))).alias("invoices_until"),
            F.max(F.when(payment, F.col("until"))).alias("payments_until"),
        )
        write_batch(arrived, table, batch_id)

    with keyed_state(spark):
        run_to_end(firsts, store, f"{state_root}/checkpoints/arrived")
    return spark.readStream.schema(_ARRIVED).option("recursiveFileLookup", "true").parquet(table)


def invoice_totals(arrived: DataFrame) -> DataFrame:
    """Invoices that a batch touches, with their payments in all and by day and batch.

    ``invoice`` is null as long as only payments have arrived; ``since`` is the
    batch that it came with and ``now`` the latest one.
    """
    came = F.when(F.col("invoice").isNotNull(), F.struct("invoice", "_batch", "day"))
    payments = F.when(F.col("paid").isNotNull(), F.struct("_batch", "day", "paid", "payment_date"))
    return (
        arrived.withColumn("_batch", F.current_timestamp())
        .groupBy(F.col("invoice_id").alias("_invoice_id"))
        .agg(
            F.max(came).alias("_came"),
            F.collect_list(payments).alias("payments"),
            F.max("_batch").alias("now"),
            F.max("invoices_until").alias("invoices_until"),
            F.max("payments_until").alias("payments_until"),
        )
        .select("*", "_came.invoice.*", F.col("_came._batch").alias("since"), F.col("_came.day").alias("arrived_on"))
        .drop("_came")
    )


def paid(payments: Column) -> Column:
    """Sum of the given payments of an invoice."""
    return F.aggregate(payments, F.lit(0).cast(_PAID), lambda total, p: (total + p.paid).cast(_PAID))


def restated(totals: DataFrame) -> DataFrame:
    """Arrived invoices with what they have collected, and what they had before the batch; ``known`` is false for new ones."""
    before = F.filter("payments", lambda p: p._batch < F.col("now"))
    latest = lambda payments: F.array_max(F.transform(payments, lambda p: p.payment_date))
    return totals.filter("since IS NOT NULL").select(
        *INVOICE,
        paid(F.col("payments")).alias("collected_amount"),
        latest(F.col("payments")).alias("payment_date"),
        (F.col("since") < F.col("now")).alias("known"),
        paid(before).alias("collected_before"),
        latest(before).alias("payment_date_before"),
    )
