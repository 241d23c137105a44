"""End-to-end deployment check: run every record operator on one table and reconcile the outputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from millrace.errors import ReconciliationError
from millrace.functions.aggregates import count, total
from millrace.functions.records import field
from millrace.jobs.tables import FEED_ORDERS, STORED_ORDERS
from millrace.operators.aggregating import aggregate_records
from millrace.operators.aligning import select_records, zip_records
from millrace.operators.filtering import filter_records
from millrace.operators.mapping import map_records
from millrace.operators.unnesting import unnest_records
from millrace.sinks.runs import Run

# Maps each metric to the tasks whose outputs must match on it.
RECONCILIATION_RULES = {"n_rows": ("map", "zip"), "amount": ("map", "aggregate", "zip")}


def all_operators_fanout(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Run all six record operators on the stored orders and reconcile their outputs.

    Returns the row count and total amount of each output, read back from storage. The outputs
    themselves are temporary and are deleted at the end, even on failure.

    Raises:
        ReconciliationError: If the outputs violate a reconciliation rule.
    """
    run = run or Run(spark)
    with run.scratch() as scratch:
        outputs = _store_outputs(scratch, data)
        metrics = reduce(
            DataFrame.union, (_summarize_output(*output) for output in outputs.items())
        )
        summary = run.store("summary", metrics).read()
    reconcile({row.task: row for row in summary.collect()})
    return summary


def reconcile(summary: Mapping[str, Row]) -> None:
    """Validate task metrics, one row per task, against ``RECONCILIATION_RULES``."""
    for metric, tasks in RECONCILIATION_RULES.items():
        values_by_task = {task: summary[task][metric] for task in tasks}
        if len(set(values_by_task.values())) > 1:
            raise ReconciliationError(
                f"the outputs disagree in {metric}: {values_by_task}"
            )


def _store_outputs(scratch: Run, data: str) -> dict[str, DataFrame]:
    """Run the six tasks concurrently and return their outputs, read back from storage."""
    orders = STORED_ORDERS.read(scratch.spark, data)
    statuses = FEED_ORDERS.read(scratch.spark, data).select("row_id", "status")
    base_fields = {name: name for name in ("customer_id", "created_at", "total_spent")}
    is_large_active = field("active") & (field("total_spent") >= 100)
    aggregates = {"n_orders": count(), "total_spent": total("total_spent")}
    select_fields = {**base_fields, "status": "$2.status"}
    futures = {}
    tasks: dict[str, Callable[[], DataFrame]] = {
        "map": lambda: map_records(orders, base_fields, carry="row_id"),
        "filter": lambda: filter_records(orders, is_large_active, on_error="SKIP"),
        "aggregate": lambda: aggregate_records(orders, "active", aggregates),
        "unnest": lambda: unnest_records(
            orders, "line_items[]", "item", carry="row_id"
        ),
        "select": lambda: select_records(
            [orders, statuses],
            "row_id",
            fields=select_fields,
            on_length_mismatch="SKIP",
        ),
        "zip": lambda: zip_records(
            [orders, futures["map"].result()], "row_id", on_conflict="RIGHT"
        ),
    }

    def run_task(name: str) -> DataFrame:
        return scratch.store(name, tasks[name]()).read()

    with ThreadPoolExecutor(len(tasks)) as pool:
        for name in tasks:
            futures[name] = pool.submit(
                inheritable_thread_target(scratch.spark)(run_task), name
            )
    return {name: future.result() for name, future in futures.items()}


def _summarize_output(task: str, output: DataFrame) -> DataFrame:
    amount_column = "item.price" if task == "unnest" else "total_spent"
    return output.selectExpr(
        f"'{task}' AS task",
        "count(*) AS n_rows",
        f"coalesce(sum(CAST({amount_column} AS DECIMAL(38, 2))), 0) AS amount",
    )
