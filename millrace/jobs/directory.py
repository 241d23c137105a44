"""Flatten and aggregate directory exports, in which every attribute is an array of strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, explode

from millrace.functions import documents as D
from millrace.functions.aggregates import count, last, minimum
from millrace.jobs.tables import DIRECTORY_ATTRIBUTES, DIRECTORY_ENTRIES
from millrace.operators.aggregating import aggregate_records
from millrace.operators.reshaping import reshape_values
from millrace.sinks.runs import Run


def directory_flatten(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Flatten directory entries and write them as JSON Lines, including null fields.

    Each attribute is reduced to its first value. ``work_id`` prefers a value other than
    ``main_work_id``, and ``member_of`` concatenates all groups with '|'.
    """
    run = run or Run(spark)
    fields = {"dn": D.first_truthy("dn")}
    fields.update(
        {name: D.first_truthy(f"attrs.{name}[0]") for name in DIRECTORY_ATTRIBUTES}
    )
    is_secondary = D.all_truthy(
        D.current(), D.current() != D.root(fields["main_work_id"])
    )
    fields["work_id"] = D.first_truthy(
        D.at(D.where("attrs.work_id", is_secondary), 0), fields["work_id"]
    )
    fields["member_of"] = D.choose("attrs.member_of", D.join("attrs.member_of", "|"))
    entries_df = reshape_values(
        DIRECTORY_ENTRIES.read(spark, data), fields, carry="entry_id"
    )
    return run.store("entries", entries_df, "JSON", drop_nulls=False).read()


def directory_group_sizes(spark: SparkSession, data: str) -> DataFrame:
    """Count the current members of every group, based on each entry's latest membership list.

    An empty list removes all memberships, while an export without the attribute is ignored.
    Both steps use map-side partial aggregation, so a group containing every entry causes no skew.
    """
    entries_df = DIRECTORY_ENTRIES.read(spark, data).where(
        "dn != '' AND attrs.member_of IS NOT NULL"
    )
    latest_df = aggregate_records(
        entries_df, "dn", {"groups": last("attrs.member_of")}, order_by="entry_id"
    )
    memberships_df = latest_df.select(
        "dn", explode(array_distinct("groups")).alias("group_dn")
    )
    return aggregate_records(
        memberships_df.where("group_dn != ''"),
        "group_dn",
        {"n_members": count(), "first_member": minimum("dn")},
    )
