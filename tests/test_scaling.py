"""Test the query plan properties that determine whether jobs scale to large inputs."""

import pytest
from pyspark.errors import PySparkException

from millrace import Flow, field, filter_records, time_limit, with_position, zip_records
from millrace.jobs.catalog import discover_jobs
from millrace.jobs.tables import STORED_ORDERS
from millrace.operators import positions, skew
from millrace.session import checkpoint_dataframe, get_checkpoint_dir
from millrace.sources.tables import Table
from millrace.streaming.queries import deduplicate_stream
from tests.support import (
    assert_rows,
    get_physical_plan,
    collect_rows,
    session_settings,
    collect_last_column,
)

JOBS = discover_jobs()
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = collect_last_column(
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(40_000).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id % 100, 99)) AS key"
    )


@pytest.mark.parametrize(
    ("name", "costly", "shuffles"),
    [
        ("list_folds", "from_json(", 0),
        ("filter_mixed_compare", "from_json(", 0),
        ("facet_root_paths", "from_json(", 0),
        ("aggregate_null_on_error", "from_json(", 1),
        ("load_balancer_log_parse", "split(", 0),
        ("java_stack_frames", "split(", 1),
    ],
)
def test_input_is_scanned_and_parsed_once_in_jvm(spark, sample, name, costly, shuffles):
    plan = get_physical_plan(JOBS[name](spark, sample.folder))
    assert (plan.count("FileScan"), plan.count(costly), plan.count("Exchange")) == (
        1,
        1,
        shuffles,
    )
    assert "Python" not in plan


def test_downstream_filter_avoids_reparsing_and_is_pushed_down_when_possible(
    spark, sample
):
    requests_df = JOBS["cache_proxy_log_parse"](spark, sample.folder)
    plan = get_physical_plan(requests_df.where("status > 400 AND line_id > 5"))
    assert plan.count("split(") == 1 and "GreaterThan(line_id,5)" in plan
    plan = get_physical_plan(
        JOBS["map_null_on_error"](spark, sample.folder).where("priority > 3")
    )
    assert plan.count("from_json(") == 1


def test_predicate_pushdown_and_nested_column_pruning(spark, sample):
    predicate = (field("status") == "paid") & (field("total_spent") > 100)
    plan = get_physical_plan(
        filter_records(
            STORED_ORDERS.read(spark, sample.folder), predicate, on_error="SKIP"
        )
    )
    assert "EqualTo(status,paid)" in plan and "GreaterThan(total_spent,100.00)" in plan
    assert "EqualTo(log_type,dns)" in get_physical_plan(
        JOBS["dns_query_log_parse"](spark, sample.folder)
    )
    plan = get_physical_plan(JOBS["lineitem_pricing_summary"](spark, sample.folder))
    assert "GreaterThan(l_discount,0.05)" in plan and "In(l_returnflag" in plan
    plan = get_physical_plan(JOBS["directory_group_sizes"](spark, sample.folder))
    assert "attrs:struct<member_of:array<string>>" in plan
    plan = get_physical_plan(JOBS["nested_list_expand"](spark, sample.folder))
    assert "line_items:array<struct<sku:string>>" in plan


def test_fail_fast_filter_is_pushed_down_and_still_raises_on_null(spark, odd):
    orders_df = STORED_ORDERS.read(spark, odd.folder)
    is_paid = field("status") == "paid"
    assert "EqualTo(status,paid)" in get_physical_plan(
        filter_records(orders_df, is_paid)
    )
    filtered_df = filter_records(orders_df, is_paid & (field("total_spent") > 100))
    assert (
        "Or(GreaterThan(total_spent,100.00),IsNull(total_spent))"
        in get_physical_plan(filtered_df)
    )
    with pytest.raises(PySparkException, match="neither true nor false"):
        filtered_df.count()


def test_predicate_pushdown_preserves_results(spark, run, odd):
    orders_df = STORED_ORDERS.read(spark, odd.folder)
    is_active = field("active")
    is_large = field("total_spent") > 100
    is_paid = field("status") == "paid"
    for predicate in (
        is_active & is_large | is_paid,
        (is_paid | is_large) & is_active,
        is_large | is_active & ~is_paid,
    ):
        for mode in ("SKIP", "KEEP"):
            pushdown_df, no_pushdown_df = (
                filter_records(
                    orders_df, predicate, on_error=mode, counters=counters
                ).select("row_id")
                for counters in (None, run.counters("filter"))
            )
            assert_rows(pushdown_df, collect_rows(no_pushdown_df))


def test_flow_filter_without_counters_prunes_partitions(spark, run, tmp_path):
    df = spark.range(4).selectExpr("id", "id % 2 AS day")
    df.write.parquet(f"{tmp_path}/t", partitionBy="day")
    (tmp_path / "t/day=1/z.parquet").write_text(
        "made up for the test: reading this would fail"
    )
    task = {
        "id": "even",
        "type": "filter",
        "where": {"eq": ["day", 0]},
        "counters": False,
    }
    flow = Flow({"inputs": {"t": {"path": "t"}}, "tasks": [task]})
    assert flow.run(run, str(tmp_path))["even"].rows == 2


@pytest.mark.parametrize("within", [[], ["key"]])
def test_zip_shuffles_each_input_once(spark, skewed, within):
    inputs = [
        skewed.selectExpr("id * id AS n", *within, f"id AS value{n}") for n in range(3)
    ]
    with session_settings(spark, CLUSTER_LIKE_CONF):
        zipped_df = zip_records(inputs, "n", within=within)
        assert (
            get_physical_plan(zipped_df).count("Exchange")
            - get_physical_plan(zipped_df).count("ReusedExchange")
            == 3
        )
        assert get_max_partition_fraction(zipped_df) < 0.3


@pytest.mark.parametrize("within", [[], ["key"]])
def test_row_numbering_distributes_large_group_across_partitions(spark, skewed, within):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        numbered_df = with_position(skewed, "id", within=within)
        assert get_physical_plan(numbered_df).count("Exchange") == 1
        assert get_max_partition_fraction(numbered_df.where("pos >= 0")) < 0.3


def test_row_numbering_is_correct_with_many_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(positions, "ROWS_PER_RANGE", 1)
    df = spark.range(600_000).selectExpr("id % 3 AS key", "id")
    with session_settings(spark, {"spark.sql.shuffle.partitions": 20_000}):
        numbered_df = with_position(df, "id", within="key").coalesce(8)
        assert numbered_df.where("pos != id DIV 3").count() == 0


def test_positions_are_stable_when_lost_shuffle_output_is_recomputed(spark, skewed):
    numbered_df = with_position(skewed, "id", within="key")
    expected = collect_rows(numbered_df)
    env = spark.sparkContext._jsc.sc().env()
    tracker = env.mapOutputTracker()
    block_manager_id = env.blockManager().blockManagerId()
    shuffle_id = max(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))
    for map_index in (1, 4, 6):
        tracker.unregisterMapOutput(shuffle_id, map_index, block_manager_id)
    assert tracker.getNumAvailableOutputs(shuffle_id) == 5
    assert_rows(numbered_df, expected)
    assert tracker.getNumAvailableOutputs(shuffle_id) == 8


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_join_keys_are_broadcast_within_threshold_and_salted_otherwise(
    spark, skewed, monkeypatch, limit, join
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    keys_df = spark.sql("SELECT explode(array(0L, 1L, NULL)) AS key")
    with session_settings(spark, CLUSTER_LIKE_CONF):
        joined_df = skew.join_keys(skewed, keys_df, "left_semi", spread_by=["id"])
        assert join in get_physical_plan(joined_df)
        assert get_max_partition_fraction(joined_df) < 0.6
        assert_rows(
            joined_df.groupBy("key").count(), [(0, 20_000), (1, 400), (None, 400)]
        )


def test_salted_join_distributes_identical_rows(spark, skewed):
    keys_df = spark.range(2).toDF("key")
    with session_settings(spark, CLUSTER_LIKE_CONF):
        joined_df = skew.join_keys(
            skewed.select("key"), keys_df, "inner", ["key"], broadcast_bytes=0
        )
        assert get_max_partition_fraction(joined_df) < 0.6
        assert_rows(joined_df.groupBy("key").count(), [(0, 20_000), (1, 400)])


def test_stream_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    messages_df = spark.range(30_000, numPartitions=6).selectExpr(
        "IF(id % 2 = 0, 0, id) AS id"
    )
    messages_df.write.parquet(f"{tmp_path}/messages.parquet")
    stream_df = Table("messages", "id bigint").stream(spark, str(tmp_path))
    query = (
        deduplicate_stream(stream_df, "id")
        .writeStream.format("noop")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (
        state.numRowsTotal == 15_001
        and state.customMetrics["numDroppedDuplicateRows"] < 20
    )


def test_checkpoints_use_configured_directory(spark):
    assert checkpoint_dataframe(spark.range(3)).count() == 3
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_time_limit_cancels_only_its_own_jobs(spark):
    with pytest.raises(TimeoutError), time_limit(spark, 0.5):
        spark.range(10**15).selectExpr("max(hash(id))").collect()
    assert spark.range(3).count() == 3
