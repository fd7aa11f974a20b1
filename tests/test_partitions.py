from pyspark.sql.functions import input_file_name

from locusflow.functions.literals import create_local_dataframe
from locusflow.operators import partitions
from locusflow.plans.csv_files import materialize_once
from tests.support import add_file, assert_same_rows, get_executed_plan


def test_partition_size_stays_bounded_for_large_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "_DISTINCT_ROWS_PER_TASK", 100)
    # Synthetic samples.
    rows = [(str(i), "Asian", *["01:01"] * 6) for i in range(3000)]
    add_file(tmp_path, "raw_cells", rows + rows[:50])
    snapshot_df = materialize_once(spark, str(tmp_path))
    assert_same_rows(snapshot_df, rows)
    assert (
        max(n for _, n in snapshot_df.groupBy(input_file_name()).count().collect())
        < 200
    )


def test_deduplicates_rows_with_hot_and_null_keys(spark):
    distinct_rows = [("a", 1), ("a", 2), (None, 1), (None, None), ("b", 1), ("c", None)]
    df = create_local_dataframe(
        spark, distinct_rows[:4] * 200 + distinct_rows * 2, "key string, value int"
    )
    deduplicated_df = partitions.find_hot_key_hashes(df, "key")
    assert "Union" in get_executed_plan(deduplicated_df)
    assert_same_rows(deduplicated_df, distinct_rows)
