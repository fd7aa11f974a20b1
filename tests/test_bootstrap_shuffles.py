from locusflow.functions.literals import create_local_dataframe
from locusflow.operators import sampling
from tests.support import get_executed_plan


def make_numbered_samples(spark, size):
    return create_local_dataframe(
        spark, [(f"{i:03d}",) for i in range(size)], "cellid string"
    )


def test_bootstrap_avoids_shuffling_counts_and_hashes_each_draw_once(spark):
    plan = get_executed_plan(
        sampling.bootstrap_draws(make_numbered_samples(spark, 100), 9, seed=3)
    )
    assert plan.count("Exchange") == 2
    assert plan.count("md5(") == 1


def test_draw_positions_use_smallint_unless_bucket_is_too_large(spark, monkeypatch):
    def get_positions_dtype(size, num_buckets):
        return dict(sampling._draws_by_bucket(spark, size, 2, 3, num_buckets).dtypes)[
            "places"
        ]

    assert (get_positions_dtype(2**17, 2), get_positions_dtype(2**17 + 1, 2)) == (
        "array<smallint>",
        "array<int>",
    )
    positions_df = spark.range(2**17).withColumns(
        sampling._bucket_position_columns("id", 2**17, 2)
    )
    assert positions_df.select("_bucket", "_place").distinct().count() == 2**17

    samples_df = make_numbered_samples(spark, 300)
    expected = sorted(sampling.bootstrap_draws(samples_df, 9, seed=3).collect())
    monkeypatch.setattr(sampling, "_PLACES_IN_A_SHORT", 2)
    assert sorted(sampling.bootstrap_draws(samples_df, 9, seed=3).collect()) == expected
