import re

from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, length

from locusflow.functions.literals import create_local_dataframe
from locusflow.operators import joins
from locusflow.plans.catalog import JOBS
from tests.support import assert_same_rows, get_executed_plan


def test_allele_lookups_use_hashed_join_key(spark, small_dir):
    for name in ("multi_hot", "frequency_cv_predictions"):
        plan = get_executed_plan(JOBS[name](spark, small_dir))
        assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan)) == {"xxhash64"}


def test_hash_collisions_and_null_keys_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda key: length(concat_ws("", key)).cast("long")
    )
    df = create_local_dataframe(
        spark, zip(["a", "a", "b", "c", "", None]), "key string"
    )
    lookup_df = create_local_dataframe(
        spark, [("a", 1), ("b", 2), ("", 3), (None, 4)], "key string, value int"
    )
    expected = [("a", 1), ("a", 1), ("b", 2), ("c", None), ("", 3), (None, None)]
    assert_same_rows(joins.join_on_key_hash(df, lookup_df, ["key"]), expected)


def test_join_keys_of_different_types_match(spark):
    df = create_local_dataframe(spark, [("a", 1), ("a", 2)], "key string, fold int")
    lookup_df = create_local_dataframe(
        spark, [("a", 1, 7)], "key string, fold long, value int"
    )
    joined_df = joins.join_on_key_hash(df, lookup_df, ["key", "fold"])
    assert_same_rows(joined_df, [("a", 1, 7), ("a", 2, None)])
