"""Find the benchmark items that each document matches, avoiding a document-item join explosion.

Items often share an instruction, so any document that quotes it matches all of them. Windows that
belong to the same items are therefore grouped into an equivalence class, each document is reduced
to the classes needed to cover its items, and item ids are listed only once per distinct
combination of classes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from locusflow.storage.scratch import Materializer, stage


def _build_equivalence_classes(
    item_windows: DataFrame, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the window-to-``class`` and ``class``-to-item mappings.

    A class key consists of the item count, which is also its primary sort key, and a 128-bit hash
    of the item ids.
    """
    windows_with_id = item_windows.dropna(subset="item_id")
    hashes = (
        bit_xor(xxhash64(lit(salt), "item_id")).alias(f"hash{salt}") for salt in (0, 1)
    )
    class_key = struct(count("*").alias("size"), *hashes).alias("class")
    window_classes = keep(windows_with_id.groupBy("window").agg(class_key))
    return window_classes, keep(
        windows_with_id.join(window_classes, "window")
        .select("class", "item_id")
        .distinct()
    )


def find_item_sets(
    occurrences: DataFrame, item_windows: DataFrame, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized ``serial``-to-``item_set`` mapping and each set's ``item_ids``.

    Item ids are sorted, and documents that match no items are omitted. ``occurrences`` pairs a
    document ``serial`` with a ``window``, and ``item_windows`` must be unique on ``window`` and
    ``item_id``.
    """
    window_classes, class_items = _build_equivalence_classes(item_windows, keep)
    doc_classes = keep(
        occurrences.join(window_classes, "window")
        .groupBy("serial")
        .agg(collect_set("class").alias("classes"))
        .selectExpr(
            "serial", "array_max(classes) AS largest", "explode(classes) AS class"
        )
    )
    # A class that is a subset of the document's largest class is redundant. Dropping it lets
    # documents that quote the same instruction with different questions share one item set.
    pair_keys = ["largest", "class"]
    non_subset_pairs = (
        doc_classes.filter("class != largest")
        .select(pair_keys)
        .distinct()
        .join(class_items, "class")
        .join(
            class_items.toDF("largest", "item_id"), ["largest", "item_id"], "left_anti"
        )
        .select(pair_keys)
        .distinct()
    )
    covering_classes = doc_classes.filter("class = largest").unionByName(
        doc_classes.join(non_subset_pairs, pair_keys, "left_semi")
    )
    combinations = stage(
        covering_classes.groupBy("serial")
        .agg(sort_array(collect_list("class")).alias("classes"))
        .withColumn("item_set", sha2(to_json("classes"), 256))
    )
    item_sets = (
        combinations.select("item_set", explode("classes").alias("class"))
        .distinct()
        .join(class_items, "class")
        .groupBy("item_set")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return combinations.select("serial", "item_set"), item_sets
