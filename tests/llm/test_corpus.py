import re

import pytest

from locusflow.llm.corpus import attach, doc_key_columns, flatten_doc
from locusflow.storage.scratch import bucketed_versions, stage
from tests.llm.support import EDGE_CASE_ROWS, assert_preserves_columns, make_documents
from tests.support import assert_same_rows, get_executed_plan


@pytest.mark.usefixtures("as_if_large")
def test_non_broadcast_join_does_not_shuffle_bucketed_documents(spark):
    rows = [*EDGE_CASE_ROWS, (2**63 - 1, "highest id")]
    with bucketed_versions(spark, "doc_id") as materialize:
        docs_df = materialize(make_documents(spark, rows))
        for _ in range(2):
            removed_rows = rows[::3]
            rows = [row for row in rows if row not in removed_rows]
            removed_keys_df = stage(
                make_documents(spark, removed_rows).select(*doc_key_columns())
            )
            remaining_df = flatten_doc(attach(docs_df, removed_keys_df, "left_anti"))
            # The first join, which handles rows with a non-null ID, shuffles only the removed keys.
            plan, _ = get_executed_plan(remaining_df).split("\n   +- Project")
            assert (
                len(re.findall(r"\bExchange ", plan))
                == plan.count("Bucketed: true")
                == 1
            )
            docs_df = materialize(remaining_df)
            assert_same_rows(docs_df.select("doc_id", "text"), rows)
        assert_preserves_columns(docs_df, make_documents(spark, []))
