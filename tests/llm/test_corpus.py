"""Test the helpers shared by all document operators."""

from halfstar.llm.corpus import DOCUMENT_KEY, join_by_document, with_text_hash
from halfstar.storage.scratch import materialize
from tests.support import configured, plan_of

SMALL_PARTITION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def test_join_by_document_uses_skew_join_for_duplicate_keys(spark):
    ids = spark.range(20_000, numPartitions=8)
    docs = with_text_hash(
        ids.selectExpr(
            "if(id < 50, id, NULL) AS doc_id",
            "string(least(id, 50)) AS text",
            "md5(string(id))",
        )
    )
    annotations = materialize(
        docs.select(DOCUMENT_KEY).distinct().selectExpr("*", "true AS found")
    )
    with configured(spark, SMALL_PARTITION_CONF):
        joined = join_by_document(docs, annotations)
        assert [row.found for row in joined.collect()] == [True] * 20_000
        assert "skew=true" in plan_of(joined)
