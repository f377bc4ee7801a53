"""Test that deduplicating a large table does not add a shuffle of full rows."""

from orderloom.operators import ordering
from orderloom.tables import SELLERS
from orderloom.warehouse import star
from tests.shuffles import measure_shuffle
from tests.support import assert_same_rows


def test_large_dimension_is_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ONE_RANGE_BYTES", 0)
    columns = (
        "string(id % 2900) AS seller_id",
        "'Elm' AS seller_city",
        "'AA' AS seller_state",
    )
    sellers_df = spark.range(3000).selectExpr(*columns).localCheckpoint()

    def build_and_verify():
        dimension_df = star.seller_dimension(sellers_df).select(
            "seller_key", "seller_id"
        )
        assert_same_rows(
            dimension_df, enumerate(sorted(map(str, range(2900))), start=1)
        )

    assert measure_shuffle(spark, build_and_verify).rows < 3100
