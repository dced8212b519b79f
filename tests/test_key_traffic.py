"""Hash keys are looked up and validated without being shuffled as strings. All test keys are synthetic."""

from starwright.functions.keys import packed_key, unpacked_key
from starwright.model import DIM_CONTENTS, FACT_CONTENT_CREATION
from starwright.operators.constraints import foreign_key_checks, row_checks
from tests.support import assert_same_rows, get_shuffle_bytes


def test_key_packing_round_trips(spark):
    keys = [None, "", "NA", "a" * 15, "a" * 16, " " + "a" * 16, "ñ" * 8]
    keys += ["61" * 16, "ab" * 16, "AB" * 16, "ab" * 16 + "\n"]
    df = spark.createDataFrame([(key,) for key in keys], "key STRING")
    assert_same_rows(
        df.withColumn("key", packed_key("key")).distinct().select(unpacked_key("key")),
        df,
    )


def test_validation_shuffles_fewer_bytes_than_string_keys(
    spark, warehouse, as_if_large
):
    num_rows = 20_000
    orphan_row = ("f" * 32, "NA", 20250101)
    fact_df = spark.range(num_rows).selectExpr(
        "md5(string(id)) content_key", "md5(string(-id)) account_key", "1 date_key"
    )
    warehouse.store(DIM_CONTENTS.name, fact_df.select("content_key"))
    valid_df = warehouse.store(FACT_CONTENT_CREATION, fact_df)
    invalid_df = warehouse.store(
        FACT_CONTENT_CREATION,
        fact_df.union(spark.createDataFrame([orphan_row, orphan_row], fact_df.schema)),
    )

    def assert_violations(df, duplicates, orphans):
        assert_same_rows(
            row_checks(FACT_CONTENT_CREATION, df)["duplicate_key"], duplicates
        )
        assert_same_rows(
            foreign_key_checks(df, [DIM_CONTENTS], warehouse)["orphan_content_key"],
            orphans,
        )

    bytes_before = get_shuffle_bytes(spark)
    assert_violations(valid_df, [], [])
    assert get_shuffle_bytes(spark) - bytes_before < 70 * num_rows
    assert_violations(invalid_df, [(*orphan_row, 2)], [orphan_row[:1]])
