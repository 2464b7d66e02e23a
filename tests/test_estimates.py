"""Tests that sketch-based estimates stay within their error bounds."""

import pytest
from pyspark.sql.functions import array, col, floor, format_string, lit, log, struct

from spendspark.operators import gcp_labels


def test_label_cardinality_estimate_is_within_error_bound_across_scales(spark):
    org_id = floor(log(1.5, col("id") + 1))
    label = struct(
        lit("instance").alias("key"), format_string("vm-%d", "id").alias("value")
    )
    export_df = spark.range(300_000).withColumns(
        {"org_id": org_id, "cost": lit(1.0), "labels": array(label)}
    )
    for row in gcp_labels.estimate_cardinality(export_df, ["labels"]).collect():
        assert abs(row.value_estimate - row.entry_count) <= max(
            1, 0.05 * row.entry_count
        )
