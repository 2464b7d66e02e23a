"""Impute missing job labels for test clusters.

A job tends to start at the same hour and to use the same SKUs and machines. A signature is a combination
of such features. For each signature value, the model stores one rule: the most frequent job among the
organisation's labelled clusters with that value. Prediction looks up one rule per signature and takes
a weighted vote, so the cost scales with the number of clusters rather than clusters times jobs.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    negate,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spendspark.functions.columns import ColumnLike
from spendspark.functions.dates import hours_since_epoch, start_of_day
from spendspark.functions.labels import JOB_LABEL, label_value
from spendspark.functions.money import safe_ratio, to_micros
from spendspark.functions.text import empty_to_null
from spendspark.scratch import materialize

CLUSTER_LABEL = "cluster"
MACHINE_LABEL = "host/machine_shape"

# The first signature has no features, so its rule is the baseline: the organisation's most frequent job.
SIGNATURES = (
    (),
    ("start_hour",),
    ("skus",),
    ("services",),
    ("low_sku",),
    ("high_sku",),
    ("low_sku", "high_sku"),
    ("services", "start_hour"),
    ("services", "machines"),
    ("services", "projects"),
    ("services", "size"),
    ("machines", "projects"),
    ("machines", "start_hour"),
    ("machines", "size"),
    ("projects", "start_hour"),
    ("projects", "size"),
    ("start_hour", "size"),
    ("skus", "size"),
)

_CLUSTER_KEY = ["org_id", "cluster_name"]
_RULE_KEY = ["org_id", "signature", "value"]


class ImputationResult(NamedTuple):
    """Predicted jobs for the unlabelled and test splits, and a single row of accuracy metrics on the test split."""

    predictions: DataFrame
    accuracy: DataFrame


def _weighted_mode_job(weight: ColumnLike) -> Column:
    """Return an aggregate that selects the ``job`` with the highest weight, breaking ties by smallest name."""
    return F.min(when(isnotnull("job"), struct(negate(weight), "job")))["job"]


def extract_cluster_features(
    export: DataFrame, job_label: str = JOB_LABEL
) -> DataFrame:
    """Return one row per cluster with its most frequent job label, if any, and features independent of that label."""
    sku_hash = when(isnotnull("sku.description"), xxhash64("sku.description"))
    scalar_features = {
        "row_count": (F.sum, lit(1)),
        "micros": (F.sum, to_micros("cost")),
        "first_usage": (F.min, "usage_start_time"),
        "last_usage": (F.max, "usage_start_time"),
        "low_sku": (F.min, sku_hash),
        "high_sku": (F.max, sku_hash),
    }
    # A cluster is a single test run, so these sets stay small regardless of its row count.
    set_features = {
        "skus": "sku.description",
        "services": "service.description",
        "projects": "project.id",
        "machines": label_value(MACHINE_LABEL, "system_labels"),
    }
    hourly_cost = col("micros") / (
        hours_since_epoch("last_usage") - hours_since_epoch("first_usage") + 1
    )
    return (
        export.withColumn("cluster_name", label_value(CLUSTER_LABEL))
        .where((col("cluster_name") != "") & isnotnull("usage_start_time"))
        .groupBy(*_CLUSTER_KEY, empty_to_null(label_value(job_label)).alias("job"))
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in scalar_features.items()
            ),
            *(collect_set(value).alias(name) for name, value in set_features.items()),
        )
        .groupBy(*_CLUSTER_KEY)
        .agg(
            _weighted_mode_job("row_count").alias("job"),
            *(
                agg_func(name).alias(name)
                for name, (agg_func, _) in scalar_features.items()
            ),
            *(
                xxhash64(sort_array(array_distinct(flatten(collect_list(name))))).alias(
                    name
                )
                for name in set_features
            ),
        )
        .withColumns(
            {
                "start_hour": pmod(hours_since_epoch("first_usage"), 24),
                "size": floor(log2(hourly_cost)),
            }
        )
    )


def _explode_signatures(clusters: DataFrame, *passthrough_cols: str) -> DataFrame:
    signature_hashes = array(*(xxhash64(lit(0), *features) for features in SIGNATURES))
    return clusters.select(
        "org_id",
        *passthrough_cols,
        posexplode(signature_hashes).alias("signature", "value"),
    )


def learn_rules(labelled: DataFrame) -> DataFrame:
    """Return the most frequent ``job`` for each signature value, with a ``weight`` that increases with confidence."""
    confidence = F.max("count") / (F.sum("count") + 1)
    # Integer weights keep the vote totals independent of summation order.
    weight = ceil(F.pow(confidence, 3) * 1_000_000)
    counts = _explode_signatures(labelled, "job").groupBy(*_RULE_KEY, "job").count()
    return counts.groupBy(*_RULE_KEY).agg(
        _weighted_mode_job("count").alias("job"), weight.alias("weight")
    )


def predict_jobs(clusters: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``predicted_job`` and ``baseline_job`` for each cluster whose organisation has rules."""
    return (
        _explode_signatures(clusters, "cluster_name")
        .join(rules, _RULE_KEY)
        .groupBy(*_CLUSTER_KEY, "job")
        .agg(
            F.sum("weight").alias("votes"),
            (F.min("signature") == 0).alias("is_baseline"),
        )
        .groupBy(*_CLUSTER_KEY)
        .agg(
            _weighted_mode_job("votes").alias("predicted_job"),
            F.max(when(col("is_baseline"), col("job"))).alias("baseline_job"),
        )
    )


def impute_jobs(
    export: DataFrame, test_from: date, job_label: str = JOB_LABEL
) -> ImputationResult:
    """Train on labelled clusters that started before ``test_from`` (UTC) and predict jobs for all others."""
    split = (
        when(isnull("job"), "unlabelled")
        .when(col("first_usage") >= start_of_day(test_from), "test")
        .otherwise("training")
    )
    clusters = materialize(
        extract_cluster_features(export, job_label).withColumn("split_name", split)
    )
    is_training = col("split_name") == "training"
    rules = materialize(learn_rules(clusters.where(is_training)))
    predictions = materialize(
        clusters.join(
            predict_jobs(clusters.where(~is_training).drop("job"), rules), _CLUSTER_KEY
        )
    )

    def compute_accuracy(prediction_col: str) -> Column:
        return safe_ratio(count_if(col(prediction_col) == col("job")), count("*"))

    accuracy = predictions.where(col("split_name") == "test").agg(
        count("*").alias("test_clusters"),
        compute_accuracy("predicted_job").alias("accuracy"),
        compute_accuracy("baseline_job").alias("baseline_accuracy"),
    )
    return ImputationResult(
        predictions.select(*_CLUSTER_KEY, "split_name", "row_count", "predicted_job"),
        accuracy,
    )
