"""Audit samples that preserve the sponsor hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.inputs import Inputs
from branchwise.operators.toplines import assign_toplines

_HASH_BUCKETS = 2**32


def branch_sample(
    spark: SparkSession, data_dir: str, *, probability: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample branches with the given probability, keeping all their accounts in every campaign.

    Sampling uses a hash of the seed and topline id, so it is deterministic and needs no shuffle.
    """
    if not 0 <= probability <= 1:
        raise ValueError(f"probability {probability} is not between 0 and 1")
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), "topline_id"), F.lit(_HASH_BUCKETS))
    return (
        assign_toplines(Inputs(spark, data_dir).roster("sponsor_id"))
        .filter(
            F.col("topline_id").isNotNull()
            & (hash_bucket < probability * _HASH_BUCKETS)
        )
        .select(*ACCOUNT_KEY_COLUMNS, "sponsor_id", "topline_id")
    )
