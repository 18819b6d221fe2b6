"""Prefix filtering: group sets into families so that similar sets are always in the same family.

Documents built from the same template collide in the same buckets without being near-duplicates.
Their rare shingles distinguish them: with shingles ordered by ascending frequency, the first one
that two similar sets share must leave a long enough suffix in both to reach the required overlap
(Xiao et al., 2008). A family is a connected component of sets that share such a prefix shingle.
Shingles are only counted and looked up, and pairs are never enumerated, so a shingle may occur in
any number of sets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.llm.components import connected_components, with_roots
from hoopframe.operators.joins import lookup_join
from hoopframe.sources.scratch import materialize, stores_result


@stores_result
def set_families(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``(id, family)`` for each id whose set may meet the Jaccard threshold with another.

    Omitted ids, such as those with a null or empty set, are not similar to any other id. All sets
    with the same id belong to the same family.

    Args:
        sets: DataFrame with ``id`` and an array of distinct ``shingles``.
        percent: Minimum Jaccard similarity, as a percentage.
    """
    shingles_df = materialize(sets).selectExpr(
        "id", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    shared_df = shingles_df.groupBy("shingle").count().filter("count > 1")
    # The suffix is this shingle plus all later ones in the set. Unshared shingles are in no suffix.
    suffix_length = F.dense_rank().over(
        Window.partitionBy("id").orderBy(F.desc("count"), "shingle")
    )
    prefix_df = materialize(
        lookup_join(shingles_df, shared_df, ["shingle"], "inner")
        .select("id", "size", "shingle", suffix_length.cast("long").alias("rest"))
        .filter(f"100 * rest >= {percent} * size")
    )
    # If a suffix is too short to match the smallest candidate set, it cannot match a larger one.
    smallest_set_df = prefix_df.groupBy("shingle").agg(
        F.min(F.struct("size", "id")).alias("partner")
    )
    edges_df = (
        lookup_join(prefix_df, smallest_set_df, ["shingle"])
        .filter(f"{100 + percent} * rest >= {percent} * (size + partner.size)")
        .selectExpr("id", "partner.id AS root")
    )
    return with_roots(connected_components(edges_df)).toDF("id", "family")
