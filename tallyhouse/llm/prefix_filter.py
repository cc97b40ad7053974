"""Exact prefix filter for sets that overlap heavily without being similar, such as paragraphs sharing boilerplate.

With shingles sorted by ascending frequency, the first common shingle of two similar sets lies in a short prefix of both
(Bayardo, Ma and Srikant, WWW 2007). If that shingle is rare, comparing the few sets that contain it finds the pair.
Otherwise the two share only frequent shingles, and all sets with the same frequent shingles and size can be compared
through a single representative.
"""

from pyspark.sql import DataFrame

from tallyhouse.llm.joins import salted_join
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.sources.scratch import materialize


def split_by_rarity(
    shingle_sets: DataFrame, min_similarity: float, rare_holders: int
) -> DataFrame:
    """Return the sets that may have a match, with their shingles split by frequency.

    The input must be materialized, with columns ``digest``, ``shingles`` (distinct) and ``total`` (their count).
    In the output, ``skeleton`` holds the shingles found in more than ``rare_holders`` sets, and ``tiles`` holds blocking
    keys shared by at most that many sets. Two similar sets either share a blocking key or overlap only in ``skeleton``.
    """
    postings = project(shingle_sets, "digest", "total", shingle="explode(shingles)")
    shingle_counts = aggregate_by(
        postings, ["shingle"], copies="count(*)", holders="bit_xor(xxhash64(digest))"
    )
    shared_postings = salted_join(
        postings,
        materialize(shingle_counts.filter("copies > 1"), "shared-shingles"),
        "shingle",
        "digest",
    )
    sort_by_frequency = "sort_array(collect_list(struct(copies, holders, shingle)))"
    sorted_sets = aggregate_by(
        shared_postings, ["digest", "total"], shared=sort_by_frequency
    )
    in_rare_prefix = f"_one.copies <= {rare_holders} AND (size(shared) - _at) / total >= {min_similarity}D"
    candidates = project(
        sorted_sets.filter(f"size(shared) / total >= {min_similarity}D"),
        "digest",
        "total",
        tiles=f"array_distinct(filter(shared, (_one, _at) -> {in_rare_prefix}).holders)",
        skeleton=f"filter(shared, _one -> _one.copies > {rare_holders}).shingle",
    )
    return materialize(candidates, "skeletons")
