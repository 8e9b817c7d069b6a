"""Group near-duplicate documents by the weighted Jaccard similarity of their bags of word shingles.

1. Deduplicate documents with identical bags.
2. Hash similar bags into shared buckets with BagMinHash LSH bands.
3. Verify each bucket member against a single pivot, so the number of comparisons stays linear in
   the bucket size.
4. Run an exact prefix-filter join on the members of buckets that are still disconnected, to find
   any missed links. Shared boilerplate ranks last, so it generates no candidate pairs.
5. Compute the connected components of the verified links. Each component is a class.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lastro.llm import bag_minhash
from lastro.llm.batches import limit_arrow_batch_size
from lastro.llm.components import find_component_roots
from lastro.llm.joins import join_skewed, semi_join_ids, anti_join_ids
from lastro.operators.skew import join_lookup
from lastro.storage import Materializer, materialize, scratch_space

# Rows that share a token are salted into blocks of about this size, each with its own join key.
_ROWS_PER_BLOCK = 256
# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-12


def find_near_duplicate_classes(
    documents: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 40,
    band_size: int = 6,
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (smallest id in its class) and ``is_duplicate``.

    Two documents are linked if their shingle multisets have a similarity of at least ``threshold``,
    and a class is a connected component. Every link is verified on the full bags. The default bands
    miss about five in a million pairs at the threshold, and far fewer at 0.85.

    Text is split on whitespace and lower-cased. A text shorter than ``shingle_words`` forms a single
    shingle, and all null, empty and blank texts form one class. Duplicate rows each get the same
    result. A row with a null id has no class and is not marked as a duplicate. Extra columns are
    ignored. Empty input produces empty output.
    """
    limit_arrow_batch_size(documents.sparkSession)
    threshold -= _ROUNDING_TOLERANCE
    sketch = bag_minhash.minhash_sketch(shingle_words, bands, band_size)
    sketched_docs = documents.select("doc_id", sketch.alias("sketch")).select(
        "doc_id", "sketch.*"
    )
    with scratch_space() as store:
        sketches = store(sketched_docs, "sketches")
        unique_sketches = store(_deduplicate_by_digest(sketches), "originals")
        members = store(_find_shared_buckets(unique_sketches), "members")
        candidate_docs = semi_join_ids(
            documents.select("doc_id", "text"), members.filter("is_first")
        )
        tokens = bag_minhash.shingle_tokens(shingle_words)
        bags = store(candidate_docs.select("doc_id", tokens.alias("tokens")), "bags")

        pivot_links = store(
            _verify_pairs(_generate_pivot_pairs(members), bags, threshold), "spokes"
        )
        unresolved = store(_find_unresolved_members(members, pivot_links), "unsettled")
        cross_star_links = _find_cross_star_links(
            unresolved, semi_join_ids(bags, unresolved), threshold, store
        )
        roots = find_component_roots(
            pivot_links.select("doc_id", "other").union(cross_star_links), store
        )

        classes = unique_sketches.join(roots, "doc_id", "left").select(
            "digest", coalesce("root", "doc_id").alias("root")
        )
        class_id = when(col("doc_id").isNotNull(), col("root"))
        result = join_lookup(
            sketches.select("doc_id", "digest"), classes, ["digest"], "left"
        ).select(
            "doc_id",
            class_id.alias("class_id"),
            (~class_id.eqNullSafe(col("doc_id"))).alias("is_duplicate"),
        )
        return materialize(result, "classes")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each class, with all its columns.

    See :func:`find_near_duplicate_classes` for ``options`` and edge cases. Rows that share an id are
    deduplicated. All rows with a null id are kept.
    """
    classes = find_near_duplicate_classes(documents, **options).filter(
        col("doc_id").isNotNull()
    )
    duplicate_ids = materialize(
        classes.groupBy("doc_id")
        .agg(F.min("is_duplicate").alias("is_duplicate"), count("*").alias("rows"))
        .filter(col("is_duplicate") | (col("rows") > 1)),
        "surplus",
    )
    unique_docs = anti_join_ids(documents, duplicate_ids)
    repeated_roots = duplicate_ids.filter(~col("is_duplicate"))
    if repeated_roots.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_ids(documents, repeated_roots).dropDuplicates(["doc_id"])
    )


def _deduplicate_by_digest(sketches: DataFrame) -> DataFrame:
    return (
        sketches.filter(col("doc_id").isNotNull())
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets"))
    )


def _find_shared_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return members of multi-document buckets; ``company`` sums each one's shared bucket sizes."""
    memberships = unique_sketches.select("doc_id", explode("buckets").alias("bucket"))
    bucket_sizes = memberships.groupBy("bucket").agg(count("*").alias("population"))
    doc_window = Window.partitionBy("doc_id")
    return join_skewed(
        memberships, bucket_sizes.filter(col("population") > 1), "bucket"
    ).withColumns(
        {
            "company": F.sum("population").over(doc_window),
            "is_first": col("bucket") == F.min("bucket").over(doc_window),
        }
    )


def _generate_pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair every member with its bucket's pivot, ``other``.

    The pivot is the member with the largest total bucket size (``company``). Among edited copies
    this is the original, which is more similar to each copy than the copies are to each other.
    """
    pivots = members.groupBy("bucket").agg(
        F.max(struct("company", "doc_id")).alias("pivot")
    )
    return (
        join_skewed(members, pivots, "bucket")
        .select("doc_id", col("pivot.doc_id").alias("other"), "pivot.company")
        .filter(col("doc_id") != col("other"))
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Keep the (doc_id, other) pairs whose exact weighted Jaccard similarity meets ``threshold``."""
    other_bags = bags.select(
        col("doc_id").alias("other"), col("tokens").alias("other_tokens")
    )
    paired_bags = join_skewed(join_skewed(pairs, bags, "doc_id"), other_bags, "other")
    overlap = size(array_intersect("tokens", "other_tokens"))
    total_size = size("tokens") + size("other_tokens")
    return paired_bags.filter(
        overlap * (1 + threshold) >= total_size * threshold
    ).select(*pairs.columns)


def _find_unresolved_members(members: DataFrame, pivot_links: DataFrame) -> DataFrame:
    """Return (doc_id, star) for the members of buckets not yet known to be connected.

    ``star`` is the id of the document's top-ranked linked pivot, or its own id if it has none.
    """
    top_pivots = pivot_links.groupBy("doc_id").agg(
        F.max(struct("company", "other"))["other"].alias("hub")
    )
    # Skip buckets of size two, since their only pair has already been checked.
    member_stars = (
        members.filter(col("population") > 2)
        .join(top_pivots, "doc_id", "left")
        .select("bucket", "doc_id", coalesce("hub", "doc_id").alias("star"))
    )
    bucket_status = member_stars.groupBy("bucket").agg(
        (F.min("star") != F.max("star")).alias("divided")
    )
    return (
        join_skewed(member_stars, bucket_status.filter("divided"), "bucket")
        .select("doc_id", "star")
        .distinct()
    )


def _find_cross_star_links(
    stars: DataFrame, bags: DataFrame, threshold: float, store: Materializer
) -> DataFrame:
    """Find all links between documents in different stars using PPJoin (Xiao et al., 2008).

    A token's largest star is not self-joined, so the cost stays linear for a large group of near
    duplicates.
    """
    prefixes = store(
        _extract_prefix_tokens(bags, threshold).join(stars, "doc_id"), "prefixes"
    )
    cross_star_tokens = (
        prefixes.groupBy("token", "star")
        .count()
        .groupBy("token")
        .agg(
            count("*").alias("stars"),
            F.max(struct("count", "star"))["star"].alias("largest"),
            ceil(F.sum("count") / _ROWS_PER_BLOCK).alias("blocks"),
        )
        .filter(col("stars") > 1)
    )
    postings = store(join_skewed(prefixes, cross_star_tokens, "token"), "holders")
    salted_postings = postings.withColumn("block", pmod(xxhash64("doc_id"), "blocks"))
    replicated_postings = postings.filter(col("star") != col("largest")).withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    # The overlap is bounded by the tokens remaining in either bag from the first common token on.
    positional_filter = least("a.left", "b.left") * (1 + threshold) >= threshold * (
        col("a.weight") + col("b.weight")
    )
    id_columns = "a.doc_id", "b.doc_id"
    candidate_pairs = (
        replicated_postings.alias("a")
        .join(salted_postings.alias("b"), ["token", "block"])
        .filter((col("a.star") != col("b.star")) & positional_filter)
        .select(
            greatest(*id_columns).alias("doc_id"), least(*id_columns).alias("other")
        )
        .distinct()
    )
    return store(_verify_pairs(candidate_pairs, bags, threshold), "hidden-links")


def _extract_prefix_tokens(bags: DataFrame, threshold: float) -> DataFrame:
    """Return each bag's rarest shared tokens, at least one of which any similar bag must contain.

    ``left`` is the number of tokens from the current one onward, and ``weight`` is the bag size.
    """
    tokens = bags.select(
        "doc_id", size("tokens").alias("weight"), explode("tokens").alias("token")
    )
    shared_tokens = tokens.groupBy("token").count().filter(col("count") > 1)
    rarest_first = sort_array(collect_list(struct("count", "token")))["token"]
    return (
        join_skewed(tokens, shared_tokens, "token")
        .groupBy("doc_id", "weight")
        .agg(count("*").alias("shared"), rarest_first.alias("tokens"))
        .select(
            "doc_id", "weight", "shared", posexplode("tokens").alias("rarer", "token")
        )
        .select(
            "doc_id", "weight", "token", (col("shared") - col("rarer")).alias("left")
        )
        .filter(col("left") >= threshold * col("weight"))
    )
