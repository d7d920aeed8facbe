"""Nearest-neighbour search for data with any number of popular features, each shared by very many vectors.

If a third of all users rate one item, comparing its raters pairwise is infeasible. Instead, each vector carries its
popular-feature entries in an array, so every candidate pair gets its full cosine without scanning the popular posting
lists. Those entries have a *direction* (their unit vector) and a *share* (their norm over the vector's norm). Vectors
with the same direction and share form a *class*.

1. Build a shortlist of the top candidates for each direction, using popular features only. Classes with one feature in
   common are matched only at the top of its posting list; those with two are matched in that pair's far shorter list.
2. Summarize the candidates outside each shortlist as bounds (``bars``): upper bounds on score, with lower bounds on id.
3. Compare each query vector with its shortlist and with all vectors that share a non-popular feature. Its result is
   final if no bound could outrank its last neighbour, by rounded score and then id. Unresolved queries are retried
   with a longer shortlist, or fall back to a full search.

The cost is linear when directions repeat, or when few vectors have two popular features in common. Otherwise it
approaches that of a full search, as it must for any exact method.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    exists,
    explode,
    forall,
    greatest,
    inline,
    lit,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tallyrec.functions.numeric import RANK_SCALE, round_for_ranking
from tallyrec.functions.tiles import CARRIED_COLUMN
from tallyrec.limits import HOT_FEATURE_RATINGS
from tallyrec.operators.ranking import order_by_score_desc, top_k, with_rank
from tallyrec.operators.skew import skew_join
from tallyrec.operators.sparse_product import (
    MAX_SCORE_ONLY_ENTRIES,
    apply_score_only_entries,
    count_posting_list_lengths,
    build_blocking_entries,
    multiply,
)
from tallyrec.scratch import materialize

_MAX_SHORTLIST_SIZE = 999
_RESULT_COLUMNS = ["id", "other", "score", "rank"]


def nearest_by_shortlists(
    queries: DataFrame, index: DataFrame, k: int, quality: float = 1.0
) -> DataFrame:
    """Return each query's ``k`` nearest vectors as ``id``, ``other``, ``score`` (the cosine) and ``rank``.

    Every query vector must also be in the index.

    :param quality: approximation ratio. Below 1, the cosine at each rank need only reach this fraction of the exact
        result, if that is positive.
    """
    members = _group_by_direction(index)
    results = []
    shortlist_size = 2 * k + 2 if quality == 1 else k + 1
    while shortlist_size <= _MAX_SHORTLIST_SIZE:
        query_members = (
            members
            if queries is index
            else members.join(queries.select("id").distinct(), "id", "left_semi")
        )
        shortlists, bounds = _build_shortlists(query_members, members, shortlist_size)
        query_entries, index_entries = apply_score_only_entries(queries, index, members)
        query_entries = query_entries.unionByName(
            build_blocking_entries(query_members, col("leader")),
            allowMissingColumns=True,
        )
        index_entries = index_entries.unionByName(
            build_blocking_entries(shortlists, col("leader")), allowMissingColumns=True
        )
        neighbours = materialize(
            multiply(materialize(query_entries), materialize(index_entries), k).select(
                *_RESULT_COLUMNS
            )
        )

        cutoffs = query_members.join(neighbours.filter(col("rank") == k), "id", "left")
        unresolved = skew_join(
            cutoffs, bounds, "leader", keys_like=query_members
        ).filter(exists("bars", _outranks_cutoff(quality)))
        unresolved = materialize(unresolved.select("id"))
        results.append(neighbours.join(unresolved, "id", "left_anti"))
        n_unresolved = unresolved.count()
        if not n_unresolved:
            return reduce(DataFrame.unionByName, results)
        queries = skew_join(queries, unresolved, "id", "left_semi")
        shortlist_size = 4 * shortlist_size
        if n_unresolved <= shortlist_size:
            break
    return reduce(
        DataFrame.unionByName,
        [*results, multiply(queries, index, k).select(*_RESULT_COLUMNS)],
    )


def _outranks_cutoff(quality: float):
    def outranks(bound: Column) -> Column:
        max_score = round_for_ranking(col("share") * bound["value"])
        cutoff = round_for_ranking(col("score"))
        if quality < 1:
            return quality * max_score > greatest(cutoff, lit(0))
        return cutoff.isNull() | (
            struct(-max_score, bound["id"].alias("other")) < struct(-cutoff, "other")
        )

    return outranks


def _scale_entries(entries: Column | str, factor: Column) -> Column:
    # Adding 0.0 normalizes -0.0 to 0.0, so that equal directions have equal hashes.
    return transform(
        entries, lambda entry: entry.withField("value", entry["value"] * factor + 0.0)
    )


def _group_by_direction(index: DataFrame) -> DataFrame:
    """Collect each vector's popular-feature entries, and add the smallest id with the same direction as ``leader``.

    Vectors with too many such entries are omitted. They stay in the popular posting lists, and are compared with every
    vector in those lists.
    """
    popular_features = materialize(
        count_posting_list_lengths(index).filter(
            col("length") > HOT_FEATURE_RATINGS.of(index.sparkSession)
        )
    )
    entries = top_k(
        skew_join(index, popular_features, "feature", "left_semi"),
        "id",
        ["feature"],
        MAX_SCORE_ONLY_ENTRIES + 1,
    )
    subvectors = entries.groupBy("id", "norm").agg(
        sort_array(collect_list(struct("feature", "value"))).alias(CARRIED_COLUMN),
        sqrt(F.sum(col("value") * col("value"))).alias("length"),
    )
    direction = _scale_entries(CARRIED_COLUMN, zeroifnull(try_divide(lit(1), "length")))
    subvectors = subvectors.withColumns(
        {"direction": direction, "share": col("length") / col("norm")}
    )
    subvectors = materialize(
        subvectors.filter(size(CARRIED_COLUMN) <= MAX_SCORE_ONLY_ENTRIES).drop("length")
    )
    return materialize(
        skew_join(
            subvectors,
            subvectors.groupBy("direction").agg(F.min("id").alias("leader")),
            "direction",
        )
    )


def _build_shortlists(
    query_members: DataFrame, members: DataFrame, shortlist_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the shortlist for each queried ``leader``, and the bounds (``bars``) on the candidates it excludes.

    A bound's ``value`` times a query's share is an upper bound on the cosine. Its ``id`` is null if no bound on ids
    is known.
    """
    class_keys = ["leader", "share"]
    classes = members.groupBy(*class_keys, "direction").agg(F.min("id").alias("id"))
    # Within a direction, positive products rank by largest share, negative ones by smallest share, and zeros by id.
    orderings = ([desc("share")], ["share"], ["id"])
    classes = reduce(
        DataFrame.unionByName,
        (
            top_k(classes, "leader", ordering, shortlist_size + 1)
            for ordering in orderings
        ),
    )
    classes = materialize(
        classes.drop("rank")
        .distinct()
        .withColumn(CARRIED_COLUMN, _scale_entries("direction", col("share")))
    )
    directions = query_members.select(
        col("leader").alias("id"), col("direction").alias(CARRIED_COLUMN)
    ).distinct()
    top_classes, class_bounds = _find_top_classes(
        materialize(directions), classes, shortlist_size
    )

    top_members = top_k(members, class_keys, ["id"], shortlist_size + 1).select(
        *class_keys, "id", "norm", CARRIED_COLUMN
    )
    top_members = top_members.join(
        classes.select(*class_keys, col("id").alias("class")), class_keys
    ).drop(*class_keys)
    ranked = materialize(
        with_rank(
            skew_join(top_classes, materialize(top_members), "class"),
            "leader",
            order_by_score_desc("value", "id"),
        )
    )
    member_bounds = (
        ranked.filter(col("rank") > shortlist_size)
        .groupBy("leader", "value")
        .agg(F.min("id").alias("id"))
    )
    bounds = (
        member_bounds.unionByName(class_bounds)
        .groupBy("leader")
        .agg(collect_set(struct("value", "id")).alias("bars"))
    )
    return ranked.filter(col("rank") <= shortlist_size), bounds


def _find_top_classes(
    directions: DataFrame, classes: DataFrame, shortlist_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the top ``shortlist_size`` classes per ``leader`` with their ``value``, and bounds on all other classes."""
    weights = classes.select("id", CARRIED_COLUMN, inline(CARRIED_COLUMN)).withColumn(
        "sign", explode(lit([-1.0, 0.0, 1.0]))
    )
    weights = weights.withColumn("pull", col("sign") * col("value"))
    top_postings = materialize(
        top_k(weights, ["feature", "sign"], [desc("pull"), "id"], shortlist_size + 1)
    )
    query_entries = directions.select(
        "id", CARRIED_COLUMN, inline(CARRIED_COLUMN)
    ).withColumn("sign", signum("value"))

    def assign_blocks(vectors: DataFrame, head_entries: DataFrame) -> DataFrame:
        features = explode(col(CARRIED_COLUMN)["feature"])
        pairs = (
            vectors.withColumn("a", features)
            .withColumn("b", features)
            .filter(col("a") < col("b"))
        )
        return build_blocking_entries(pairs, struct("a", "b")).union(
            build_blocking_entries(head_entries, struct("feature", "sign", lit("head")))
        )

    query_blocks = assign_blocks(directions, query_entries)
    class_blocks = assign_blocks(
        classes, top_postings.filter(col("rank") <= shortlist_size)
    )
    ranked = materialize(
        multiply(query_blocks, class_blocks, shortlist_size + 1, same_ids=False).select(
            *_RESULT_COLUMNS
        )
    )

    tail_bounds = top_postings.filter(col("rank") > shortlist_size).select(
        "feature", "sign", "pull", col("id").alias("other")
    )
    tail_bounds = skew_join(query_entries, tail_bounds, ["feature", "sign"]).select(
        "id", "other", F.abs("value") * col("pull")
    )
    bounds = (
        ranked.filter(col("rank") > shortlist_size)
        .drop("rank")
        .union(tail_bounds)
        .join(directions, "id")
    )
    # The id bound holds only when every product is 0, as only then were the classes truncated strictly by id.
    is_ranked_by_id = forall(CARRIED_COLUMN, lambda entry: entry["value"] == 0)
    bounds = bounds.select(
        "id", col("score") + 1 / RANK_SCALE, when(is_ranked_by_id, col("other"))
    )
    top_classes = ranked.filter(col("rank") <= shortlist_size).drop("rank")
    return top_classes.toDF("leader", "class", "value"), bounds.toDF(
        "leader", "value", "id"
    )
