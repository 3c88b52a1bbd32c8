"""Find each title's most similar title by the same author, using an exact Jaccard similarity join.

Comparing all of an author's titles is quadratic, so candidate pairs are pruned in ways that never
drop a best match:

* An n-gram unique to one title cannot be shared, so it only counts toward that title's size. Titles
  with the same shared n-grams and size form one *gram set* (ID column ``shape``), searched once.
* With n-grams sorted by ascending frequency, similar sets share an n-gram in their prefixes (prefix
  filtering: Bayardo, Ma and Srikant, WWW 2007). Sets that share a prefix n-gram form a *bucket*.
* Each set is first scored against its most likely candidates. This gives a similarity lower bound
  (``floor``), and the set stops probing wherever size and overlap bounds rule out reaching it.
* Only small buckets are compared pairwise. An oversized bucket that is still probed is split on
  another shared n-gram, and the step repeats. Buckets that remain oversized after a few splits are
  compared in full with a salted join.
* A long set in oversized buckets probes by signature instead, if that yields fewer candidates; see
  :mod:`shelfstat.operators.title_signatures`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    stack,
    struct,
    when,
    zeroifnull,
)

from shelfstat import settings
from shelfstat.functions.text import title_grams
from shelfstat.operators.reports import filter_known_authors
from shelfstat.operators.title_signatures import (
    min_overlap,
    num_gram_partitions,
    generate_signatures,
)
from shelfstat.scaling.hot_keys import HotKeys
from shelfstat.scaling.joins import join_lookup, salted_join
from shelfstat.sources.scratch import Measured, checkpoint

_MOST_SHARED_GRAMS = 4
# Splitting multiplies a gram set's rows by its length, so longer sets are not split.
_LONGEST_SPLIT = 32
_MASK = ("bits_0", "bits_1", "bits_2", "bits_3")
_BUCKET = ("is_long", "bucket")
_ENTRY = (*_BUCKET, "shape", "size", "rest", "mask", "floor", "tie_break")


def closest_similar_title(
    books: DataFrame, threshold: float = 0.5, bucket_size: int = 512
) -> DataFrame:
    """Return ``author, title, closest_title, similarity`` for best matches that meet ``threshold``.

    Ties go to the title that sorts first. Buckets larger than ``bucket_size`` are treated as
    oversized; this setting only affects performance.
    """
    titles = checkpoint(_titles_with_shared_grams(books, threshold)).frame
    gram_sets = checkpoint(
        titles.groupBy("grams", "size")
        .agg(F.min("title").alias("shape_title"))
        .withColumns({"shape": monotonically_increasing_id(), "mask": _gram_bitmask()})
    )
    members = checkpoint(
        join_lookup(titles, gram_sets, ["grams", "size"]).drop("mask")
    ).frame
    matches = _GramSetSearch(gram_sets, threshold, bucket_size).best_matches()
    cross_set_matches = join_lookup(members, matches, ["shape"], "inner").select(
        "author", "title", "closest_title", "similarity"
    )
    return _best_match_per_key(
        cross_set_matches.unionByName(_match_within_gram_sets(members, threshold)),
        "author",
        "title",
    )


def _titles_with_shared_grams(books: DataFrame, threshold: float) -> DataFrame:
    """Return ``author, title, size, grams``, with shared n-gram IDs sorted rarest first."""
    distinct_titles = (
        filter_known_authors(books).select("author", "title").dropna().distinct()
    )
    titles = checkpoint(
        distinct_titles.withColumn("grams", title_grams("title")).withColumns(
            {"size": F.size("grams"), "title_id": monotonically_increasing_id()}
        )
    ).frame
    exploded_grams = titles.select(
        "title_id", "size", "author", explode("grams").alias("gram")
    )
    shared_grams = (
        exploded_grams.groupBy("author", "gram")
        .count()
        .filter(col("count") > 1)
        .withColumn("gram_id", monotonically_increasing_id())
    )
    grams_by_frequency = sort_array(collect_list(struct("count", "gram_id")))
    return (
        join_lookup(exploded_grams, shared_grams, ["author", "gram"], "inner")
        .groupBy("title_id", "size")
        .agg(grams_by_frequency.gram_id.alias("grams"))
        .filter(F.size("grams") / col("size") >= threshold)
        .join(titles.select("title_id", "author", "title"), "title_id")
        .drop("title_id")
    )


def _match_within_gram_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Match each gram set's first title in sort order with its other titles, in both directions."""
    similarity = _jaccard(F.size("grams"), col("size"), col("size"))
    symmetric_pairs = stack(lit(2), "title", "shape_title", "shape_title", "title")
    return members.filter(
        (col("title") != col("shape_title")) & (similarity >= threshold)
    ).select(
        "author",
        similarity.alias("similarity"),
        symmetric_pairs.alias("title", "closest_title"),
    )


class _GramSetSearch:
    """Nearest-neighbor search over gram sets.

    Operates on entries, one per gram set and bucket. ``bucket`` lists the leading n-grams that its
    sets have in common, and ``rest`` counts the set's n-grams after the last of those.
    ``floor`` is the lower bound on similarity that a candidate must meet. It is null once the set
    has stopped probing the bucket and remains there only as a candidate for other sets.
    """

    def __init__(self, gram_sets: Measured, threshold: float, bucket_size: int):
        self.shapes = gram_sets
        self.threshold = threshold
        self.bucket_size = bucket_size

    def best_matches(self) -> Measured:
        """Return ``shape, closest_title, similarity`` for each gram set that has a match."""
        is_oversized = col("members") > self.bucket_size
        entries, best = self._first_entries(), None
        for depth in range(1, _MOST_SHARED_GRAMS + 1):
            buckets = checkpoint(self._buckets(entries), crowded=count_if(is_oversized))
            entries = join_lookup(entries, buckets, _BUCKET, "inner")
            if best is None and not buckets.metrics["crowded"]:
                return self._improve(best, self._pairs(entries))

            entries = checkpoint(entries).frame
            best = self._improve(best, self._promising_pairs(entries, is_oversized))
            can_split = is_oversized & ~col("is_long") & lit(depth < _MOST_SHARED_GRAMS)
            is_oversized_long = is_oversized & col("is_long")
            active = checkpoint(
                self._still_searched(entries, best),
                split=count_if(can_split),
                long=count_if(is_oversized_long),
            )
            to_compare = active.frame.filter(~can_split & ~is_oversized_long).select(
                *_ENTRY, "searchers"
            )
            if active.metrics["long"]:
                to_compare = to_compare.unionByName(
                    self._cheaper_buckets(active.frame.filter(is_oversized_long))
                )
            best = self._improve(best, self._pairs(to_compare))
            if not active.metrics["split"]:
                break
            entries = self._split(active.frame.filter(can_split))
        return best

    def _first_entries(self) -> DataFrame:
        """Build initial entries, separately for short sets and sets that could match a long one."""
        size = col("size")
        length_classes = array(
            when(size <= _LONGEST_SPLIT, False),
            when(size > _LONGEST_SPLIT * self.threshold, True),
        )
        root_entries = self.shapes.frame.withColumns(
            {
                "bucket": array().cast("array<bigint>"),
                "rest": F.size("grams"),
                "floor": lit(self.threshold),
                "least_floor": lit(self.threshold),
                "tie_break": when(size <= _LONGEST_SPLIT, col("shape_title")),
            }
        )
        return self._add_gram(
            root_entries.withColumn("is_long", explode(array_compact(length_classes)))
        )

    def _cheaper_buckets(self, entries: DataFrame) -> DataFrame:
        """Return entries where each set probes by prefix or by signature, whichever is cheaper."""
        size, lower_bound = col("size"), col("floor")
        prefix_costs = entries.groupBy("shape").agg(
            F.max(lower_bound).alias("floor"),
            F.sum(when(lower_bound > 0, col("members"))).alias("cost"),
        )
        gram_sets = join_lookup(
            prefix_costs,
            self.shapes.select("shape", "grams", "size", "mask"),
            ["shape"],
        )
        num_tasks = settings.shuffle_partitions(entries.sparkSession)
        num_partitions = when(
            lower_bound > 0, num_gram_partitions(size, self.threshold)
        )
        gram_sets = checkpoint(
            gram_sets.repartition(num_tasks, "shape"), parts=collect_set(num_partitions)
        )

        probe_signatures = generate_signatures(
            gram_sets.frame.filter(num_partitions > 0),
            num_partitions,
            min_overlap(size, lower_bound),
        )
        partition_counts = explode(lit(gram_sets.metrics["parts"]).cast("array<int>"))
        overlap = greatest(min_overlap(size, self.threshold), 2 * col("used") + 1)
        # Length filter: a title that probes with too few gram partitions is too short to match.
        length_filter = (4 * col("used") + 1) / self.threshold >= size * self.threshold
        to_index = gram_sets.frame.withColumn("used", partition_counts).filter(
            length_filter
        )
        index_signatures = generate_signatures(to_index, col("used"), overlap).drop(
            "used", "floor"
        )
        signatures = checkpoint(
            probe_signatures.unionByName(index_signatures, allowMissingColumns=True)
        ).frame

        counts = signatures.groupBy("signature").agg(
            count(lower_bound).alias("searchers"),
            count_if(lower_bound.isNull()).alias("listed"),
        )
        matched = join_lookup(
            signatures,
            counts.filter("searchers > 0 AND listed > 0"),
            ["signature"],
            "inner",
        )
        signature_costs = (
            matched.filter(lower_bound > 0)
            .groupBy("shape")
            .agg(F.sum("listed").alias("partners"))
        )
        with_costs = join_lookup(
            gram_sets.frame.filter(num_partitions > 0), signature_costs, ["shape"]
        )
        cheaper_by_signature = with_costs.filter(zeroifnull("partners") < col("cost"))
        reassigned = checkpoint(
            cheaper_by_signature.select("shape", lit(True).alias("moved"))
        )

        entry_columns = {
            "is_long": lit(True),
            "bucket": array("signature", "signature"),
        }
        entry_columns |= {"rest": size, "tie_break": lit(None).cast("string")}
        signature_entries = join_lookup(matched, reassigned, ["shape"]).filter(
            "floor IS NULL OR moved"
        )
        prefix_lower_bound = when(isnull("moved"), lower_bound)
        return (
            signature_entries.withColumns(entry_columns)
            .unionByName(
                join_lookup(entries, reassigned, ["shape"]).withColumn(
                    "floor", prefix_lower_bound
                ),
                True,
            )
            .select(*_ENTRY, "searchers")
        )

    def _split(self, entries: DataFrame) -> DataFrame:
        with_grams = join_lookup(
            entries, self.shapes.select("shape", "grams"), ["shape"]
        )
        return checkpoint(self._add_gram(with_grams)).frame

    @staticmethod
    def _add_gram(entries: DataFrame) -> DataFrame:
        """Extend each bucket key by every later n-gram that leaves enough to meet a lower bound."""
        required_overlap = min_overlap(col("size"), col("least_floor"))
        prefix_length = least(
            "rest", F.size("bucket") + col("rest") - required_overlap + 1
        )
        next_grams = F.slice(
            "grams", F.size("grams") - col("rest") + 1, greatest(prefix_length, lit(0))
        )
        updated_columns = {
            "bucket": array_append("bucket", col("gram")),
            "rest": col("rest") - col("skipped") - 1,
        }
        exploded = entries.select(
            *_ENTRY, posexplode(next_grams).alias("skipped", "gram")
        )
        return exploded.withColumns(updated_columns).select(*_ENTRY)

    @staticmethod
    def _buckets(entries: DataFrame) -> DataFrame:
        buckets = entries.groupBy(*_BUCKET).agg(
            count("*").alias("members"),
            count("floor").alias("searchers"),
            F.min("size").alias("least_size"),
            min_by("shape", struct("size", "tie_break", "shape")).alias("shortest"),
        )
        return buckets.filter((col("members") > 1) & (col("searchers") > 0))

    def _promising_pairs(self, entries: DataFrame, crowded: Column) -> DataFrame:
        """Pair each set with its top candidate by upper bound and its oversized buckets' shortest.

        The shortest set is also the best of the candidates that share only the bucket's n-grams,
        which a split would drop.
        """
        candidates = self._pairs(entries.filter(~crowded))
        top_candidates = candidates.groupBy("shape").agg(
            max_by("other_shape", "at_most")
        )
        symmetric_pairs = stack(lit(2), "shape", "shortest", "shortest", "shape")
        non_shortest = entries.filter(crowded & (col("shape") != col("shortest")))
        return non_shortest.select(symmetric_pairs.alias("shape", "other_shape")).union(
            top_candidates
        )

    def _still_searched(self, entries: DataFrame, best: Measured) -> DataFrame:
        """Raise lower bounds to the best scores so far, and prune buckets where none can be met."""
        overlap = F.size("bucket") + col("rest")
        upper_bound = _jaccard(overlap, col("size"), greatest("least_size", overlap))
        lower_bound = coalesce("similarity", lit(self.threshold))
        updated = join_lookup(
            entries, best.select("shape", "similarity"), ["shape"]
        ).withColumn(
            "floor",
            when(isnotnull("floor") & (upper_bound >= lower_bound), lower_bound),
        )
        active_buckets = (
            updated.filter(isnotnull("floor"))
            .groupBy(*_BUCKET)
            .agg(count("*").alias("searchers"), F.min("floor").alias("least_floor"))
        )
        projected = updated.select(*_ENTRY, "members")
        return join_lookup(
            projected, active_buckets, _BUCKET, "inner", HotKeys(entries, _BUCKET)
        )

    def _pairs(self, entries: DataFrame) -> DataFrame:
        """Return same-bucket pairs whose similarity upper bound ``at_most`` meets ``floor``."""
        max_salts = 4 * settings.shuffle_partitions(entries.sparkSession)
        num_salts = least(ceil(col("searchers") / self.bucket_size), lit(max_salts))
        join_keys = [*_BUCKET, "searchers"]
        set_columns = ["shape", "size", "rest", *_MASK]
        flattened = entries.select("*", "mask.*")
        joined = salted_join(
            flattened.filter(isnotnull("floor")).select(
                *join_keys, *set_columns, "floor"
            ),
            flattened.selectExpr(
                *join_keys, *(f"{name} AS other_{name}" for name in set_columns)
            ),
            join_keys,
            num_salts.cast("int"),
        )
        size = col("size")
        other_size = col("other_size")
        hamming_distance = expr(
            " + ".join(f"bit_count({word} ^ other_{word})" for word in _MASK)
        )
        overlap = least(
            F.size("bucket") + least("rest", "other_rest"),
            shiftright(size + other_size - hamming_distance, 1),
        )
        return (
            joined.withColumn("at_most", _jaccard(overlap, size, other_size))
            .filter("at_most >= floor AND shape != other_shape")
            .select("shape", "other_shape", "at_most")
        )

    def _improve(self, best: Measured | None, pairs: DataFrame) -> Measured:
        """Score the candidate pairs and keep each gram set's best match so far."""
        distinct_pairs = checkpoint(
            pairs.select("shape", "other_shape").distinct()
        ).frame
        right_key = col("other_shape").alias("shape")
        with_left_set = join_lookup(distinct_pairs, self.shapes, ["shape"]).select(
            struct("shape", "grams", "size").alias("one"), right_key
        )
        overlap = F.size(array_intersect("one.grams", "grams"))
        hot_keys = HotKeys(distinct_pairs.select(right_key), ["shape"])
        scored = join_lookup(
            with_left_set, self.shapes, ["shape"], hot=hot_keys
        ).select(
            "one.shape",
            col("shape_title").alias("closest_title"),
            _jaccard(overlap, col("one.size"), col("size")).alias("similarity"),
        )
        matches = scored.filter(col("similarity") >= self.threshold)
        return checkpoint(
            _best_match_per_key(
                matches.unionByName(best.frame) if best else matches, "shape"
            )
        )


def _gram_bitmask() -> Column:
    """Hash a gram set into a bitmask. Two sets differ in at least as many n-grams as mask bits."""
    word_sql = (
        "aggregate(grams, 0L, (bits, gram) -> bits"
        " | if(pmod(hash(gram), {words}) = {index}, shiftleft(1L, hash(gram, 1) & 63), 0L))"
    )
    return struct(
        *(
            expr(word_sql.format(words=len(_MASK), index=index)).alias(word)
            for index, word in enumerate(_MASK)
        )
    )


def _jaccard(overlap: Column, size: Column, other_size: Column) -> Column:
    return overlap / (size + other_size - overlap)


def _best_match_per_key(matches: DataFrame, *keys: str) -> DataFrame:
    closest = min_by("closest_title", struct(-col("similarity"), "closest_title"))
    return matches.groupBy(*keys).agg(
        closest.alias("closest_title"), F.max("similarity").alias("similarity")
    )
