"""Evaluate dashboard measures for any grouping and filter context.

Dashboard filters propagate between tables without the fan-out of a SQL join: a business counts once
per category even if the bridge table has duplicate rows. Groups are therefore deduplicated by
business before joining to a fact table, and ratios are recomputed for each group. A count or sum
over no rows is null (blank in the dashboard), as is any value derived from it.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.functions.ratings import HIGH_RATING
from reviewmart.layers import relations
from reviewmart.layers.mart import Mart
from reviewmart.operators.distinct import count_distinct_members
from reviewmart.operators.joins import lookup

# Minimum review volume at which a group's high-rated share gets full weight.
FULL_WEIGHT_VOLUME = 1000
# Selectable star thresholds for engaged users. The default applies unless exactly one is selected.
STAR_THRESHOLDS = (1, 2, 3, 4, 5)
DEFAULT_STAR_THRESHOLD = 4

PLACE_ATTRIBUTES = ("region_name", "state", "city")
BUSINESS_ATTRIBUTES = (*PLACE_ATTRIBUTES, "category_name", "business_id")
FACT_ATTRIBUTES = ("review_year", "review_yearmonth", "review_date", "stars")
REVIEW_ATTRIBUTES = (*FACT_ATTRIBUTES, "is_elite")
ATTRIBUTES = (*BUSINESS_ATTRIBUTES, *REVIEW_ATTRIBUTES)

# Aggregate expressions over the business fact. They assume one row per business in each group.
_HIGH_RATED = f"try_divide(nullif(count_if(stars >= {HIGH_RATING}), 0), count(*))"
_BUSINESS_FORMULAS = {
    "business_count": "nullif(count(*), 0)",
    "avg_rating": "avg(stars)",
    "review_volume": "sum(review_count)",
    "high_rated_pct": _HIGH_RATED,
    "weighted_score": f"{_HIGH_RATED} * least(1, sum(review_count) / {FULL_WEIGHT_VOLUME})",
}

# Additive per-review counters, followed by the review measures derived from them. The user and
# business counts expect input pre-aggregated to one row per user or business in each group.
_REVIEW_COUNTERS = {
    "reviews": "if(selected, 1, 0)",
    "rated": "if(selected AND stars IS NOT NULL, 1, 0)",
    "star_total": "if(selected, stars, NULL)",
    "high": f"if(selected AND stars >= {HIGH_RATING}, 1, 0)",
    "votes": "if(selected, useful, NULL)",
    "engaging": "if(stars >= threshold, 1, 0)",
}
_USER_COUNTS = {
    "active_users": "nullif(count_if(reviews > 0), 0)",
    "users_reviewed": "nullif(count_if(reviews > 0), 0)",
    "engaged_users": "nullif(count_if(engaging > 0 AND has_profile), 0)",
}
_REVIEW_FORMULAS = {
    "review_count": "nullif(sum(reviews), 0)",
    **_USER_COUNTS,
    "reviewed_businesses": "nullif(count_if(reviews > 0), 0)",
    "avg_stars": "try_divide(sum(star_total), sum(rated))",
    "useful_votes": "sum(votes)",
    "high_share": "try_divide(sum(high), sum(reviews))",
}

BUSINESS_MEASURES = tuple(_BUSINESS_FORMULAS)
MEASURES = (*BUSINESS_MEASURES, *_REVIEW_FORMULAS)
HEADLINE_MEASURES = (*BUSINESS_MEASURES, "review_count", *_USER_COUNTS)

Filters = Mapping[str, Collection]
Conditions = Sequence[tuple[str, Collection]]


@dataclass(frozen=True)
class FilterContext:
    """Active dashboard selections. Filters map attributes to selected values; None matches nulls.

    Attributes:
        slicers: A slicer on a business attribute filters all measures. A slicer on a review
            attribute filters only the review measures.
        cross_filters: Selections made in another visual. They act like slicers, but those on a
            review attribute also restrict business measures to businesses with a matching review.
            Grouping by a review attribute has the same effect.
        thresholds: The values selected from ``STAR_THRESHOLDS``.
        keep_orphans: Count reviews of unknown businesses under null business attributes instead
            of dropping them.
    """

    slicers: Filters = field(default_factory=dict)
    cross_filters: Filters = field(default_factory=dict)
    thresholds: Collection[int] = ()
    keep_orphans: bool = False

    @property
    def shows_orphans(self) -> bool:
        return self.keep_orphans and not self.on(BUSINESS_ATTRIBUTES)

    def on(self, attributes: Collection[str]) -> Conditions:
        """Return the slicers and cross-filters on the given attributes."""
        conditions = [*self.slicers.items(), *self.cross_filters.items()]
        return [(name, values) for name, values in conditions if name in attributes]


NO_FILTERS = FilterContext()


def resolve_star_threshold(selection: Collection[int]) -> int:
    """Return the selected star threshold if there is exactly one, otherwise the default."""
    distinct = set(selection)
    _validate_names("star thresholds", distinct, STAR_THRESHOLDS)
    return distinct.pop() if len(distinct) == 1 else DEFAULT_STAR_THRESHOLD


def null_if_zero(count: Column) -> Column:
    """Convert a zero count to null, matching the dashboard's blank."""
    return F.nullif(count, F.lit(0))


def business_measures(names: Sequence[str] = BUSINESS_MEASURES) -> list[Column]:
    """Return aggregates over the business fact, assuming one row per business in each group."""
    return [F.expr(f"{_BUSINESS_FORMULAS[name]} AS {name}") for name in names]


def evaluate_measures(
    mart: Mart,
    measures: Sequence[str],
    by: Sequence[str] = (),
    context: FilterContext = NO_FILTERS,
) -> DataFrame:
    """Compute the measures, returning one row per ``by`` group or one row if ``by`` is empty."""
    if not measures:
        raise ValueError("name at least one measure")
    _validate_names("measures", measures, MEASURES)
    _validate_names(
        "attributes", [*by, *context.slicers, *context.cross_filters], ATTRIBUTES
    )

    business_aggs = [name for name in measures if name in BUSINESS_MEASURES]
    review_aggs = [name for name in measures if name not in BUSINESS_MEASURES]
    parts = (
        [_evaluate_businesses(mart, business_aggs, by, context)]
        if business_aggs
        else []
    )
    include_engaged = "engaged_users" in measures
    if "category_name" in by and _USER_COUNTS.keys() & measures:
        parts.append(_count_users_by_category(mart, by, context, include_engaged))
        review_aggs = [name for name in review_aggs if name not in _USER_COUNTS] or [
            "review_count"
        ]
    elif "reviewed_businesses" in measures and _USER_COUNTS.keys() & measures:
        # User and business counts need different pre-aggregation grains, so evaluate separately.
        review_aggs.remove("reviewed_businesses")
        parts.append(
            _evaluate_reviews(mart, ["reviewed_businesses"], by, context, False)
        )
    if review_aggs:
        parts.append(_evaluate_reviews(mart, review_aggs, by, context, include_engaged))

    result = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    if len(parts) > 1:
        result = result.groupBy(*by).agg(
            *(F.max(name).alias(name) for name in measures)
        )
    if include_engaged and "stars" in by:
        result = _with_engaged_across_stars(
            mart, result.drop("engaged_users"), by, context
        )
    return result.select(*by, *measures)


def selected_reviews(mart: Mart, context: FilterContext) -> DataFrame:
    """Return the review fact rows that pass all filters, for pages with custom measures."""
    reviews = _filtered_reviews(mart, (), context)
    businesses = _business_groups(mart, (), context)
    if businesses is None:
        return reviews
    return lookup(reviews, businesses, "business_id", "left_semi")


def selected_places(mart: Mart, context: FilterContext) -> DataFrame:
    """Return business_id, region_name, state and city for each location that passes all filters."""
    locations = _business_groups(mart, PLACE_ATTRIBUTES, context)
    if not replace(context, slicers={}).on(REVIEW_ATTRIBUTES):
        return locations
    reviewed_ids = _filtered_reviews(mart, (), context).select("business_id").distinct()
    return lookup(locations, reviewed_ids, "business_id", "left_semi")


def _validate_names(kind: str, names: Collection, allowed: Collection) -> None:
    if unknown := [name for name in names if name not in allowed]:
        raise ValueError(f"unknown {kind} {unknown}; choose from {list(allowed)}")


def _build_predicate(conditions: Conditions) -> Column:
    def matches_any(name: str, values: Collection) -> Column:
        # Reviews are partitioned by month; derive the year from that column for partition pruning.
        column = F.expr(
            "bigint(left(review_yearmonth, 4))" if name == "review_year" else name
        )
        in_values = column.isin([value for value in values if value is not None])
        return in_values | column.isNull() if None in values else in_values

    return reduce(
        and_, (matches_any(name, values) for name, values in conditions), F.lit(True)
    )


def _business_groups(
    mart: Mart, by: Sequence[str], context: FilterContext
) -> DataFrame | None:
    """Return one row per selected business and group, or None if no business attribute is used."""
    group_cols = [name for name in by if name in BUSINESS_ATTRIBUTES]
    conditions = context.on(BUSINESS_ATTRIBUTES)
    required_cols = {*group_cols, *(name for name, _ in conditions)}
    if not required_cols:
        return None
    geo_cols = [name for name in PLACE_ATTRIBUTES if name in required_cols]
    if "category_name" not in required_cols:
        groups = relations.business_locations(mart, geo_cols)
    else:
        groups = relations.business_categories(mart)
        if geo_cols:
            groups = lookup(
                relations.business_locations(mart, geo_cols), groups, "business_id"
            )
    groups = groups.filter(_build_predicate(conditions))
    filter_only_cols = required_cols - {*group_cols, "business_id"}
    return groups.drop(*filter_only_cols).distinct() if filter_only_cols else groups


def _with_profiles(mart: Mart, context: FilterContext, rows: DataFrame) -> DataFrame:
    """Join on user_id to add is_elite and has_profile, and apply any is_elite filter."""
    joined = lookup(rows, relations.user_status(mart), "user_id", "left")
    filtered = joined.filter(_build_predicate(context.on(["is_elite"])))
    return filtered.withColumn("has_profile", F.isnotnull("is_elite"))


def _filtered_reviews(
    mart: Mart, by: Sequence[str], context: FilterContext
) -> DataFrame:
    reviews = mart[schemas.FACT_REVIEW].filter(
        _build_predicate(context.on(FACT_ATTRIBUTES))
    )
    needs_profiles = "is_elite" in by or context.on(["is_elite"])
    return _with_profiles(mart, context, reviews) if needs_profiles else reviews


def _evaluate_businesses(
    mart: Mart, measures: Sequence[str], by: Sequence[str], context: FilterContext
) -> DataFrame:
    df = _business_groups(mart, by, context)
    if df is None:
        df = mart[schemas.FACT_BUSINESS]
    elif set(measures) != {"business_count"}:
        df = lookup(df, mart[schemas.FACT_BUSINESS], "business_id")

    # Both facts have a "stars" column, so nest review attributes in a struct to avoid ambiguity.
    review_cols = [name for name in by if name in REVIEW_ATTRIBUTES]
    if review_cols or replace(context, slicers={}).on(REVIEW_ATTRIBUTES):
        reviews = _filtered_reviews(mart, by, context)
        review_groups = reviews.select("business_id", *review_cols).distinct()
        nested = review_groups.select(
            "business_id", F.struct(*review_cols).alias("review")
        )
        df = lookup(df, nested, "business_id")
    keys = [
        F.col("review")[name].alias(name) if name in review_cols else name
        for name in by
    ]
    return df.groupBy(*keys).agg(*business_measures(measures))


def _reviews_with_counters(
    mart: Mart, context: FilterContext, include_engaged: bool
) -> DataFrame:
    """Return the filtered reviews with additive counter columns.

    The engaged users measure overrides any star filter with its threshold, so with
    ``include_engaged`` that filter only flags rows instead of dropping them.
    """
    flag_only_cols = {"stars"} if include_engaged else set()
    helper_cols = {
        "selected": _build_predicate(context.on(flag_only_cols)),
        "threshold": F.lit(resolve_star_threshold(context.thresholds)),
    }
    return (
        mart[schemas.FACT_REVIEW]
        .filter(_build_predicate(context.on(set(FACT_ATTRIBUTES) - flag_only_cols)))
        .withColumns(helper_cols)
        .selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in _REVIEW_COUNTERS.items())
        )
    )


def _evaluate_reviews(
    mart: Mart,
    measures: Sequence[str],
    by: Sequence[str],
    context: FilterContext,
    include_engaged: bool,
) -> DataFrame:
    joins = {}
    if (groups := _business_groups(mart, by, context)) is not None:
        join_type = "left" if context.shows_orphans else "inner"
        joins["business_id"] = partial(
            lookup, dimension=groups, on="business_id", how=join_type
        )
    if "engaged_users" in measures or "is_elite" in by or context.on(["is_elite"]):
        joins["user_id"] = partial(_with_profiles, mart, context)

    # Pre-aggregate by user or business before joining on that key. This limits skew by reducing hot
    # keys to a few rows, and makes a plain row count equal to a distinct count of the key.
    if _USER_COUNTS.keys() & measures:
        preagg_key = "user_id"
    elif "reviewed_businesses" in measures:
        preagg_key = "business_id"
    else:
        preagg_key = next(iter(joins), None)
    deferred_join = joins.pop(preagg_key, None)

    df = _reviews_with_counters(mart, context, include_engaged)
    for join in joins.values():
        df = join(df)
    if preagg_key:
        grain = [name for name in df.columns if name == preagg_key or name in by]
        df = df.groupBy(*grain).agg(
            *(F.sum(name).alias(name) for name in _REVIEW_COUNTERS)
        )
    if deferred_join:
        df = deferred_join(df)
    agg_exprs = (F.expr(f"{_REVIEW_FORMULAS[name]} AS {name}") for name in measures)
    return df.groupBy(*by).agg(*agg_exprs)


def _count_users_by_category(
    mart: Mart, by: Sequence[str], context: FilterContext, include_engaged: bool
) -> DataFrame:
    """Count distinct users without fanning out each review to every category of its business."""
    business_cols = [name for name in by if name in BUSINESS_ATTRIBUTES]
    review_cols = [name for name in by if name not in BUSINESS_ATTRIBUTES]
    reviews = _reviews_with_counters(mart, context, include_engaged)
    groups = _business_groups(mart, by, context)
    if context.shows_orphans:
        groups = lookup(
            reviews.select("business_id").distinct(), groups, "business_id", "left"
        )
    if include_engaged or "is_elite" in by or context.on(["is_elite"]):
        reviews = _with_profiles(mart, context, reviews)

    roles = [F.when(F.col("reviews") > 0, "active")]
    if include_engaged:
        roles.append(F.when((F.col("engaging") > 0) & F.col("has_profile"), "engaged"))
    members = reviews.select(
        "business_id", "user_id", *review_cols, F.explode(F.array(*roles))
    )
    members = members.toDF("key", "member", *review_cols, "role").dropna(subset="role")
    group_labels = groups.select("business_id", F.struct(*business_cols)).toDF(
        "key", "label"
    )
    return count_distinct_members(members, group_labels).selectExpr(
        "label.*",
        *review_cols,
        "if(role = 'active', members, NULL) AS active_users",
        "if(role = 'active', members, NULL) AS users_reviewed",
        "if(role = 'engaged', members, NULL) AS engaged_users",
    )


def _with_engaged_across_stars(
    mart: Mart, result: DataFrame, by: Sequence[str], context: FilterContext
) -> DataFrame:
    """Add the same engaged_users to every star group, as the threshold overrides that grouping."""
    group_cols = [name for name in by if name != "stars"]
    engaged = evaluate_measures(mart, ["engaged_users"], group_cols, context)
    if group_cols:
        return lookup(result, engaged, group_cols, "left")
    return result.withColumn("engaged_users", engaged.scalar())
