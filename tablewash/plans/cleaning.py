"""The cleaning job as a declarative specification plus one function that runs it.

``CleaningSpec`` names the role of each column; ``clean_table`` applies, in order:

1. drop irrelevant columns; drop rows without a required value;
2. keep the first row of each duplicate key, in row order, on the *raw* text (so ``Alpha``
   and ``ALPHA`` are different movies);
3. lowercase the category columns and fill them with ``nr``; fill multi-valued cells with
   ``nr`` and numeric gaps with their constants;
4. parse the date columns, filling missing or unparseable dates with the sentinel, and
   audit that fill (sentinels created against nulls found);
5. lowercase every text column; turn multi-valued cells into canonical sets, serialised as
   sorted ``', '``-joined text; normalise entity names (stop words, punctuation, spaces);
6. impute ratings in three stages: the row's other rating, the median of the same genre
   set, then the column mean;
7. map each category to its vocabulary by fuzzy matching; replace each entity name by the
   most frequent spelling among its best similar rows.

Steps 1-5 and the row stage of 6 are per-row projections plus one windowed deduplication.
Their result is checkpointed once, because medians, means, three vocabulary mappings and
the name vote all read it; each of those is a small table built from the checkpoint and
joined on once, so the final plan scans the base once instead of a dozen times.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.operators import impute, matching, profile, relational, text
from tablewash.operators.name_index import NameIndex
from tablewash.session import materialize
from tablewash.sources.tables import terms_by_role


@dataclass(frozen=True)
class CleaningSpec:
    """Roles of the columns of a table to clean, and the constants of each step."""

    order_by: str
    irrelevant: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    duplicate_key: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    multi_valued: tuple[str, ...] = ()
    numeric_fill: Mapping[str, float] = field(default_factory=dict)
    ratings: tuple[str, ...] = ()
    rating_group: str | None = None
    dates: tuple[str, ...] = ()
    date_sentinel: str = "1900-01-01"
    fill_text: str = "nr"
    delimiters: str = ",&"
    vocabulary_threshold: float = 80.0
    entity: str | None = None
    entity_stop_role: str = "company_stop_term"
    entity_threshold: float = 85.0
    entity_candidates: int = 5
    output_columns: tuple[str, ...] = ()


# The movie catalog: which column plays which role.
MOVIE_SPEC = CleaningSpec(
    order_by="row_id",
    irrelevant=(
        "movie_link", "movie_info", "critics_consensus", "tomatometer_count",
        "tomatometer_top_critics_count", "tomatometer_fresh_critics_count",
        "tomatometer_rotten_critics_count", "audience_count",
    ),
    required=("movie_title",),
    duplicate_key=("movie_title", "original_release_date", "directors"),
    categorical=("content_rating", "tomatometer_status", "audience_status"),
    multi_valued=("directors", "genres", "authors", "actors", "production_company"),
    numeric_fill={"runtime": 0.0},
    ratings=("tomatometer_rating", "audience_rating"),
    rating_group="genres",
    dates=("original_release_date", "streaming_release_date"),
    entity="production_company",
    output_columns=(
        "movie_title", "content_rating", "genres", "directors", "authors", "actors",
        "original_release_date", "streaming_release_date", "runtime", "production_company",
        "tomatometer_status", "tomatometer_rating", "audience_status", "audience_rating",
    ),
)


@dataclass
class CleaningResult:
    table: DataFrame
    date_audit: DataFrame
    names: NameIndex | None = None


# Number of a row's date cells that were null before they were filled, for the audit.
_NULL_DATES = "_null_dates"


def _base(raw: DataFrame, spec: CleaningSpec, stop_terms: list[str]) -> DataFrame:
    df = relational.drop_columns(raw, spec.irrelevant)
    if spec.required:
        df = relational.require_not_null(df, spec.required)
    if spec.duplicate_key:
        df = relational.dedup_keep_first(df, spec.duplicate_key, [spec.order_by])
    df = impute.prepare_categories(df, spec.categorical, spec.fill_text)
    fills: dict[str, object] = {c: spec.fill_text for c in spec.multi_valued}
    fills.update(spec.numeric_fill)
    df = impute.fill_constant(df, fills)
    df = df.withColumn(_NULL_DATES, sum((F.col(c).isNull().cast("int") for c in spec.dates), F.lit(0)))
    df = impute.fill_dates(df, spec.dates, spec.date_sentinel)
    df = text.lowercase_strings(df)
    df = text.split_to_set(df, spec.multi_valued, spec.delimiters)
    df = text.set_to_string(df, spec.multi_valued)
    if spec.entity:
        df = text.normalize_names(df, spec.entity, stop_terms)
    if spec.ratings:
        df = impute.impute_row_mean(df, spec.ratings)
    return df


def clean_table(
    raw: DataFrame, spec: CleaningSpec, terms: DataFrame, known_ratings: DataFrame | None = None, known_names: NameIndex | None = None
) -> CleaningResult:
    """Run the whole cleaning of ``spec`` over ``raw``, with term lists from ``terms``.

    ``terms`` is a ``(role, position, term)`` table: each categorical column's vocabulary
    is the role of the same name, and entity stop words are ``spec.entity_stop_role``.
    ``known_ratings`` counts the ratings of a catalog that the cleaned rows will join (see
    ``impute.count_values``), so that missing ones are filled from both together, and
    ``known_names`` its entity names, with which those of the new rows are resolved. The order
    column must then be a long that places the new rows among the old. The result holds the
    index with the new names.
    """
    roles = list(spec.categorical) + ([spec.entity_stop_role] if spec.entity else [])
    listed = terms_by_role(terms, roles)
    stop_terms = listed.get(spec.entity_stop_role, []) if spec.entity else []
    vocabularies = {c: listed[c] for c in spec.categorical}
    base = materialize(_base(raw, spec, stop_terms))
    sentinels = sum((F.count_if(F.col(c) == F.lit(spec.date_sentinel).cast("date")) for c in spec.dates), F.lit(0)).cast("bigint")
    audit = profile.audit_counts(base, F.coalesce(F.sum(_NULL_DATES), F.lit(0)).cast("bigint"), sentinels)
    base = base.drop(_NULL_DATES)

    out = base
    if spec.ratings:
        counts = impute.count_values(base, spec.ratings, spec.rating_group)
        if known_ratings is not None:
            counts = counts.unionByName(known_ratings)
        out = impute.impute_from_counts(out, spec.ratings, spec.rating_group, counts)

    if vocabularies:
        out = matching.match_vocabularies(out, vocabularies, spec.vocabulary_threshold, spec.fill_text)

    if spec.entity:
        if known_names is None:
            names, mapping = None, matching.canonical_name_mapping(
                base, spec.entity, spec.order_by, spec.entity_threshold, spec.entity_candidates
            )
        else:
            names = known_names.add(base, spec.entity, spec.order_by)
            mapping = names.mapping.drop("key")
        mapping = mapping.withColumnRenamed("name", "_entity")
        out = out.join(mapping, out[spec.entity] == F.col("_entity"), "left").withColumn(
            spec.entity, F.coalesce(F.col("canonical"), F.col(spec.entity))
        ).drop("_entity", "canonical")

    columns = [spec.order_by, *spec.output_columns] if spec.output_columns else out.columns
    return CleaningResult(table=out.select(*columns), date_audit=audit, names=names if spec.entity else None)
