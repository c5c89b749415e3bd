"""Whole jobs: clean the raw catalog, clean delivered CSV files, and run the analysis.

Each job writes its outputs as folders under one output directory and returns the main
result as a DataFrame read from what it wrote, so a lost executor or a rerun never
recomputes the job from its raw input.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.operators import aggregate, impute, profile, relational
from tablewash.plans import clean_catalog
from tablewash.plans.cleaning import MOVIE_SPEC, CleaningSpec, clean_table
from tablewash.plans.deliveries import LANDING_ORDER, deliveries, delivery_records, write_ingested
from tablewash.session import materialize, scratch_path
from tablewash.sources.csv_folder import read_csv_folder, write_csv_folder
from tablewash.sources.tables import read_table


@dataclass
class CleaningOutputs:
    table: DataFrame
    report: DataFrame
    date_audit: DataFrame
    csv_path: str
    raw_counts: profile.TableCounts


def run_cleaning_job(spark: SparkSession, raw: DataFrame, terms: DataFrame, out_dir: str, spec: CleaningSpec = MOVIE_SPEC) -> CleaningOutputs:
    """Clean ``raw``, write the clean CSV folder, the quality report and the date audit.

    Layout under ``out_dir``: ``clean_csv/`` (headed CSV part files in row order),
    ``report/``, ``columns/`` (types and missing cells before and after) and ``date_audit/``
    (one small Parquet table each).
    """
    entity = spec.entity or spec.order_by
    watched, raw_counts = profile.count_on_the_way(raw, [c for c in raw.columns if c != spec.order_by])
    result = clean_table(watched, spec, terms)
    watched, clean_counts = profile.count_on_the_way(result.table, [c for c in result.table.columns if c != spec.order_by])
    table = materialize(watched)
    csv_path = write_csv_folder(table, f"{out_dir}/clean_csv", drop=[spec.order_by], order_by=spec.order_by)
    dirty = raw_counts(raw)
    # Only the entities need another look at the raw table, at that column alone.
    entities = [profile.distinct_count(side, entity, "n") for side in (raw, table)]
    report, columns = profile.reports_from_counts(dirty, clean_counts(table), *entities)
    report.coalesce(1).write.parquet(f"{out_dir}/report")
    columns.coalesce(1).write.parquet(f"{out_dir}/columns")
    result.date_audit.coalesce(1).write.parquet(f"{out_dir}/date_audit")
    return CleaningOutputs(
        table=table,
        report=spark.read.parquet(f"{out_dir}/report"),
        date_audit=spark.read.parquet(f"{out_dir}/date_audit"),
        csv_path=csv_path,
        raw_counts=dirty,
    )


def clean_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job: raw catalog to the 14-column clean catalog, with row order kept.

    Writes the clean CSV folder, the before/after report and the date-fill audit under a
    fresh folder of the session's checkpoint directory; returns the clean table.
    """
    out_dir = scratch_path(spark, "clean_movie_catalog")
    raw = read_table(spark, data_dir, "movie_records")
    terms = read_table(spark, data_dir, "cleaning_terms")
    return run_cleaning_job(spark, raw, terms, out_dir).table


def clean_catalog_from_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job from delivered files: parse, quarantine, clean as one catalog, write CSV.

    Records are ordered by landing (``received_at``, ``file_id``, ``record_no``); that
    order, as a struct, plays the part of the row position for deduplication and for the
    name vote. Malformed records go to ``ingested/well_formed=false``.
    """
    out_dir = scratch_path(spark, "clean_catalog_from_csv_files")
    files = deliveries(spark, data_dir)
    write_ingested(delivery_records(files, keep=("file_id", "received_at")), f"{out_dir}/ingested", keep=("file_id", "received_at", "record_no"))
    parsed = spark.read.parquet(f"{out_dir}/ingested").filter(F.col("well_formed").cast("boolean"))
    raw = parsed.withColumn("row_id", F.struct(*LANDING_ORDER)).drop(*LANDING_ORDER, "n_fields", "raw_record", "well_formed")
    terms = read_table(spark, data_dir, "cleaning_terms")
    return run_cleaning_job(spark, raw, terms, out_dir).table


def clean_csv_folder(spark: SparkSession, path: str, terms: DataFrame, out_dir: str, order_by: str | None = None) -> CleaningOutputs:
    """Clean a headed catalog CSV folder whose column types are not known beforehand.

    ``order_by`` names the column that holds the rows' order; without it, rows count in the
    order of the files and their lines.
    """
    spec = MOVIE_SPEC if order_by is None else replace(MOVIE_SPEC, order_by=order_by)
    numbers = (*spec.numeric_fill, *spec.ratings)
    text_columns = [c for c in (*spec.output_columns, *spec.duplicate_key) if c not in numbers]
    raw = read_csv_folder(spark, path, text_columns=text_columns, order_column=None if order_by else spec.order_by)
    return run_cleaning_job(spark, impute.cast_columns(raw, {c: "double" for c in numbers}), terms, out_dir, spec)


def clean_catalog_from_untyped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job from a catalog CSV on disk: infer the column types, clean, write the clean CSV."""
    out_dir = scratch_path(spark, "clean_catalog_from_untyped_csv")
    raw_csv = write_csv_folder(read_table(spark, data_dir, "movie_records"), f"{out_dir}/raw_csv")
    return clean_csv_folder(spark, raw_csv, read_table(spark, data_dir, "cleaning_terms"), out_dir, "row_id").table


def chart_tables(catalog: DataFrame) -> dict[str, DataFrame]:
    """The analysis tables of a clean catalog, each as ``(label, value)``."""
    spark = catalog.sparkSession
    genres = clean_catalog.genre_elements(catalog)
    genre_counts = aggregate.value_counts(genres, "genre", "genre")
    directors = aggregate.value_counts(clean_catalog.director_names(catalog), "director", "director")
    medians = aggregate.group_median(genres, ["genre"], "audience_rating", "median").filter(F.col("median").isNotNull())
    dated = catalog.withColumn("release_year", F.year("original_release_date"))
    trend = aggregate.group_mean(
        relational.filter_above(dated, "release_year", 1900), ["release_year"], ["audience_rating", "tomatometer_rating"], ["aud", "tom"]
    )
    shares = aggregate.value_shares(catalog, "tomatometer_status")
    hist = aggregate.histogram(spark, catalog, "audience_rating", 20)
    years = aggregate.integer_histogram(dated, "release_year")
    kpi = aggregate.count_matching(
        catalog, (F.col("tomatometer_rating") == 100) & (F.col("audience_rating") == 100), "movie_count", "perfect_count"
    )
    k = clean_catalog.TOP_K
    return {
        "top_genres": relational.top_k(genre_counts, [F.col("movie_count").desc(), F.col("genre")], k).select(F.col("genre").alias("label"), F.col("movie_count").cast("double").alias("value")),
        "top_directors": relational.top_k(directors, [F.col("movie_count").desc(), F.col("director")], k).select(F.col("director").alias("label"), F.col("movie_count").cast("double").alias("value")),
        "top_genres_by_audience_median": relational.top_k(medians, [F.col("median").desc(), F.col("genre")], k).select(F.col("genre").alias("label"), F.col("median").alias("value")),
        "audience_rating_histogram": hist.select(F.col("bin_start").cast("string").alias("label"), F.col("movie_count").cast("double").alias("value")),
        "tomatometer_status_shares": shares.select(F.col("tomatometer_status").alias("label"), F.col("percent").alias("value")),
        "release_year_histogram": years.select(F.col("bin_start").cast("string").alias("label"), F.col("movie_count").cast("double").alias("value")),
        "yearly_audience_rating": trend.select(F.col("release_year").cast("string").alias("label"), F.col("aud").alias("value")),
        "yearly_tomatometer_rating": trend.select(F.col("release_year").cast("string").alias("label"), F.col("tom").alias("value")),
        "perfect_score_kpi": kpi.select(F.inline(F.array(
            F.struct(F.lit("movie_count").alias("label"), F.col("movie_count").cast("double").alias("value")),
            F.struct(F.lit("perfect_count").alias("label"), F.col("perfect_count").cast("double").alias("value")),
        ))),
    }


def catalog_analysis_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole analysis: profile the raw catalog, clean it, build every chart's table.

    Returns one long table ``(chart, label, value)``: the raw catalog's missing values,
    types with present values, and numeric statistics per column, then the genre, director, rating, status, year and perfect-score tables of the
    cleaned catalog, all computed from one checkpointed clean table.
    """
    out_dir = scratch_path(spark, "catalog_analysis")
    raw = read_table(spark, data_dir, "movie_records")
    terms = read_table(spark, data_dir, "cleaning_terms")
    cleaned = run_cleaning_job(spark, raw, terms, out_dir)
    numbers = profile.numeric_summary(raw, profile.numeric_columns(raw, exclude=["row_id"]))
    statistics = F.inline(F.array(*[
        F.struct(F.concat_ws(".", "column_name", F.lit(c)).alias("label"), F.col(c).cast("double").alias("value")) for c in numbers.columns[1:]
    ]))
    counts = cleaned.raw_counts
    schema = "label string, value double"
    profiles = {
        "raw_null_profile": spark.createDataFrame([(c, float(n)) for c, n in counts.missing.items()], schema),
        "raw_schema_profile": spark.createDataFrame(
            [(f"{c} {kind}", float(counts.rows - counts.missing[c])) for c, kind in counts.types.items()], schema
        ),
        "raw_numeric_summary": numbers.select(statistics),
    }
    parts = [table.select(F.lit(name).alias("chart"), "label", "value") for name, table in profiles.items()]
    for name, table in chart_tables(cleaned.table).items():
        parts.append(table.select(F.lit(name).alias("chart"), "label", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out.write.parquet(f"{out_dir}/charts")
    return spark.read.parquet(f"{out_dir}/charts")


def column_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and missing cells of every column in the raw and the published catalog."""
    return profile.column_report(
        read_table(spark, data_dir, "movie_records").drop("row_id"), read_table(spark, data_dir, "published_catalog").drop("row_id")
    )


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, missing cells and distinct studios of the raw and the published catalog."""
    raw = read_table(spark, data_dir, "movie_records").drop("row_id")
    clean = read_table(spark, data_dir, "published_catalog").drop("row_id")
    return profile.quality_report(raw, clean, "production_company")


_MISSING_RAW = " + ".join(
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('runtime', 'tomatometer_rating', 'audience_rating') else ''})"
    for c in (
        "movie_link", "movie_title", "movie_info", "critics_consensus", "content_rating", "genres", "directors", "authors",
        "actors", "original_release_date", "streaming_release_date", "runtime", "production_company", "tomatometer_status",
        "tomatometer_rating", "tomatometer_count", "audience_status", "audience_rating", "audience_count",
        "tomatometer_top_critics_count", "tomatometer_fresh_critics_count", "tomatometer_rotten_critics_count",
    )
)
_MISSING_CLEAN = " + ".join(
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('runtime', 'tomatometer_rating', 'audience_rating') else ''})"
    for c in clean_catalog.CLEAN_COLUMNS
)
CATALOG_QUALITY_REPORT_SQL = f"""
SELECT 'dirty' AS side, count(*) AS row_count, 22 AS column_count, ({_MISSING_RAW})::BIGINT AS null_cells,
       count(DISTINCT production_company) AS distinct_companies FROM movie_records
UNION ALL
SELECT 'clean', count(*), 14, ({_MISSING_CLEAN})::BIGINT, count(DISTINCT production_company) FROM published_catalog
"""
