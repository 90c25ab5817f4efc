"""Batch jobs over the listing export and the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carflow.operators import analytics, graph, logs, messages, pairs, prices, quality, sketches
from carflow.sources.exports import drift_report, scan_listings
from carflow.session import new_work_dir
from carflow.sources.tables import read_table
from carflow.streaming.keyed import KeyedTable

LISTINGS = "car_listings"
EXPORT_B = "listings_export_b"
LISTING_LOG = "listing_topic"
COST_LOG = "cost_topic_records"
COMMITS = "reader_commits"


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LISTINGS)


# The service's own queries, in batch form.

def brand_model_year_stats(spark, tables_dir):
    """Count, exact total, minimum and maximum price per brand, model and year."""
    return prices.brand_model_year_stats(_listings(spark, tables_dir))


def brand_year_totals(spark, tables_dir):
    """Count and exact total price per brand and year."""
    return prices.brand_year_totals(_listings(spark, tables_dir))


def brand_year_totals_by_region(spark, tables_dir):
    """Count and exact total price per region, brand and year."""
    return prices.brand_year_totals_by_region(_listings(spark, tables_dir))


def year_prices(spark, tables_dir):
    """Every listing projected to its model year and price."""
    return prices.year_prices(_listings(spark, tables_dir))


def year_cost_messages(spark, tables_dir):
    """Every listing as a year -> price message, as the year cost log holds them."""
    return prices.year_cost_messages(_listings(spark, tables_dir))


def total_cost_messages(spark, tables_dir):
    """Final brand:year -> count:total messages of the total cost log."""
    return prices.total_cost_messages(_listings(spark, tables_dir))


def min_max_cost_messages(spark, tables_dir):
    """Final brand:model:year -> count:total:min:max messages, grouped on the joined text."""
    return prices.min_max_cost_messages(_listings(spark, tables_dir))


def total_cost_changelog(spark, tables_dir):
    """Per listing in arrival order, its brand:year running count:total just after it."""
    return prices.total_cost_changelog(_listings(spark, tables_dir))


def min_max_cost_changelog(spark, tables_dir):
    """Per listing in arrival order, its joined key's running count:total:min:max."""
    return prices.min_max_cost_changelog(_listings(spark, tables_dir))


def listing_scan(spark, tables_dir):
    """The export typed by the declared listing schema, in file (seq) order."""
    return scan_listings(_listings(spark, tables_dir)).orderBy("seq")


# Price analytics.

def avg_price_by_brand_year(spark, tables_dir):
    """Average price per brand and year from the exact sum."""
    return prices.avg_price_by_brand_year(_listings(spark, tables_dir))


def price_stats_by_year(spark, tables_dir):
    """Count, total, min, max, mean and population deviation of price per model year."""
    return prices.price_stats_by_year(_listings(spark, tables_dir))


def brand_year_rollup(spark, tables_dir):
    """Counts and totals per brand and year, per brand, and overall."""
    return analytics.brand_year_rollup(_listings(spark, tables_dir))


def brand_share(spark, tables_dir):
    """Each brand's share of all listings and of the total price."""
    return analytics.brand_share(_listings(spark, tables_dir))


def price_band_counts(spark, tables_dir):
    """Listings per brand and price band, with the band's share of the brand."""
    return analytics.price_band_counts(_listings(spark, tables_dir))


def region_price_stats(spark, tables_dir):
    """Listing counts, price statistics and brand counts per region and city."""
    return analytics.region_price_stats(_listings(spark, tables_dir))


def fuel_gearbox_mix(spark, tables_dir):
    """Listings, average price and mileage per fuel and gearbox."""
    return analytics.fuel_gearbox_mix(_listings(spark, tables_dir))


def distinct_ids_by_brand_year(spark, tables_dir):
    """Rows and exact distinct listing ids per brand and year."""
    return analytics.distinct_ids_by_brand_year(_listings(spark, tables_dir))


def top_models_per_brand(spark, tables_dir):
    """The five most listed models of each brand, ties kept."""
    return analytics.top_models_per_brand(_listings(spark, tables_dir))


def top_brand_years_by_total(spark, tables_dir):
    """The ten brand/year groups with the largest total price, ties kept."""
    return analytics.top_brand_years_by_total(_listings(spark, tables_dir))


def year_over_year_brand_price(spark, tables_dir):
    """Each brand's average price per year against its previous listed year."""
    return analytics.year_over_year_brand_price(_listings(spark, tables_dir))


def daily_posting_counts(spark, tables_dir):
    """Listings, ids and average price per posting day and brand."""
    return analytics.daily_posting_counts(_listings(spark, tables_dir))


def median_price_by_brand_model_year(spark, tables_dir):
    """Exact quartiles of price per brand, model and year."""
    return analytics.median_price_by_brand_model_year(_listings(spark, tables_dir))


def price_outliers(spark, tables_dir):
    """Listings priced beyond three interquartile ranges of their group."""
    return analytics.price_outliers(_listings(spark, tables_dir))


def price_percentile_in_group(spark, tables_dir):
    """Percent rank of each listing's price within its group."""
    return analytics.price_percentile_in_group(_listings(spark, tables_dir))


def current_brand_year_totals(spark, tables_dir):
    """Counts and totals per brand and year over the latest version of each id."""
    return analytics.current_brand_year_totals(_listings(spark, tables_dir))


# Approximate summaries.

def approx_distinct_ids_by_brand(spark, tables_dir):
    """Distinct listing ids per brand estimated with HyperLogLog."""
    return sketches.approx_distinct_ids_by_brand(_listings(spark, tables_dir))


def approx_median_price_by_brand_model_year(spark, tables_dir):
    """Approximate median price per group from quantile summaries."""
    return sketches.approx_median_price_by_brand_model_year(_listings(spark, tables_dir))


def heavy_hitter_brand_years(spark, tables_dir):
    """brand:year keys holding at least one percent of all listings."""
    return sketches.heavy_hitter_brand_years(_listings(spark, tables_dir))


def stratified_listing_sample(spark, tables_dir):
    """A reproducible one-percent sample in every brand."""
    return sketches.stratified_listing_sample(_listings(spark, tables_dir))


# Data quality.

def parse_add_dates(spark, tables_dir):
    """Posting dates parsed as UTC times, with the shape each used."""
    return quality.parse_add_dates(_listings(spark, tables_dir))


def duplicate_listing_ids(spark, tables_dir):
    """Ids sent more than once, with versions, prices and arrival range."""
    return quality.duplicate_listing_ids(_listings(spark, tables_dir))


def reprice_events(spark, tables_dir):
    """Re-sends of a listing with another price: old, new and change."""
    return quality.reprice_events(_listings(spark, tables_dir))


def brand_name_variants(spark, tables_dir):
    """Brand spellings that differ only in case or surrounding blanks."""
    return quality.brand_name_variants(_listings(spark, tables_dir))


def group_key_collisions(spark, tables_dir):
    """Joined brand:model:year texts made by more than one brand/model pair."""
    return quality.group_key_collisions(_listings(spark, tables_dir))


def code_name_conflicts(spark, tables_dir):
    """Coded attributes whose id and name are not one to one."""
    return quality.code_name_conflicts(_listings(spark, tables_dir))


def model_catalog(spark, tables_dir):
    """Brand and model codes with names as seen, use counts and arrival range."""
    return quality.model_catalog(_listings(spark, tables_dir))


def mileage_mismatches(spark, tables_dir):
    """Listings whose mileage text and number disagree or where one is missing."""
    return quality.mileage_mismatches(_listings(spark, tables_dir))


def late_listings(spark, tables_dir):
    """Listings posted more than a day before the latest earlier posting time."""
    return quality.late_listings(_listings(spark, tables_dir))


def listing_counts_by_arrival_file(spark, tables_dir):
    """Per export file: rows, ids, ids seen before and unparseable dates."""
    return quality.listing_counts_by_arrival_file(_listings(spark, tables_dir))


def required_field_violations(spark, tables_dir):
    """Second-export records with null required fields, named in schema order."""
    return quality.required_field_violations(read_table(spark, tables_dir, EXPORT_B))


def brand_identity_components(spark, tables_dir):
    """Brand spellings and codes grouped into makers by connected components."""
    return graph.brand_identity_components(_listings(spark, tables_dir))


def similar_listing_pairs(spark, tables_dir):
    """Likely reposts: different ids of the same car priced within one percent."""
    return pairs.similar_listing_pairs(_listings(spark, tables_dir))


# Exports and schema drift.

def schema_drift_report(spark, tables_dir):
    """Fields missing, extra or of another type in each export's file schema."""
    return drift_report(spark, {
        LISTINGS: read_table(spark, tables_dir, LISTINGS).schema,
        EXPORT_B: read_table(spark, tables_dir, EXPORT_B).schema,
    })


def read_drifted_export(spark, tables_dir):
    """Strict read of the second export; fails because it lacks a schema field."""
    return scan_listings(read_table(spark, tables_dir, EXPORT_B), keep=())


def merged_exports(spark, tables_dir):
    """Both exports in the listing schema; the drift of each is written next to the result."""
    from carflow.sources.exports import conform_to_listing

    a = read_table(spark, tables_dir, LISTINGS)
    b = read_table(spark, tables_dir, EXPORT_B)
    work = new_work_dir(spark, "merged-exports")
    drift_report(spark, {LISTINGS: a.schema, EXPORT_B: b.schema}).write.mode("overwrite").parquet(f"{work}/drift")
    return conform_to_listing(a, LISTINGS).unionByName(conform_to_listing(b, EXPORT_B, seq_col=None))


# The listing log.

def _listing_log(spark, tables_dir):
    return read_table(spark, tables_dir, LISTING_LOG)


def decode_listing_messages(spark, tables_dir):
    """Every listing message decoded; fails on the first bad message."""
    return messages.decode_listing_messages(_listing_log(spark, tables_dir))


def quarantine_bad_messages(spark, tables_dir):
    """Listing messages that do not decode into a listing, from the quarantine table that they are written to."""
    return messages.quarantine_bad_messages(_listing_log(spark, tables_dir), new_work_dir(spark, "messages"))


def clean_listing_messages(spark, tables_dir):
    """Good listing messages decoded into typed listings; bad ones go to a quarantine table beside them."""
    return messages.clean_listing_messages(_listing_log(spark, tables_dir), new_work_dir(spark, "messages"))


def quarantine_summary(spark, tables_dir):
    """Bad listing messages per day, reason and field."""
    return messages.quarantine_summary(_listing_log(spark, tables_dir))


# The result logs and their readers.

def _cost_log(spark, tables_dir):
    return read_table(spark, tables_dir, COST_LOG)


def latest_cost_per_key(spark, tables_dir):
    """Upsert the changelog records into a table keyed by (topic, partition, key).

    The table keeps the record with the largest offset per key, deletions
    (null values) included as tombstones, so merging the same records again
    changes nothing; reading it drops the deleted keys.
    """
    records = logs.changelog_records(_cost_log(spark, tables_dir))
    work = new_work_dir(spark, "latest-cost")
    table = KeyedTable(spark, f"{work}/table", logs.LATEST_COST_SCHEMA, ["topic", "partition", "key"])
    table.merge("records", logs.latest_cost_records(records), logs.combine_latest_cost)
    return table.read().filter("value IS NOT NULL").select("topic", "partition", "key", "value", "offset")


def parse_cost_values(spark, tables_dir):
    """Total and min/max changelog values parsed into numbers, invalid ones flagged."""
    return logs.parse_cost_values(_cost_log(spark, tables_dir))


def changelog_audit(spark, tables_dir):
    """Changelog records that delete, do not parse, contradict themselves or drop the count."""
    return logs.changelog_audit(_cost_log(spark, tables_dir))


def log_integrity_report(spark, tables_dir):
    """Per log partition: rows, records, copies, offset holes, nulls and late records."""
    return logs.log_integrity_report(_listing_log(spark, tables_dir), _cost_log(spark, tables_dir))


def reader_positions(spark, tables_dir):
    """Upsert each reader's current position into a table keyed by (group_id, topic, partition)."""
    work = new_work_dir(spark, "reader-positions")
    table = KeyedTable(spark, f"{work}/table", logs.POSITION_SCHEMA, ["group_id", "topic", "partition"])
    positions = logs.reader_positions(read_table(spark, tables_dir, COMMITS))
    table.merge("commits", positions, logs.combine_positions)
    return table.read().drop("first_at", "first_offset")


def reader_lag(spark, tables_dir):
    """How far each reader is behind the end of each partition of its topic."""
    return logs.reader_lag(read_table(spark, tables_dir, COMMITS),
                           _listing_log(spark, tables_dir), _cost_log(spark, tables_dir))


def resume_readers(spark, tables_dir):
    """The records each reader reads next, from its committed position."""
    return logs.resume_readers(read_table(spark, tables_dir, COMMITS),
                               _listing_log(spark, tables_dir), _cost_log(spark, tables_dir))


def reader_catch_up_time(spark, tables_dir):
    """How long records wait for each reader, from their timestamp to the commit that passed them."""
    return logs.reader_catch_up_time(read_table(spark, tables_dir, COMMITS),
                                     _listing_log(spark, tables_dir), _cost_log(spark, tables_dir))
