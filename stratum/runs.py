"""Runnable jobs and reports over a folder of feed tables.

Every function here takes ``(spark, folder)``, where ``folder`` holds the
parsed feed tables (``epidemiology.parquet`` and the rest, plus
``feed_files`` and ``feed_lines`` for raw deliveries), and returns a
DataFrame.  Jobs that write tables do so in a fresh workspace under the
session's checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .feeds import DAILY_FEEDS, DIMENSION_FEEDS, EPIDEMIOLOGY, FEEDS, MOBILITY, SILVER, VACCINATIONS, bronze_table_name
from .operators.contract import conform
from .operators.resolve import bronze_state, current_state, newest_per_key, normalized, settle_files
from .operators.upsert import AMBIGUOUS_MESSAGE, ambiguous_matches, outcome_counts, upsert
from .plans import forecast, indicators, reports, vintages
from .plans.audit import audit_log
from .plans.bronze import QUARANTINE_TABLE, load_bronze, load_or_merge, quarantine_rows, refresh_latest
from .plans.silver import SILVER_TABLE, build_silver, match_counts, silver_join
from .plans.workspace import Workspace
from .sources import csv_lines
from .sources.export import export, must_refuse, release_csv
from .sources.parsed import read_feeds, read_table
from .sources.releases import Releases

ALL_FEEDS = DAILY_FEEDS + DIMENSION_FEEDS


def _states(spark: SparkSession, folder: str, feeds=DAILY_FEEDS, with_refresh: bool = True) -> dict[str, DataFrame]:
    rows = read_feeds(spark, folder, list(feeds))
    return {f: bronze_state(rows[f], FEEDS[f], with_refresh=with_refresh) for f in feeds}


# -- bronze loads ----------------------------------------------------------------

def _bronze(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    ws = Workspace.fresh(spark, f"bronze_{feed}")
    wh = ws.warehouse
    spec = FEEDS[feed]
    load_bronze(wh, read_table(spark, folder, feed), spec)
    return wh.read(bronze_table_name(feed), spec.column_names)


def bronze_epidemiology(spark: SparkSession, folder: str) -> DataFrame:
    """Full-edition epidemiology load (update all, insert all)."""
    return _bronze(spark, folder, "epidemiology")


def bronze_hospitalizations(spark: SparkSession, folder: str) -> DataFrame:
    """Full-edition hospitalizations load (listed update of every measure)."""
    return _bronze(spark, folder, "hospitalizations")


def bronze_mobility(spark: SparkSession, folder: str) -> DataFrame:
    """Full-edition mobility load (listed update of every measure)."""
    return _bronze(spark, folder, "mobility")


def bronze_vaccinations(spark: SparkSession, folder: str) -> DataFrame:
    """Full-edition vaccinations load; later files update the six all-vaccine measures only."""
    return _bronze(spark, folder, "vaccinations")


def bronze_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Full-edition demographics load, keyed by location alone."""
    return _bronze(spark, folder, "demographics")


def bronze_health(spark: SparkSession, folder: str) -> DataFrame:
    """Full-edition health load; later files never update pollution_mortality_rate."""
    return _bronze(spark, folder, "health")


# -- refresh and silver --------------------------------------------------------------

def latest_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze loads of all six feeds, then every latest file applied; one outcome row per feed."""
    ws = Workspace.fresh(spark, "refresh")
    wh = ws.warehouse
    rows = read_feeds(spark, folder)
    for feed, df in rows.items():
        load_bronze(wh, df, FEEDS[feed], write_quarantine=False)
    outcomes = refresh_latest(wh, rows, FEEDS)
    return spark.createDataFrame(
        [(o.feed, o.rows_updated, o.rows_inserted, o.rows_quarantined, o.rows_after) for o in outcomes],
        "feed string, rows_updated bigint, rows_inserted bigint, rows_quarantined bigint, rows_after bigint",
    )


def silver_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The wide silver table built from the refreshed bronze states, persisted and read back."""
    ws = Workspace.fresh(spark, "silver")
    wh = ws.warehouse
    build_silver(wh, _states(spark, folder))
    return wh.read(SILVER_TABLE, SILVER.column_names)



def silver_export(spark: SparkSession, folder: str) -> DataFrame:
    """This run's silver join result exported to a Parquet target and read back.

    A second export in the default mode must fail and leave the target as it
    was; that refusal is checked before the target is returned.
    """
    ws = Workspace.fresh(spark, "export")
    result = silver_join(_states(spark, folder))
    target = ws.path("export", "silver_aggregated")
    back = export(result, target)
    must_refuse(lambda: export(result, target, read_back=False))
    return back


def silver_csv_release(spark: SparkSession, folder: str) -> DataFrame:
    """The silver rows released as CSV files by country, read back from those files.

    A second release to the same target must fail and leave it as it was.
    """
    silver = _silver(spark, folder)
    country = indicators.country_of(F.col("location_key"))
    rows = silver.select(country.alias("country"), *silver.columns)
    target = Workspace.fresh(spark, "csv_release").path("silver")
    back = release_csv(rows, target, country)
    must_refuse(lambda: release_csv(rows, target, country))
    return back


def silver_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Spine rows of the silver join and how many found a row in each attached feed."""
    return match_counts(_states(spark, folder))


def spine_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of attached daily feeds that the silver left join drops."""
    return reports.orphan_keys(_states(spark, folder))


def spine_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Latest hospitalization and mobility rows left-joined onto latest epidemiology rows, no dedup."""
    from .operators.joins import spine_join

    rows = read_feeds(spark, folder, ["epidemiology", "hospitalizations", "mobility"])

    def latest(feed):
        return rows[feed].where(F.col("edition") == "latest").select("location_key", "date", *FEEDS[feed].measure_names)

    return spine_join(latest("epidemiology"), [latest("hospitalizations"), latest("mobility")], ["location_key", "date"])


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return silver_join(_states(spark, folder))


def silver_with_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows with the demographics and health of their location."""
    return indicators.with_dimensions(_silver(spark, folder), *_states(spark, folder, DIMENSION_FEEDS).values())


def daily_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day incidence, test positivity and share of people fully vaccinated, per location and date."""
    return indicators.daily_indicators(_silver(spark, folder), _states(spark, folder, ["demographics"])["demographics"])


def mobility_case_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """How each kind of mobility relates to case counts up to four weeks later, per location."""
    return indicators.mobility_case_correlation(_silver(spark, folder))


def monthly_country_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals of silver per country and administrative level."""
    return indicators.monthly_country_summary(_silver(spark, folder))


def subdivision_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of countries and regions against the sum over their direct subdivisions."""
    return indicators.subdivision_totals_check(_states(spark, folder, ["epidemiology"])["epidemiology"])


def case_forecast(spark: SparkSession, folder: str, cutoff: datetime.date = datetime.date(2022, 9, 3)) -> DataFrame:
    """Each location's daily new cases two weeks ahead of a cut-off date, beside those reported."""
    return forecast.case_forecast(_states(spark, folder, ["epidemiology"])["epidemiology"], cutoff)


# -- resolution and history --------------------------------------------------------

def last_load_wins_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current epidemiology value per key over both editions: the last delivered row wins."""
    rows = read_table(spark, folder, "epidemiology")
    state = current_state(rows, EPIDEMIOLOGY, editions=("full", "latest"))
    return state.select("date", "location_key", F.col("last_file_id").alias("file_id"), *EPIDEMIOLOGY.measure_names)


def correction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every epidemiology measure value a later delivery changed, with old and new values."""
    return reports.value_changes(read_table(spark, folder, "epidemiology"), "epidemiology", "bigint")


def dimension_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every dimension value a later delivery changed for a location."""
    frames = []
    for feed in DIMENSION_FEEDS:
        ch = reports.value_changes(read_table(spark, folder, feed), feed, "double")
        frames.append(ch.select(F.lit(feed).alias("feed"), "location_key", "file_id", "column_name", "old_value", "new_value"))
    return frames[0].unionByName(frames[1])


def case_count_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Cases and deaths of each country, level and date, as known after each delivery day."""
    return vintages.case_count_vintages(read_table(spark, folder, "epidemiology"))


def change_data_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Change feed of the latest epidemiology files applied onto the full-edition bronze table.

    Each applied (file, key) is an insert (key new), an update (some measure
    differs from the key's value just before) or unchanged.
    """
    rows = read_table(spark, folder, "epidemiology")
    keys, measures = EPIDEMIOLOGY.key_names, EPIDEMIOLOGY.measure_names
    start = bronze_state(rows, EPIDEMIOLOGY, with_refresh=False).select(
        *keys, *measures, F.lit(None).cast("bigint").alias("file_id"), F.lit(0).alias("_phase"),
        F.lit(None).cast("timestamp").alias("delivered_at"),
    )
    latest, _ = settle_files(normalized(rows.where(F.col("edition") == "latest"), EPIDEMIOLOGY), keys, measures)
    applied = latest.select(*keys, *measures, "file_id", F.lit(1).alias("_phase"), "delivered_at")
    w = Window.partitionBy(*keys).orderBy("_phase", "delivered_at", "file_id")
    seq = start.unionByName(applied).select(
        *keys, "file_id", "_phase",
        F.lag(F.struct(*measures)).over(w).alias("_prev"),
        F.struct(*measures).alias("_cur"),
    ).where(F.col("_phase") == 1)
    change = F.when(F.col("_prev").isNull(), "insert").when(
        F.col("_prev").eqNullSafe(F.col("_cur")), "unchanged"
    ).otherwise("update")
    return seq.select("file_id", *keys, change.alias("change"))


# -- upsert variants ------------------------------------------------------------------

def _upsert_inputs(spark, folder, feed):
    rows = read_table(spark, folder, feed)
    spec = FEEDS[feed]
    return bronze_state(rows, spec, with_refresh=False), newest_per_key(rows, spec), spec


def upsert_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Newest latest epidemiology rows upserted into the bronze table, persisted by touched date partitions."""
    ws = Workspace.fresh(spark, "upsert_fact")
    wh = ws.warehouse
    rows = read_table(spark, folder, "epidemiology")
    spec = EPIDEMIOLOGY
    load_bronze(wh, rows, spec, write_quarantine=False)
    staged = wh.merge(
        bronze_table_name("epidemiology"), newest_per_key(rows, spec), spec.key_names,
        update=spec.measure_names, insert=spec.column_names, partition_by=spec.partition_by,
        columns=spec.column_names,
    )
    staged.cleanup()
    return wh.read(bronze_table_name("epidemiology"), spec.column_names)


def upsert_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Newest demographics rows upserted by location_key alone, values overwritten in place."""
    target, source, spec = _upsert_inputs(spark, folder, "demographics")
    return upsert(target, source, spec.key_names, update=spec.measure_names, insert=spec.column_names)


def upsert_insert_all(spark: SparkSession, folder: str) -> DataFrame:
    """Newest latest mobility rows: explicit update list, insert-all for new keys."""
    target, source, spec = _upsert_inputs(spark, folder, "mobility")
    return upsert(target, source, spec.key_names, update=spec.measure_names, insert=None)


def upsert_update_all(spark: SparkSession, folder: str) -> DataFrame:
    """Newest latest hospitalization rows: whole-row replacement, insert-all."""
    target, source, spec = _upsert_inputs(spark, folder, "hospitalizations")
    return upsert(target, source, spec.key_names, update=None, insert=None)


def upsert_partial(spark: SparkSession, folder: str) -> DataFrame:
    """Newest latest vaccination rows: keys and the six all-vaccine measures updated and inserted."""
    target, source, spec = _upsert_inputs(spark, folder, "vaccinations")
    listed = spec.updated
    return upsert(target, source, spec.key_names, update=listed, insert=spec.key_names + listed)


def upsert_key_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Demographics upsert matching location_key and population together."""
    target, source, spec = _upsert_inputs(spark, folder, "demographics")
    return upsert(target, source, ["location_key", "population"], update=spec.measure_names, insert=None)


def upsert_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Latest epidemiology rows with a NULL key part, upserted twice: inserted both times."""
    rows = read_table(spark, folder, "epidemiology")
    spec = EPIDEMIOLOGY
    target = bronze_state(rows, spec, with_refresh=False)
    source = rows.where(
        (F.col("edition") == "latest") & (F.col("date").isNull() | F.col("location_key").isNull())
    ).select(*spec.column_names)
    once = upsert(target, source, spec.key_names, update=spec.measure_names, insert=None)
    return upsert(once, source, spec.key_names, update=spec.measure_names, insert=None)


def upsert_ambiguous_source(spark: SparkSession, folder: str) -> DataFrame:
    """Target keys that two or more latest epidemiology rows would update.

    If there are any, the upsert is attempted: it must fail and leave the table as it was.
    """
    wh, spec, table = Workspace.fresh(spark, "ambiguous").warehouse, EPIDEMIOLOGY, bronze_table_name("epidemiology")
    rows = read_table(spark, folder, "epidemiology")
    load_bronze(wh, rows, spec, write_quarantine=False)
    source = rows.where(F.col("edition") == "latest")
    found = ambiguous_matches(wh.read(table), source, spec.key_names)
    if not found.isEmpty():
        held = lambda: wh.read(table).agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*spec.column_names))).first()
        before = held()
        try:
            wh.merge(table, source, spec.key_names, partition_by=spec.partition_by, columns=spec.column_names)
        except Exception as error:
            if AMBIGUOUS_MESSAGE not in str(error):
                raise
        else:
            raise RuntimeError("an ambiguous upsert was accepted")
        if held() != before:
            raise RuntimeError("a refused upsert changed its table")
    return found


def merge_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept, updated and inserted rows of the epidemiology fact upsert."""
    target, source, spec = _upsert_inputs(spark, folder, "epidemiology")
    merged = upsert(target, source, spec.key_names, update=spec.measure_names, insert=None, action_col="_action")
    return outcome_counts(merged, "_action")


def assignment_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Latest vaccination rows mapped onto the refresh insert list; other measures NULL."""
    rows = read_table(spark, folder, "vaccinations").where(F.col("edition") == "latest")
    listed = set(VACCINATIONS.key_names + VACCINATIONS.inserted_on_refresh)
    return rows.select(
        *[F.col(c) if c in listed else F.lit(None).cast(VACCINATIONS.type_of(c)).alias(c) for c in VACCINATIONS.column_names]
    )


def null_key_match(spark: SparkSession, folder: str) -> DataFrame:
    """Latest epidemiology rows flagged by whether a full-edition row has an equal key (plain equality)."""
    rows = read_table(spark, folder, "epidemiology")
    left = rows.where(F.col("edition") == "latest").select("file_id", "date", "location_key")
    right = rows.where(F.col("edition") == "full").select("date", "location_key").distinct().withColumn("_m", F.lit(True))
    j = left.join(right, ["date", "location_key"], "left")
    return j.select("file_id", "date", "location_key", F.col("_m").isNotNull().alias("matched"))


def date_cutoff(spark: SparkSession, folder: str, since: str = "2022-09-20") -> DataFrame:
    """Epidemiology rows dated on or after a cutoff, for an incremental load."""
    rows = read_table(spark, folder, "epidemiology")
    return rows.where(F.col("date") >= F.lit(since).cast("date"))


def conform_to_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Mobility rows conformed to the declared contract: NULL-key rows out, NaN as NULL."""
    rows = read_table(spark, folder, "mobility")
    kept, _ = conform(rows, MOBILITY, leading=["file_id", "edition", "delivered_at"])
    removed = quarantine_rows(rows, MOBILITY).where(F.col("reason") == "null_key")
    Workspace.fresh(spark, "conform").warehouse.append(removed, "quarantine")
    return kept


# -- reports over delivered rows ------------------------------------------------------

def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per feed table, as logged after ingest."""
    return reports.row_counts(read_feeds(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per measure column of every bronze table after the latest refresh."""
    return reports.null_profile(_states(spark, folder, ALL_FEEDS))


def location_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's date coverage per daily feed, after the latest refresh."""
    return reports.location_coverage(_states(spark, folder))


def series_date_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing dates inside each location's epidemiology series."""
    return reports.series_date_gaps(_states(spark, folder, ["epidemiology"])["epidemiology"])


def series_date_gaps_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing dates inside each location's series, for every daily feed on its own."""
    gaps = [reports.series_date_gaps(state).select(F.lit(feed).alias("feed"), "*") for feed, state in _states(spark, folder).items()]
    return reduce(DataFrame.unionByName, gaps)


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily feed and location: newest date held and when it was last delivered."""
    return reports.feed_freshness(read_feeds(spark, folder, DAILY_FEEDS))


def approx_distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct locations per daily feed and date."""
    return reports.approx_distinct_locations(read_feeds(spark, folder, DAILY_FEEDS))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily-feed rows delivered more than a week after their date."""
    return reports.late_arrivals(read_feeds(spark, folder, DAILY_FEEDS))


def location_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Location keys with surrounding spaces, lower case or more than ten characters."""
    return reports.location_key_check(read_feeds(spark, folder))


def duplicate_delivery_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows delivered more than once, whole, within one file."""
    return reports.duplicate_delivery_rows(read_feeds(spark, folder))


def column_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Contract violations per feed, file and rule."""
    return reports.column_contract(read_feeds(spark, folder))


def bad_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """All files of the six feeds loaded; the rows that could not be, with the reason, from the quarantine table."""
    wh = Workspace.fresh(spark, "quarantine").warehouse
    for feed, rows in read_feeds(spark, folder).items():
        load_bronze(wh, rows, FEEDS[feed], editions=("full", "latest"))
    return wh.read(QUARANTINE_TABLE, ["feed", "file_id", "date", "location_key", "reason"])


# -- raw files ----------------------------------------------------------------------------

def _raw_lines(spark, folder, feed=None):
    files = read_table(spark, folder, "feed_files").where(F.col("stage") == "raw")
    if feed:
        files = files.where(F.col("feed") == feed)
    lines = read_table(spark, folder, "feed_lines")
    return lines.join(files.select("file_id"), "file_id", "left_semi"), files


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Raw epidemiology CSV files parsed by header name into typed rows with a validity flag."""
    lines, _ = _raw_lines(spark, folder, "epidemiology")
    return csv_lines.parse_lines(lines, EPIDEMIOLOGY)


def snapshot_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """All raw files of the six feeds read into one typed frame per feed; one summary row per file."""
    _, files = _raw_lines(spark, folder)
    frames = {feed: csv_lines.parse_lines(_raw_lines(spark, folder, feed)[0], FEEDS[feed]) for feed in ALL_FEEDS}
    counts = F.count(F.lit(1)).alias("data_lines"), F.count_if("valid").alias("valid_rows")
    per_file = reduce(DataFrame.unionByName, [frame.groupBy("file_id").agg(*counts) for frame in frames.values()])
    out = files.select("file_id", "feed").join(per_file, "file_id", "left")
    return out.select(
        "file_id", "feed",
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.coalesce("valid_rows", F.lit(0)).alias("valid_rows"),
    )


def csv_infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column types of every raw file inferred from its cells."""
    lines, _ = _raw_lines(spark, folder)
    return csv_lines.infer_types(lines)


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw file's header compared with its feed's declared columns."""
    lines, files = _raw_lines(spark, folder)
    declared = {f: FEEDS[f].column_names for f in ALL_FEEDS}
    return csv_lines.header_drift(lines, files, declared)


def header_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Raw epidemiology rows kept to the columns of the first raw delivery's header, in its order."""
    lines, files = _raw_lines(spark, folder, "epidemiology")
    first = files.orderBy("delivered_at", "file_id").select("file_id").limit(1)
    header = lines.join(first, "file_id", "left_semi").where(F.col("line_no") == 1).select("line").first()
    parsed = csv_lines.parse_lines(lines, EPIDEMIOLOGY)
    return csv_lines.select_like_header(parsed, header[0]) if header else parsed


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered again under an earlier file's name, and whether the content is identical."""
    files = read_table(spark, folder, "feed_files")
    lines = read_table(spark, folder, "feed_lines").select("file_id", "line_no", "line").distinct()
    w = Window.partitionBy("file_name").orderBy("delivered_at", "file_id")
    ranked = files.select("file_id", "file_name", F.first("file_id").over(w).alias("first_file_id"),
                          F.row_number().over(w).alias("_rn"))
    later = ranked.where(F.col("_rn") > 1).select("file_id", "file_name", "first_file_id")
    sizes = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    a = lines.alias("a")
    b = lines.alias("b")
    pairs = later.select("file_id", "first_file_id")
    common = (
        pairs.join(a, pairs.file_id == F.col("a.file_id"))
        .join(b, (pairs.first_file_id == F.col("b.file_id")) & (F.col("a.line_no") == F.col("b.line_no"))
              & (F.col("a.line") == F.col("b.line")))
        .groupBy(pairs.file_id).agg(F.count(F.lit(1)).alias("common"))
    )
    s1 = sizes.select(F.col("file_id"), F.col("n").alias("n_file"))
    s0 = sizes.select(F.col("file_id").alias("first_file_id"), F.col("n").alias("n_first"))
    j = later.join(s1, "file_id", "left").join(s0, "first_file_id", "left").join(common, "file_id", "left")
    same = (F.col("n_file").isNotNull() & F.col("n_first").isNotNull() & (F.col("n_file") == F.col("n_first"))
            & (F.coalesce("common", F.lit(0)) == F.col("n_file")))
    return j.select("file_id", "file_name", "first_file_id", same.alias("same_content"))


# -- tables, loads and the layered run ----------------------------------------------------

def scan_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze mobility table read back through the catalog by name, declared column order."""
    wh = Workspace.fresh(spark, "scan_name").warehouse
    load_bronze(wh, read_table(spark, folder, "mobility"), MOBILITY, write_quarantine=False)
    return wh.read_by_name(bronze_table_name("mobility"), MOBILITY.column_names)


def scan_by_path(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze epidemiology table opened by its directory with the declared schema."""
    wh = Workspace.fresh(spark, "scan_path").warehouse
    load_bronze(wh, read_table(spark, folder, "epidemiology"), EPIDEMIOLOGY, write_quarantine=False)
    table = bronze_table_name("epidemiology")
    return wh.read_path(wh.location(table), EPIDEMIOLOGY.schema(), EPIDEMIOLOGY.partition_by)


def declare_table(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze mobility table declared (twice, idempotently); its declared columns.

    The feed's rows are read only to check that declaring again keeps a
    loaded table's rows.
    """
    wh = Workspace.fresh(spark, "declare").warehouse
    table = bronze_table_name("mobility")
    wh.declare(table, MOBILITY.schema(), MOBILITY.partition_by)
    load_bronze(wh, read_table(spark, folder, "mobility"), MOBILITY, write_quarantine=False)
    before = wh.read(table).count()
    wh.declare(table, MOBILITY.schema(), MOBILITY.partition_by)
    if wh.read(table).count() != before:
        raise RuntimeError("declaring an existing table changed its rows")
    catalog = {c.name: c for c in wh.columns(table)}
    rows = [
        (i + 1, name, catalog[name].dataType, bool(catalog[name].isPartition))
        for i, name in enumerate(MOBILITY.column_names)
    ]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, is_partition boolean")


def overwrite_managed(spark: SparkSession, folder: str) -> DataFrame:
    """A managed date-partitioned table overwritten with new rows and a new schema."""
    wh = Workspace.fresh(spark, "overwrite").warehouse
    rows = read_table(spark, folder, "epidemiology")
    table = bronze_table_name("epidemiology")
    load_bronze(wh, rows, EPIDEMIOLOGY, write_quarantine=False)
    cols = ["file_id", "date", "location_key", *EPIDEMIOLOGY.measure_names]
    second = rows.where(
        (F.col("edition") == "latest") & F.col("date").isNotNull() & F.col("location_key").isNotNull()
    ).select(*cols)
    wh.overwrite(second, table, ["date"])
    return wh.read(table, cols)


def load_or_merge_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Mobility loaded into a declared empty table (overwrite), then the newest latest rows upserted."""
    wh = Workspace.fresh(spark, "load_or_merge").warehouse
    table = bronze_table_name("mobility")
    rows = read_table(spark, folder, "mobility")
    wh.declare(table, MOBILITY.schema(), MOBILITY.partition_by)
    first = bronze_state(rows, MOBILITY, with_refresh=False)
    load_or_merge(wh, first, table, MOBILITY)
    load_or_merge(wh, newest_per_key(rows, MOBILITY), table, MOBILITY, update=MOBILITY.measure_names)
    return wh.read(table, MOBILITY.column_names)


def load_or_merge_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Silver created from the full-edition states, then the refreshed join upserted into it."""
    wh = Workspace.fresh(spark, "silver_merge").warehouse
    build_silver(wh, _states(spark, folder, with_refresh=False))
    build_silver(wh, _states(spark, folder))
    return wh.read(SILVER_TABLE, SILVER.column_names)


def export_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze epidemiology exported in each save mode and read back.

    The default mode must refuse a second export, append must double the
    rows and overwrite restore one copy; the target read back at the end
    equals the first export.
    """
    ws = Workspace.fresh(spark, "roundtrip")
    wh = ws.warehouse
    load_bronze(wh, read_table(spark, folder, "epidemiology"), EPIDEMIOLOGY, write_quarantine=False)
    rows = wh.read(bronze_table_name("epidemiology"), EPIDEMIOLOGY.column_names)
    target = ws.path("export", "epidemiology")
    first = export(rows, target).count()
    must_refuse(lambda: export(rows, target, read_back=False))
    if export(rows, target, mode="append").count() != 2 * first:
        raise RuntimeError("append did not add every row")
    back = export(rows, target, mode="overwrite")
    if back.count() != first:
        raise RuntimeError("overwrite did not restore one copy")
    return back


def table_is_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Six bronze tables declared, two loaded; whether each holds a row."""
    wh = Workspace.fresh(spark, "empty").warehouse
    for feed in ALL_FEEDS:
        spec = FEEDS[feed]
        wh.declare(bronze_table_name(feed), spec.schema(), spec.partition_by)
    for feed in ("epidemiology", "mobility"):
        load_bronze(wh, read_table(spark, folder, feed), FEEDS[feed], write_quarantine=False)
    out = [(bronze_table_name(f), wh.is_empty(bronze_table_name(f))) for f in ALL_FEEDS]
    return spark.createDataFrame(out, "table_name string, is_empty boolean")


def incremental_partition_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The epidemiology fact upsert persisted by rewriting only touched date partitions.

    One row per date partition of the result with its row count and whether
    the source touched it.
    """
    wh = Workspace.fresh(spark, "partition_merge").warehouse
    rows = read_table(spark, folder, "epidemiology")
    spec = EPIDEMIOLOGY
    table = bronze_table_name("epidemiology")
    load_bronze(wh, rows, spec, write_quarantine=False)
    source = newest_per_key(rows, spec)
    staged = wh.merge(table, source, spec.key_names, update=spec.measure_names, insert=None,
                      partition_by=spec.partition_by, columns=spec.column_names)
    staged.cleanup()
    touched = source.select("date").distinct().withColumn("touched", F.lit(True))
    per_date = wh.read(table).groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    return per_date.join(touched, "date", "left").select(
        "date", "rows", F.coalesce("touched", F.lit(False)).alias("touched")
    )


def backfill_by_date_ranges(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """The full epidemiology edition loaded in consecutive date ranges, one upsert each, resumable."""
    from .plans.backfill import backfill

    wh = Workspace.fresh(spark, "backfill").warehouse
    backfill(wh, read_table(spark, folder, "epidemiology"), EPIDEMIOLOGY, days=days)
    return wh.read(bronze_table_name("epidemiology"), EPIDEMIOLOGY.column_names)


def _layered(spark, folder, wh, ws):
    rows = read_feeds(spark, folder)
    for feed in ALL_FEEDS:
        load_bronze(wh, rows[feed], FEEDS[feed])
    refresh_latest(wh, rows, FEEDS)
    tables = {f: wh.read(bronze_table_name(f), FEEDS[f].column_names) for f in DAILY_FEEDS}
    result = build_silver(wh, tables)
    return result


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of the six bronze loads, the six refresh jobs and the silver build."""
    ws = Workspace.fresh(spark, "audit")
    wh = ws.warehouse
    _layered(spark, folder, wh, ws)
    return audit_log(wh).drop("rows_quarantined", "violations")


def layered_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze loads, latest refresh, silver build and export in order; table sizes."""
    from .plans.layered import run_layered

    ws = Workspace.fresh(spark, "layered")
    return run_layered(ws, read_feeds(spark, folder), export_target=ws.path("export", "silver_aggregated"))


def refresh_atomic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The six bronze tables released, refreshed, and released again in one step; rows per table afterwards."""
    ws = Workspace.fresh(spark, "atomic")
    rows, releases = read_feeds(spark, folder), Releases(spark, ws.path("releases"))
    loaded = _states(spark, folder, ALL_FEEDS, with_refresh=False)
    releases.publish({bronze_table_name(f): (state, FEEDS[f]) for f, state in loaded.items()})
    outcomes = refresh_latest(ws.warehouse, rows, FEEDS, releases=releases)
    return spark.createDataFrame([(o.feed, o.rows_after) for o in outcomes], "feed string, rows_after bigint")


def silver_incremental_build(spark: SparkSession, folder: str) -> DataFrame:
    """Silver refreshed only for the keys the latest refresh inserted or updated."""
    from .plans.silver import incremental_silver

    wh = Workspace.fresh(spark, "silver_incr").warehouse
    rows = read_feeds(spark, folder, DAILY_FEEDS)
    for feed in DAILY_FEEDS:
        load_bronze(wh, rows[feed], FEEDS[feed], write_quarantine=False)
    tables = {f: wh.read(bronze_table_name(f), FEEDS[f].column_names) for f in DAILY_FEEDS}
    build_silver(wh, tables)
    outcomes = refresh_latest(wh, rows, FEEDS, keep_touched=True)
    touched = {o.feed: spark.read.parquet(o.touched_path) for o in outcomes}
    tables = {f: wh.read(bronze_table_name(f), FEEDS[f].column_names) for f in DAILY_FEEDS}
    incremental_silver(wh, tables, touched)
    return wh.read(SILVER_TABLE, SILVER.column_names)
