"""Station queries: latest values, change history and location."""

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators.changes import diff_snapshots
from slotwise.operators.records import deduplicate_replays
from slotwise.operators.sites import cluster_sites
from slotwise.plans.master_list import merge_deliveries, write_history
from slotwise.queries.terms import STATION_COLUMNS, VALID_PREDICATE, with_ctes
from slotwise.schema import VALUE_FIELDS
from slotwise.sources.drop import open_drop
from slotwise.sources.tables import read_table
from slotwise.storage import new_work_folder


def dedup_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the replayed stream to one row per station, with its latest values and send count."""
    return deduplicate_replays(read_table(spark, data_dir, "stream_records"))


DEDUP_REPLAY_SQL = with_ctes(
    f"""
    SELECT {STATION_COLUMNS}, count(DISTINCT sequence_no) OVER station AS times_sent,
        count(DISTINCT ({STATION_COLUMNS})) OVER station AS variants, min(arrived_at) OVER station AS first_arrived_at,
        max(arrived_at) OVER station AS last_arrived_at
    FROM stream WHERE {VALID_PREDICATE} WINDOW station AS (PARTITION BY id)
    QUALIFY row_number() OVER (station ORDER BY arrived_at DESC, sequence_no DESC) = 1"""
)


def station_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each station's latest delivered values into a copy of the master list, and return that table."""
    return merge_deliveries(
        spark,
        data_dir,
        read_table(spark, data_dir, "stations"),
        new_work_folder(spark, "master-list"),
    )


STATION_UPSERT_SQL = with_ctes(f"""
    WITH d AS (
        SELECT * FROM csv_rows WHERE {VALID_PREDICATE} AND slot IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY slot DESC, file_id DESC, line_no DESC) = 1)
    SELECT coalesce(s.id, d.id) AS id, {", ".join(f"coalesce(d.{name}, s.{name}) AS {name}" for name in VALUE_FIELDS)},
        CASE WHEN s.id IS NULL THEN 'inserted' WHEN d.id IS NULL THEN 'kept'
            WHEN {" OR ".join(f"d.{name} IS DISTINCT FROM s.{name}" for name in VALUE_FIELDS)} THEN 'updated'
            ELSE 'unchanged' END AS action,
        slot AS source_slot
    FROM stations s FULL JOIN d ON s.id = d.id""")


def station_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history: each station's versions with their validity intervals."""
    return write_history(
        read_table(spark, data_dir, "station_archive"),
        new_work_folder(spark, "station-history"),
    )


STATION_CHANGE_HISTORY_SQL = with_ctes(f"""
    WITH per_slot AS (
        SELECT slot, {STATION_COLUMNS} FROM archive WHERE {VALID_PREDICATE} AND slot IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id, slot ORDER BY elevation DESC, lon DESC, lat DESC, name DESC, address DESC) = 1),
    marked AS (
        SELECT *, ({STATION_COLUMNS}) IS DISTINCT FROM lag(({STATION_COLUMNS})) OVER (PARTITION BY id ORDER BY slot) AS changed FROM per_slot),
    numbered AS (
        SELECT *, (count(*) FILTER (changed) OVER (PARTITION BY id ORDER BY slot))::INTEGER AS version_no FROM marked)
    SELECT {STATION_COLUMNS}, version_no, min(slot) AS valid_from,
        lead(min(slot)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to, count(*) AS slots_seen
    FROM numbered GROUP BY {STATION_COLUMNS}, version_no""")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations added, removed or changed between consecutive snapshots of each feed."""
    return diff_snapshots(open_drop(spark, data_dir))


SNAPSHOT_DIFF_SQL = with_ctes(f"""
    WITH sets AS (
        SELECT feed_id, slot, id, list_sort(list(DISTINCT ({STATION_COLUMNS}))) AS variants
        FROM csv_rows WHERE {VALID_PREDICATE} AND slot IS NOT NULL GROUP BY feed_id, slot, id),
    steps AS (
        SELECT *, lag(slot) OVER (PARTITION BY feed_id ORDER BY slot) AS previous_slot
        FROM (SELECT DISTINCT feed_id, slot FROM sets) QUALIFY previous_slot IS NOT NULL),
    newer AS (SELECT * FROM steps JOIN sets USING (feed_id, slot)),
    older AS (
        SELECT steps.*, id, variants FROM steps JOIN sets ON sets.feed_id = steps.feed_id AND sets.slot = previous_slot)
    SELECT feed_id, slot, id, previous_slot,
        CASE WHEN older.variants IS NULL THEN 'added' WHEN newer.variants IS NULL THEN 'removed' ELSE 'changed' END
            AS change
    FROM newer FULL JOIN older USING (feed_id, slot, previous_slot, id)
    WHERE newer.variants IS DISTINCT FROM older.variants""")


def station_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations with valid coordinates into sites: connected components over edges of at most 50 metres."""
    return cluster_sites(read_table(spark, data_dir, "stations"))


STATION_SITE_GROUPS_SQL = with_ctes("""
    WITH RECURSIVE links AS (
        SELECT a.id, b.id AS other FROM placed a JOIN placed b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
        WHERE 2 * 6371000 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 50),
    reached(id, other) AS (
        SELECT id, other FROM links UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other)
    SELECT id, min(other) AS site_id, count(*) AS site_size FROM reached GROUP BY id""")
