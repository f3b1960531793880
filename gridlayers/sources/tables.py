"""Declared schemas of the landed tables and a reader for them.

Landed tables are read with their declared schema, never inferred, so a
drifting file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS_COLUMNS = [
    "device_id", "location_id", "timestamp", "energy_kwh", "voltage",
    "current_amp", "power_factor", "temperature", "humidity", "raw_data",
]

SCHEMAS: dict[str, str] = {
    "energy_consumption_raw": (
        "device_id bigint, location_id bigint, timestamp timestamp, energy_kwh double, "
        "voltage double, current_amp double, power_factor double, temperature double, "
        "humidity double, raw_data string"
    ),
    "devices_raw": (
        "device_id bigint, device_name string, device_type string, location_id bigint, "
        "manufacturer string, model string, installation_date date, "
        "last_maintenance_date date, status string, raw_data string"
    ),
    "device_registry": (
        "device_id bigint, device_name string, device_type_id bigint, location_id bigint, "
        "installation_date date, power_rating_max int, voltage_standard int, "
        "manufacturer string, model string, serial_number string, status string, "
        "last_maintenance_date date, next_maintenance_date date, created_at timestamp, "
        "updated_at timestamp"
    ),
    "locations_raw": (
        "location_id bigint, location_name string, region string, city string, "
        "address string, latitude double, longitude double, timezone string, "
        "country string, raw_data string"
    ),
    "location_catalog": (
        "location_id bigint, location_name string, region string, city string, "
        "timezone string, latitude double, longitude double, address string, "
        "postal_code string, country string, is_active int"
    ),
    "river_flow": (
        "timestamp timestamp, river_name string, ges_name string, water_level_m double, "
        "flow_rate_m3_s double, power_output_mw double"
    ),
    "market_data": (
        "timestamp timestamp, trading_zone string, price_eur_mwh double, volume_mwh double"
    ),
    "feed_messages": (
        "topic string, partition int, offset bigint, kafka_ts timestamp, value string"
    ),
    "market_api_responses": (
        "response_id bigint, area string, fetched_at timestamp, http_status int, body string"
    ),
    "dq_test_summary": (
        "test_name string, test_date date, test_time timestamp, table_name string, "
        "column_name string, test_type string, expected_value string, actual_value string, "
        "result string, severity string, error_message string"
    ),
    "job_runs": (
        "run_id string, dag_id string, state string, execution_date timestamp, "
        "start_date timestamp, end_date timestamp"
    ),
    "query_log": (
        "query_id string, event_time timestamp, type string, query string, "
        "query_duration_ms bigint, memory_usage bigint, user string"
    ),
}


def table_path(source_dir: str, name: str) -> str:
    """Location of a landed table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(source_dir, name))


def scan_table(spark: SparkSession, location: str, name: str, layer: str | None = None) -> DataFrame:
    """Read a table by name: a landed table in the folder ``location`` when
    ``layer`` is None, else the warehouse table ``layer/name`` under the
    warehouse root ``location``."""
    if layer is None:
        return read_table(spark, location, name)
    from gridlayers.sources.warehouse import Warehouse

    return Warehouse(spark, location).read(layer, name)


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream of its files, with the declared schema.

    The path is given as a glob so that a single landed file and a landing
    folder of many files are both accepted.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    base = table_path(source_dir, name)
    return reader.parquet(base[:-1] + "[" + base[-1] + "]")
