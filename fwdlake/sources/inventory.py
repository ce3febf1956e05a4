"""Readers for the cloud inventory: JSON listings of VMs and subnets, and each VM's lookup output."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fwdlake import schemas
from fwdlake.functions.times import timestamp_literal, parse_rfc3339
from fwdlake.locations import Location
from fwdlake.operators.lineage import materialize_as_parquet
from fwdlake.session import create_empty_df, temporarily
from fwdlake.sources.listing import build_file_list, scanned_file_name

# Fields read from the cloud API listings, in the archive's column order.
INSTANCE_FIELDS = (
    "name string, zone string, machineType string, status string, creationTimestamp string, "
    "lastStartTimestamp string, networkInterfaces array<struct<network: string, subnetwork: string, "
    "networkIP: string, ipv6Address: string, accessConfigs: array<struct<natIP: string>>, "
    "ipv6AccessConfigs: array<struct<externalIpv6: string, externalIpv6PrefixLength: int>>>>"
)
SUBNET_FIELDS = "selfLink string, ipCidrRange string, externalIpv6Prefix string, internalIpv6Prefix string"
_SUBNET_COLUMNS = (
    "self_link",
    "ip_cidr_range",
    "external_ipv6_prefix",
    "internal_ipv6_prefix",
)
_LOOKUP_SCHEMA = "name string, output string, error string"

# With the default open cost of 4 MB per file, each task would read only a few listings.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}

SNAPSHOT_NAME_PATTERN = r"(\d{8}T\d{6}(?:\.\d{1,6})?Z)"


def _read_json_array(
    spark: SparkSession, path: str | PathLike, schema: str
) -> DataFrame:
    location = Location(spark, path)
    location.require_existing()
    return spark.read.json(
        location.escaped, schema=schema, multiLine=True, mode="FAILFAST"
    )


def _read_whole_text_files(folder: Location, extension: str, column: str) -> DataFrame:
    """Read each `<name>.<extension>` as one row. Spark skips empty files, so they are restored from the listing."""
    names = folder.names(f"*.{extension}")
    if not names:
        return create_empty_df(folder.spark, f"name string, {column} string")
    contents_df = folder.spark.read.text(
        [(folder / name).escaped for name in names], wholetext=True
    )
    return (
        build_file_list(folder, names)
        .join(
            contents_df.select(scanned_file_name().alias("file_name"), "value"),
            "file_name",
            "left",
        )
        .select(
            F.regexp_replace("file_name", rf"\.{extension}\z", "").alias("name"),
            F.coalesce("value", F.lit("")).alias(column),
        )
    )


def read_subnets(spark: SparkSession, path: str | PathLike) -> DataFrame:
    """Read a JSON subnet listing into the archive's `subnets` schema."""
    return _read_json_array(spark, path, SUBNET_FIELDS).toDF(*_SUBNET_COLUMNS)


def _to_vm_listing(instances: DataFrame) -> DataFrame:
    return instances.select(
        "snapshot_time",
        "name",
        "zone",
        F.col("machineType").alias("machine_type"),
        "status",
        F.col("creationTimestamp").alias("creation_timestamp"),
        F.col("lastStartTimestamp").alias("last_start_timestamp"),
        F.col("networkInterfaces")
        .cast(schemas.NETWORK_INTERFACES_TYPE)
        .alias("network_interfaces"),
    )


def read_vm_listing(
    spark: SparkSession,
    path: str | PathLike,
    snapshot_time: datetime,
    lookups_dir: str | PathLike | None = None,
) -> DataFrame:
    """Read one snapshot into the archive's `vm_listings` schema.

    `lookups_dir` contains `<vm name>.txt` with a VM's lookup output, or `<vm name>.err` with the error message
    if the VM was unreachable.
    """
    listing = _to_vm_listing(
        _read_json_array(spark, path, INSTANCE_FIELDS).withColumn(
            "snapshot_time", timestamp_literal(snapshot_time)
        )
    )
    if lookups_dir is None:
        return listing.withColumns(
            {
                name: F.lit(None).cast("string")
                for name in ("lookup_output", "lookup_error")
            }
        )
    folder = Location(spark, lookups_dir)
    folder.require_existing()
    outputs = _read_whole_text_files(folder, "txt", "lookup_output")
    errors = _read_whole_text_files(folder, "err", "lookup_error")
    return listing.join(outputs, "name", "left").join(errors, "name", "left")


def _parse_snapshot_time() -> Column:
    folder_name = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
    return parse_rfc3339(
        F.regexp_replace(folder_name, r"\A(....)(..)(..)T(..)(..)", "$1-$2-$3T$4:$5:")
    )


def read_snapshots(
    spark: SparkSession, folders: Sequence[Location]
) -> tuple[DataFrame, DataFrame]:
    """Read snapshots into the archive's `vm_listings` and `subnets` schemas, using one scan per file type.

    A snapshot is a directory named by UTC timestamp, such as 20250310T120000Z. It contains `instances.json` and
    optionally `subnets.json` and `lookups.json`, an array of {"name", "output", "error"}. Only the latest record per
    subnet is kept. Each file is read once, eagerly; the results are backed by Parquet copies in the shared directory.
    """

    def read_json_arrays(
        locations: Sequence[Location], file_name: str, schema: str
    ) -> DataFrame:
        if not locations:
            return create_empty_df(spark, f"snapshot_time timestamp, {schema}")
        paths = [location.escaped for location in locations]
        parallelism = spark.sparkContext.defaultParallelism
        # Cap file listing parallelism; Spark would otherwise launch one listing task per path.
        with temporarily(
            spark,
            {
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                    parallelism
                )
            },
        ):
            df = spark.read.json(
                paths,
                schema=schema,
                multiLine=True,
                mode="FAILFAST",
                pathGlobFilter=file_name,
            )
        return df.select(_parse_snapshot_time().alias("snapshot_time"), "*")

    # Pass explicit file paths so that a snapshot without instances.json raises an error.
    vms = _to_vm_listing(
        read_json_arrays(
            [folder / "instances.json" for folder in folders],
            "instances.json",
            INSTANCE_FIELDS,
        )
    )
    lookups = read_json_arrays(folders, "lookups.json", _LOOKUP_SCHEMA).toDF(
        "snapshot_time", "name", "lookup_output", "lookup_error"
    )
    subnets = (
        read_json_arrays(folders, "subnets.json", SUBNET_FIELDS)
        .toDF("snapshot_time", *_SUBNET_COLUMNS)
        .groupBy("self_link")
        .agg(F.max_by(F.struct(*_SUBNET_COLUMNS), "snapshot_time").alias("latest"))
    )
    with temporarily(spark, _SMALL_FILE_SETTINGS):
        return materialize_as_parquet(
            vms.join(lookups, ["snapshot_time", "name"], "left")
        ), materialize_as_parquet(subnets.select("latest.*"))
