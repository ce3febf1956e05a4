"""Schemas for all library inputs, and keys and sort orders for its outputs."""

# Columns stored in a current-format capture file.
CAPTURE_FILE_SCHEMA = (
    "pd_id bigint, capture_second int, near_reply_addr binary, far_reply_addr binary, "
    "near_reply_age_s smallint, far_reply_age_s smallint, fie_transit_s smallint"
)

# Columns stored in a legacy-format capture file.
LEGACY_FILE_SCHEMA = (
    "probing_directive_id bigint, near_reply_address binary, far_reply_address binary, "
    "capture_second int, time_deltas bigint"
)

LEGACY_LITE_SCHEMA = (
    "sequence_number bigint, probing_directive_id bigint, near_reply_address binary, "
    "far_reply_address binary, capture_timestamp bigint"
)

MERGED_SCHEMA = (
    "row_no bigint, pd_id bigint, capture_time bigint, fie_build_time bigint, near_reply_time bigint, "
    "far_reply_time bigint, near_reply_addr binary, far_reply_addr binary"
)

NETWORK_INTERFACES_TYPE = (
    "array<struct<network: string, subnetwork: string, network_ip: string, ipv6_address: string, "
    "access_configs: array<struct<nat_ip: string>>, "
    "ipv6_access_configs: array<struct<external_ipv6: string, external_ipv6_prefix_length: int>>>>"
)

# Table schemas of a campaign archive. The readers in `fwdlake.sources` load raw files into the same schemas.
ARCHIVE_SCHEMAS = {
    "captures": f"file_path string, row_pos bigint, interval_start timestamp, {CAPTURE_FILE_SCHEMA}",
    "capture_files": (
        "file_path string, folder string, file_name string, format string, "
        "interval_start timestamp, interval_seconds int"
    ),
    "directives": (
        "pd_id bigint, agent_id string, ip_version smallint, protocol smallint, destination_addr binary, "
        "near_ttl smallint, first_half_word int, second_half_word int"
    ),
    "directive_lines": "file_name string, line_no bigint, first_id bigint, line string",
    "id_list_lines": "list_name string, line string",
    "legacy_captures": f"file_name string, row_pos bigint, {LEGACY_FILE_SCHEMA}",
    "event_lines": "file_name string, line_no bigint, line string",
    "dump_lines": "dump_name string, side string, line_no bigint, line string",
    "rib_lines": "dump_date date, line string",
    "vm_listings": (
        "snapshot_time timestamp, name string, zone string, machine_type string, status string, "
        f"creation_timestamp string, last_start_timestamp string, network_interfaces {NETWORK_INTERFACES_TYPE}, "
        "lookup_output string, lookup_error string"
    ),
    "subnets": "self_link string, ip_cidr_range string, external_ipv6_prefix string, internal_ipv6_prefix string",
    "alias_probes": (
        "probe_id bigint, batch_id bigint, sent_time timestamp, target_addr binary, reply_addr binary, ip_id int"
    ),
}

DIRECTIVE_COLUMNS = (
    "pd_id",
    "agent_id",
    "ip_version",
    "protocol",
    "destination_addr",
    "near_ttl",
    "first_half_word",
    "second_half_word",
)

# A handle identifies a router interface observed by one agent on the path to one destination.
HANDLE_KEY = ("agent_id", "ip_version", "near_addr", "destination_addr")

# Probes in a flow share the same header fields, so per-flow load balancers route them along the same path.
FLOW_KEY = (
    "agent_id",
    "destination_addr",
    "protocol",
    "first_half_word",
    "second_half_word",
)

OBSERVATION_ORDER = ("pd_id", "capture_time")
DECISION_ORDER = (*HANDLE_KEY, "capture_time", "pd_id")
