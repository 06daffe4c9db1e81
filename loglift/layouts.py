"""Record layouts of the network and event logs.

Positions, tags, table names and declared schemas are plain data here; the
operators take them as arguments, so another deployment can pass its own.
"""

from __future__ import annotations

from dataclasses import dataclass

# Positions 1-11 shared by the three network layouts of a tagged line.
COMMON_NETWORK_FIELDS = [
    "C1", "applianceName", "tenantName", "generateTime", "tenantId", "vsnId",
    "sentOctets", "recvdOctets", "sessCnt", "mstatsType", "duration",
]


@dataclass(frozen=True)
class TaggedLayout:
    """One record kind of a tagged line: field 0 is ``tag``, fields 1.. are ``columns``."""

    tag: str
    table: str
    columns: tuple[str, ...]
    integer_columns: tuple[str, ...] = ()

    @property
    def fields_needed(self) -> int:
        return len(self.columns) + 1


# The four record kinds of a tagged network log and their target tables.
BANDWIDTH = TaggedLayout(
    "bwMonLog", "bwmonlog",
    tuple(COMMON_NETWORK_FIELDS + ["siteName", "accCktName", "siteId", "accCktId"]),
)
RULE = TaggedLayout(
    "rule", "bwmonlog_rule",
    tuple(COMMON_NETWORK_FIELDS + ["siteName", "accCktName", "ruleName"]),
)
LOCAL = TaggedLayout(
    "local", "bwmonlog_local",
    tuple(COMMON_NETWORK_FIELDS + [
        "localSiteName", "localAccCktName", "remoteSiteName", "remoteAccCktName", "ruleName",
    ]),
)
AUDIT = TaggedLayout(
    "audit", "audit_network",
    ("Run_ID", "Log_Type", "Data_Load_TS", "No_of_Records_Loaded", "Archive_File_Name"),
    integer_columns=("Run_ID", "No_of_Records_Loaded"),
)

TAGGED_LAYOUTS: tuple[TaggedLayout, ...] = (BANDWIDTH, RULE, LOCAL, AUDIT)
DATA_TABLES = (BANDWIDTH.table, RULE.table, LOCAL.table)


def wide_tagged_columns(layouts=TAGGED_LAYOUTS) -> list[str]:
    """Union of all layout columns, in first-seen order."""
    out: list[str] = []
    for lay in layouts:
        for c in lay.columns:
            if c not in out:
                out.append(c)
    return out


def table_ddl(layout: TaggedLayout, lineage: bool = True) -> str:
    """Declared schema of a routed table; integer columns are BIGINT, the rest STRING."""
    cols = []
    if lineage:
        cols += ["file_name STRING", "line_no BIGINT"]
    cols += [f"`{c}` {'BIGINT' if c in layout.integer_columns else 'STRING'}" for c in layout.columns]
    return ", ".join(cols)


# Raw syslog lines: field 0 is a header whose token 4 is the log type.
RAW_LOG_TYPE = "bwMonLog"
RAW_LOG_TYPE_TOKEN = 4
RAW_RULE_PREFIX = " ruleName="
RAW_POSITIONAL_FIELDS = 14
RAW_TABLE_COLUMNS = tuple(f"C{i}" for i in range(1, 16))

# Publisher: picked raw positions, the site filter and the document envelope.
PUBLISH_PICKED_POSITIONS = (1, 3, 6, 7, 8, 9, 11, 12)
PUBLISH_SITE_POSITION = 11
PUBLISH_SITE_PREFIX = "SITENAME=FIN"
PUBLISH_GROUP_KEY = "siteName"
PUBLISH_TABLE_NAME = "bwMonLog"

# Event messages: the sixteen keys the flattening reads, in table order.
EVENT_TEXT_KEYS = (
    "_bkt", "_cd", "_kv", "_serial", "_sourcetype", "_subsecond", "_time",
    "host", "index", "linecount", "source", "sourcetype", "splunk_server",
)
EVENT_KEYS = (
    "_bkt", "_cd", "_indextime", "_kv", "_raw", "_serial", "_si", "_sourcetype",
    "_subsecond", "_time", "host", "index", "linecount", "source", "sourcetype",
    "splunk_server",
)
EVENT_TABLE_DDL = (
    "message_id STRING, datetime_indextime TIMESTAMP_NTZ, _bkt STRING, _cd STRING, "
    "_indextime STRING, _kv STRING, _raw STRING, _serial STRING, _si STRING, "
    "_sourcetype STRING, _subsecond STRING, _time STRING, host STRING, `index` STRING, "
    "linecount STRING, source STRING, sourcetype STRING, splunk_server STRING"
)
EVENT_COLUMNS = ("message_id", "datetime_indextime") + EVENT_KEYS

# Staff CSV exports.
STAFF_HEADER = (
    "emp_id", "full_name", "dept_id", "dept_name", "salary", "hire_date",
    "manager_id", "is_active", "office", "notes",
)
STAFF_NULL_TOKENS = ("", "NA", "n/a")

# Alert texts of the HTTP publisher.
ALERT_REJECTED = "NAS Fail for bwMonLog"
ALERT_UNREACHABLE = "API-Link-is-failing-for-bwMonLog"
