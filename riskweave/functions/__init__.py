"""Column-expression helpers, all built from Spark SQL functions."""

from riskweave.functions.columns import (
    hour_start,
    ip_prefix,
    ipv4_reason,
    ratio,
    utc_day,
    version_direction,
)

__all__ = ["hour_start", "ip_prefix", "ipv4_reason", "ratio", "utc_day", "version_direction"]
