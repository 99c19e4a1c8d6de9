"""SQL expressions for URL hosts and IP address literals. No DNS lookups or network requests are made."""

from ipaddress import IPv4Network

from tallyforge.functions.expressions import any_of
from tallyforge.functions.patterns import (
    extract,
    matches,
    regex,
    substitute,
    full_match,
)

# Unspecified, private, loopback, link-local, multicast and reserved IPv4 addresses.
NON_PUBLIC_NETWORKS = [
    "0.0.0.0/8",
    "10.0.0.0/8",
    "127.0.0.0/8",
    "169.254.0.0/16",
    "172.16.0.0/12",
    "192.168.0.0/16",
    "224.0.0.0/3",
]

_HOST = r"^[^:/?#]+://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUP = "[0-9a-f]{1,4}"
_GROUPS = f"(?:{_GROUP}(?::{_GROUP}){{0,6}})?"


def host(url: str) -> str:
    """Extract the lowercase host, without userinfo or port. IPv6 addresses keep their brackets."""
    return f"lower({extract(url, _HOST)})"


def is_private_address(bare_host: str) -> str:
    """Check whether a lowercase, unbracketed host is a non-public IP address literal."""
    ipv4_int = " + ".join(
        f"bigint(split_part({bare_host}, '.', {n})) * {256 ** (4 - n)}"
        for n in range(1, 5)
    )
    range_checks = (
        f"address BETWEEN {int(net[0])} AND {int(net[-1])}"
        for net in map(IPv4Network, NON_PUBLIC_NETWORKS)
    )
    # Strip the IPv6 zone ID and replace any embedded IPv4 address with two placeholder 16-bit groups.
    ipv6_groups = substitute(
        substitute(bare_host, r"%[^%]+\z", ""), rf"(?<=:){_IPV4}\z", "0:0"
    )
    is_ipv6 = f"""({full_match(ipv6_groups, f"{_GROUP}(?::{_GROUP}){{7}}")}
        OR {full_match(ipv6_groups, f"{_GROUPS}::{_GROUPS}")} AND regexp_count({ipv6_groups}, {regex(_GROUP)}) < 8)"""
    return f"""CASE
        WHEN {full_match(bare_host, _IPV4)} THEN exists(array({ipv4_int}), address -> {any_of(range_checks)})
        WHEN contains({bare_host}, ':') THEN {is_ipv6} AND NOT {matches(bare_host, "^[23][0-9a-f]{3}:")}
        ELSE false
    END"""
