"""Convert IPv4 and IPv6 addresses to bit strings, so that network membership is a prefix match."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    conv,
    length,
    lit,
    lpad,
    repeat,
    split,
    substring_index,
    transform,
    when,
)

OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
DOTTED_QUAD = rf"(?:{OCTET}\.){{3}}{OCTET}"

_HEXTETS = r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,7}"
_IPV6_SUFFIX = rf"(?:{_HEXTETS}|(?:{_HEXTETS}:)?{DOTTED_QUAD})"
_IPV6_BITS = 128


def address_to_bits(address: Column) -> Column:
    """Convert an IP address to a string of 32 or 128 bits, or null if the address is invalid."""
    explicit_bits = _ipv6_groups_to_bits(address)
    head_bits = _ipv6_groups_to_bits(substring_index(address, "::", 1))
    tail_bits = _ipv6_groups_to_bits(substring_index(address, "::", -1))
    pad_length = _IPV6_BITS - length(explicit_bits)
    return (
        when(address.rlike(rf"\A{DOTTED_QUAD}\z"), _ipv4_to_bits(address))
        .when(
            address.rlike(rf"\A{_IPV6_SUFFIX}\z"), when(pad_length == 0, explicit_bits)
        )
        .when(
            address.rlike(rf"\A(?:{_HEXTETS})?::{_IPV6_SUFFIX}?\z"),
            when(
                pad_length > 0,
                concat(head_bits, repeat(lit("0"), pad_length), tail_bits),
            ),
        )
    )


def _ipv4_to_bits(address: Column) -> Column:
    octets = transform(
        split(address, r"\."), lambda octet: lpad(conv(octet, 10, 2), 8, "0")
    )
    return array_join(octets, "")


def _ipv6_groups_to_bits(groups: Column) -> Column:
    """Convert the explicit colon-separated groups to bits, without expanding ``::``."""

    def group_to_bits(group: Column) -> Column:
        hextet = lpad(conv(group, 16, 2), 16, "0")
        return when(group.contains("."), _ipv4_to_bits(group)).when(group != "", hextet)

    return array_join(transform(split(groups, ":"), group_to_bits), "")
