"""Tests for IP address parsing and CIDR matching against the standard library's ipaddress module."""

import ipaddress
import random

from pyspark.sql.functions import col

from tests.support import create_df, sort_nulls_first, rows
from wardlog import schemas
from wardlog.analytics.addresses import enrich_with_network
from wardlog.functions.addresses import address_to_bits
from wardlog.plans.investigations import remote_network_enrich
from wardlog.sources.feeds import NETWORKS, SYSLOG_EVENTS


def try_parse(parse, text):
    try:
        return parse(text)
    except ValueError:
        return None


def reference_longest_prefix_match(addresses, networks):
    blocks = [
        (network_id, try_parse(ipaddress.ip_interface, cidr))
        for network_id, cidr in networks
        if "/" in str(cidr)
    ]
    valid_blocks = sorted(
        (-block.network.prefixlen, network_id, block.network)
        for network_id, block in blocks
        if block
    )

    def find_network_id(address):
        return next(
            (
                network_id
                for _, network_id, block in valid_blocks
                if address and address in block
            ),
            None,
        )

    return {
        text: find_network_id(try_parse(ipaddress.ip_address, text))
        for text in addresses
    }


def test_address_to_bits_handles_valid_and_invalid_addresses(spark):
    rng = random.Random(1)
    groups = ["0", "1", "ffff", "DB8", "00a", "0", "7", "", "", "12345", "g", "1.2.3.4"]
    addresses = {
        ":".join(rng.choices(groups, k=rng.randint(1, 10))) for _ in range(20_000)
    }
    addresses |= {
        "::",
        "255.255.255.255",
        "256.0.0.1",
        "1.2.3",
        "1.2.3.4\n",
        "1:2:3:4:5:6:7::",
    }

    def reference_to_bits(text):
        address = try_parse(ipaddress.ip_address, text)
        return address and format(int(address), f"0{address.max_prefixlen}b")

    addresses_df = create_df(spark, "text STRING", [(text,) for text in addresses])

    assert rows(addresses_df, "text", address_to_bits(col("text"))) == sort_nulls_first(
        (t, reference_to_bits(t)) for t in addresses
    )


def test_enrichment_matches_longest_prefix_within_address_family(spark, no_broadcast):
    cidrs = [
        "0.0.0.0/0",
        "10.0.0.77/25",
        "10.0.0.0/25",
        "10.0.0.5/32",
        "10.0.0.0/33",
        "10.0.0.0",
        "/8",
    ]
    cidrs += ["2001:DB8:0:0::/33", "2001:db8::1/128", "::/1", "10.0.0.0/8/8", None]
    addresses = ["10.0.0.5", "10.0.0.127", "10.0.0.128"]
    addresses += ["2001:0db8::0:1", "2001:db8:8000::", "ff::", "f000::", "x"]

    enriched_df = enrich_with_network(
        create_df(spark, "rhost STRING", zip(addresses)),
        create_df(spark, schemas.NETWORKS, enumerate(cidrs)),
    )

    assert dict(
        rows(enriched_df, "rhost", "network_id")
    ) == reference_longest_prefix_match(addresses, enumerate(cidrs))


def test_recorded_events_are_enriched_by_longest_prefix_match(spark, recorded):
    events = rows(
        SYSLOG_EVENTS.table(spark, recorded).where("rhost <> ''"), "line_id", "rhost"
    )
    networks = rows(NETWORKS.table(spark, recorded), "network_id", "cidr")
    network_id_by_rhost = reference_longest_prefix_match(
        {rhost for _, rhost in events}, networks
    )

    enriched_df = remote_network_enrich(spark, recorded)

    assert rows(enriched_df, "line_id", "network_id") == [
        (line_id, network_id_by_rhost[rhost]) for line_id, rhost in events
    ]
