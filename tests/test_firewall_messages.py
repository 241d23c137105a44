"""Tests for the firewall patterns, using one synthetic message per pattern.

Braces mark the expected captures, and ``#`` marks those that must be cast to integers.
"""

import re

import pytest

from millrace import Grok, Vocabulary, parse_text

HERE, THERE = "{192.0.2.7}", "{198.51.100.8}"
FROM, TO = HERE + "/{#4000}", THERE + "/{#443}"
ZONES = "from {inside}:" + FROM + " to {outside}:" + TO
FLOW = "{inside}/" + HERE + "({#4000}) -> {outside}/" + THERE + "({#443})"
ICMP = "src {inside}:" + HERE + " dst {outside}:" + THERE + " (type {#3}, code {#1})"

MESSAGES = {
    "104001": ["(Primary) Switching to ACTIVE - {mate is down}"],
    "104002": ["(Secondary) Switching to STANDBY - {set by command}"],
    "104003": ["(Primary) Switching to FAILED."],
    "104004": ["(Secondary) Switching to OK."],
    "105003": ["(Primary) Monitoring on interface {dmz} waiting"],
    "105004": ["(Primary) Monitoring on Interface {dmz} normal"],
    "105005": ["(Secondary) Lost Failover communications with mate on interface {dmz}"],
    "105008": ["(Primary) Testing Interface {dmz}"],
    "105009": ["(Primary) Testing on interface {dmz} Failed"],
    "106001": [
        "{Inbound} {TCP} connection {denied}",
        f"from {FROM} to {TO}",
        "flags {SYN ACK} on interface {outside}",
    ],
    "106006_106007_106010": [
        "{Deny} {inbound} {UDP}",
        f"from {FROM} to {TO}",
        "due to {DNS Query}",
    ],
    "106014": ["{Deny} {inbound} {icmp}", ICMP],
    "106015": [
        "{Deny} {TCP} ({no connection})",
        f"from {FROM} to {TO}",
        "flags {RST} on interface {inside}",
    ],
    "106021": [
        "{Deny} {UDP} reverse path check from",
        HERE,
        "to",
        THERE,
        "on interface {dmz}",
    ],
    "106023": ["{Deny} {icmp}", ICMP, 'by access-group "{lab}" [{0x1a}, {0x0}]'],
    "106100_2_3": [
        "access-list {lab} {permitted} {tcp} for user '{ada}'",
        FLOW,
        "hit-cnt {#7} {#300}-second interval [{0x1a}, {0x0}]",
    ],
    "106100": [
        "access-list {lab} {denied} {tcp}",
        FLOW,
        "hit-cnt {#1} first hit [{0x1a}, {0x0}]",
    ],
    "110002": [
        "{Failed to locate egress interface} for {UDP} from {inside}:" + FROM,
        "to",
        TO,
    ],
    "302010": ["{#12} in use, {#340} most used"],
    "302013_302014_302015_302016": [
        "{Teardown} {TCP} connection {77} for {inside}:" + FROM,
        "to {outside}:" + TO,
        "duration {0:01:30} bytes {#900} {TCP FINs}",
    ],
    "302020_302021": [
        "{Built} {outbound} {ICMP} connection for faddr {198.51.100.8}/{#5}",
        "gaddr {203.0.113.9}/{#8} laddr {192.0.2.7}/8 ({ada})",
    ],
    "304001": [
        "{192.0.2.7}({ada}) Accessed URL {198.51.100.8}:{http://example.test/a?b=1}"
    ],
    "305011": ["{Built} dynamic {TCP} translation", ZONES],
    "313001_313004_313008": [
        "{Denied} {ICMP} type={#8}, code={#0} from {192.0.2.7} on interface {outside} to",
        THERE,
    ],
    "313005": [
        "{No matching connection} for {ICMP} error message: icmp",
        ICMP,
        "on inside interface.  Original IP payload: {udp}",
        f"src {TO} dst {FROM}.",
    ],
    "321001": ["Resource '{conns}' limit of {#10000} reached for system"],
    "402117": [
        "{IPSEC}: Received a non-IPSec packet (protocol= {ICMP}) from",
        HERE,
        "to",
        THERE,
    ],
    "402119": [
        "{IPSEC}: Received an {ESP} packet (SPI= {0x1A2B}, sequence number= {0x3C})",
        "from {192.0.2.7} (user= {ada}) to {198.51.100.8} that failed anti-replay checking.",
    ],
    "419001": [
        "{Dropping} {TCP} packet",
        ZONES + ", reason: {MSS exceeded, MSS 1380, data 1460}",
    ],
    "419002": ["{Duplicate TCP SYN}", ZONES, "with different initial sequence number"],
    "500004": ["{Invalid transport field} for protocol={UDP},", f"from {FROM} to {TO}"],
    "602303_602304": [
        "{IPSEC}: An {outbound} {LAN-to-LAN} SA (SPI= {0x1A2B})",
        f"between {HERE} and {THERE}",
        "(user= {ada}) has been {created}.",
    ],
    "710001_710002_710003_710005_710006": [
        "{TCP} access {denied by ACL} from " + FROM,
        "to {outside}:" + TO,
    ],
    "713172": [
        "Group = {lab}, IP = {192.0.2.7}, Automatic NAT Detection Status:",
        "  Remote end {is NOT} behind a NAT device   This   end   {IS}   behind a NAT device",
    ],
    "733100": [
        "[ {Scanning}] drop {rate-1} exceeded.",
        "Current burst rate is {#12} per second, max configured rate is {#10};",
        "Current average rate is {#6} per second, max configured rate is {#5};",
        "Cumulative total count is {#3900}",
    ],
}


def test_every_pattern_has_a_sample_message():
    names = {
        name for name in Vocabulary.standard().definitions if name.startswith("CISCOFW")
    }
    assert names == {f"CISCOFW{number}" for number in MESSAGES}


@pytest.mark.parametrize("number", MESSAGES)
def test_captures_expected_values_in_order(spark, number):
    annotated = " ".join(MESSAGES[number])
    expected = [
        int(text) if is_int else text
        for is_int, text in re.findall(r"\{(#?)(.*?)}", annotated)
    ]
    line = f"%ASA-4-{number[:6]}: {re.sub(r'{#?|}', '', annotated)}"
    df = spark.sql("SELECT :line AS line", {"line": line})
    grok = Grok(f"%{{CISCOFW{number}}}")
    parsed_df = parse_text(
        df, "line", grok, carry=(), keep_unmatched=True, pattern_column="matched"
    )
    matched, *fields = parsed_df.first()
    assert matched == 1 and [value for value in fields if value is not None] == expected
