"""Parse one synthetic line per log format and compare it with hand-written expected values."""

import pytest

from millrace.jobs import log_formats
from tests.odd_tables import LOG_SAMPLES, NOON
from tests.support import assert_rows, write_table

IP = "192.0.2.7"
HOST = "web-1.example.test"
INSTANT = "2025-03-01T10:00:00.250Z"
EXPECTED = {
    log_formats.access_log_parse: (
        *(
            IP,
            "ada",
            "01/Mar/2025:23:30:00 -0530",
            "GET",
            "/a?b=1",
            "1.1",
            503,
            5_000_000_000,
        ),
        *("https://example.test/", "Agent \\"),
    ),
    log_formats.httpd_error_log_parse: (
        *(
            "Sat Mar 01 10:00:00 2025",
            None,
            "error",
            None,
            IP,
            None,
            None,
            "no file: /a",
        ),
    ),
    log_formats.syslog_first_match: (
        *(1, "Mar  1 10:00:00", HOST, "sshd", 12, "ada", "opened"),
        "pam_unix(sshd:session): session opened for user ada by (uid=0)",
    ),
    log_formats.syslog5424_parse: (
        34,
        INSTANT,
        "web-1",
        "app",
        12,
        "ID4",
        '[a b="c"][d]',
        "text",
    ),
    log_formats.haproxy_http_parse: (
        *(
            IP,
            "01/Mar/2025:10:00:00.100",
            "fe",
            "be",
            "srv1",
            3,
            34,
            "+41",
            200,
            49,
            "----",
        ),
        *("GET", "/x?y=1"),
    ),
    log_formats.load_balancer_log_parse: (
        *(
            INSTANT,
            "lb",
            IP,
            "192.0.2.8",
            2.5999999706982635e-05,
            200,
            5_000_000_000,
            "GET",
        ),
        *("example.test", "/a", "Agent/1", "TLSv1.2"),
    ),
    log_formats.object_store_log_parse: (
        *(
            "bucket",
            "01/Mar/2025:10:00:00 +0000",
            IP,
            None,
            "REST.GET.OBJECT",
            "a%20b",
            404,
        ),
        *("NoSuchKey", None, 5_000_000_000, 9),
    ),
    log_formats.firewall_events: (
        "CISCOFW106023",
        "udp",
        IP,
        53,
        "192.0.2.8",
        None,
        "lab",
    ),
    log_formats.connection_log_parse: (
        *("1740.35", "C1", "2001:db8::1", 5, IP, 443, "tcp", None, 0.10000000149011612),
        *(5_000_000_000, None, "S0"),
    ),
    log_formats.dns_query_log_parse: (
        *("01-Mar-2025 10:00:00.801", IP, 53, "A.test", "AAAA", "+E(0)", "2001:db8::1"),
    ),
    log_formats.cache_proxy_log_parse: (
        *(
            "1740.099",
            434,
            IP,
            "TCP_MISS",
            None,
            992,
            "GET",
            "http://example.test/",
            "ada",
        ),
        *(None, "a/b"),
    ),
}


@pytest.fixture(scope="module")
def first_lines(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("lines")
    rows = [
        (1, "a.log", 1, "h", log_type, NOON, lines[0])
        for log_type, lines in LOG_SAMPLES.items()
    ]
    write_table(folder, "log_lines", rows)
    return str(folder)


@pytest.mark.parametrize("job", EXPECTED)
def test_parses_expected_fields(spark, first_lines, job):
    assert_rows(job(spark, first_lines), [(1, *EXPECTED[job])])
