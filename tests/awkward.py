"""Edge-case rows to append to the sample tables.

All rows are synthetic, including the malformed text and the IP addresses.
"""

from datetime import datetime

from tests.support import (
    change_row,
    fact_row,
    make_headers,
    html,
    log_row,
    message_row,
    request_row,
    site_object,
    timing_row,
)

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE = "\N{IDEOGRAPHIC SPACE}"
HUGE_INT = 10**18 - 1
MAX_ID = 2**63 - 1

TIMESTAMP_CASES = {
    "2025-3-9 2:30:5": datetime(2025, 3, 9, 2, 30, 5),
    f"2025-04-17 \t{NO_BREAK}04:59:59": datetime(2025, 4, 17, 4, 59, 59),
    "2024-02-29 05:00:00": datetime(2024, 2, 29, 5),
    "0001-01-01 12:00:00": datetime(1, 1, 1, 12),
    "1582-10-10 17:00:00": datetime(1582, 10, 10, 17),
    "9999-12-31 21:00:00": datetime(9999, 12, 31, 21),
    "2025-02-29 10:00:00": None,
    "0000-01-01 10:00:00": None,
    "2025-04-17 24:00:00": None,
    "2025-04-17 10:00:60": None,
    "2025-04-17T10:00:00": None,
    "2025-04-17 10:00:00.5": None,
    "2025-04-17 10:00:00Z": None,
    "2025-04-17 10:00": None,
    "25-04-17 10:00:00": None,
    "": None,
}

_VISITOR = {"client_ip": "10.9.9.9"}

ROWS = {
    "site_objects": [
        site_object("web/.html"),
        site_object("web/9000.html\n", html(1)),
        site_object("WEB/9000.html", html(1)),
        site_object(f"web/{HUGE_INT}9.html", html(1)),
        site_object(
            f"web/{HUGE_INT}.html", html(HUGE_INT, HUGE_INT, 9001, -3, 2**63, -(2**63))
        ),
        site_object(
            "web/9001.html",
            b"\xff HREF\xc2\xa0=\n'+09002.html#x' href=href=17 href=-0 href=17#x href=\"9003",
        ),
        site_object("web/9002.html", html(9001, 9005)),
        site_object("web/09002.html", html(HUGE_INT)),
        site_object("web/9003.html", html(9003)),
        site_object("web/009004.html"),
        site_object("(root)", b"home"),
        site_object("a..b", b"unreachable"),
        site_object("flaky", b"x", read_error=True),
    ],
    "site_changes": [
        change_row(-1, "web/9002.html", None),
        change_row(-2, "web/9005.html", html(9001), seconds=5),
        change_row(-2, "web/9005.html", html(9001), seconds=5),
        change_row(-3, "web/9005.html", None, seconds=5),
        change_row(-4, "web/9003.html", None, seconds=9),
        change_row(MAX_ID, "web/9003.html", html(17), seconds=8),
        change_row(-5, "web/never.html", None),
    ],
    "raw_requests": [
        request_row(-1, headers=None),
        request_row(-2, headers=[]),
        request_row(
            -3,
            headers=make_headers(
                None, (None, "Iran"), ("X-COUNTRY", None), ("x-country", "Iran")
            ),
        ),
        request_row(
            -4, f' {WIDE}//a "b"\\c\né {NO_BREAK}?x=..', f"\tIRAN{WIDE}", seconds=0.25
        ),
        request_row(
            -4, f' {WIDE}//a "b"\\c\né {NO_BREAK}?x=..', f"\tIRAN{WIDE}", seconds=0.25
        ),
        request_row(-5, "/", "Cuba", seconds=1800.25),
        request_row(-6, "///?q", seconds=3600.250001),
        request_row(-7, "/a..b"),
        request_row(-8, "flaky"),
        request_row(-9, country="Iran", method="get"),
        request_row(-10, method="{method} %s"),
        request_row(-11, "/ web/1.html", "South Sudan", ip=" "),
        request_row(-12, "/" + "\N{GRINNING FACE}" * 255),
        request_row(
            MAX_ID,
            "/" + "x" * 256,
            headers=make_headers(("X-age", "2147483648"), ("X-Age", " 2147483648")),
        ),
        *(
            request_row(-100 - i, headers=make_headers(("X-time", text)))
            for i, text in enumerate(TIMESTAMP_CASES)
        ),
    ],
    "request_logs": [
        log_row(
            -1,
            country=None,
            client_ip=None,
            gender=None,
            age_group=None,
            income_group=None,
        ),
        log_row(
            -2,
            country="",
            client_ip="",
            gender="(all)",
            age_group="2147483647",
            income_group=" ",
        ),
        log_row(
            -3,
            gender=f"Non{NO_BREAK}binary",
            age_group="00000000000000000007",
            client_ip="1.2.3.4\n",
        ),
        log_row(-4, gender="Non binary", age_group="7\n", client_ip="10.0.7.7"),
        log_row(
            -5,
            gender="FÉMALE",
            country="x" * 40_000,
            requested_file='it\'s a \\ "file" ',
            client_ip="10.0.0.77",
        ),
        log_row(-20, 0, status_code=400, country=None, **_VISITOR),
        log_row(-21, 0, requested_file="web/9001.html", **_VISITOR),
        log_row(-19, 0, requested_file="web/9002.html", **_VISITOR),
        log_row(-22, 599.5, requested_file="web/09002.html", **_VISITOR),
        log_row(-23, 600, requested_file="web/9001.html", **_VISITOR),
        log_row(-24, 600.5, requested_file="web/9003.html", **_VISITOR),
        log_row(-25, 2400.5, requested_file="web/9003.html", **_VISITOR),
        log_row(-26, 4200.6, requested_file="web/9003.html", **_VISITOR),
        log_row(-27, request_time=datetime(1969, 12, 31, 23, 59, 59, 500_000)),
        log_row(-28, request_time=datetime(2025, 11, 2, 1, 30)),
        log_row(
            MAX_ID, status_code=400, is_banned=True, country="?", requested_file="?"
        ),
    ],
    "error_logs": [
        log_row(-1, requested_file="web/-3.html", error_code=404),
        log_row(-2, requested_file="web/9005.html", error_code=500),
        log_row(-3, requested_file="Web/9000.html", error_code=404),
    ],
    "request_timings": [
        timing_row(-1, 0.5, None, 0.5, 0.5),
        timing_row(-20, 0.7, 0.7, 0.7, 0.1),
        timing_row(-99, 0.0, None, 0.0, 0.6),
        timing_row(MAX_ID, 0.0, None, 9.0, 0.0),
    ],
    "alert_messages": [
        message_row(-1, b'{"country": "a"} and more'),
        message_row(
            -2,
            b'{"country": "a", "country": 7, "path": [1, {"b": true}], "timestamp": "\\u00a0 "}',
            300,
        ),
        message_row(
            -3,
            b' \n{"country": "7", "path": "two\\nlines", "object_name": null}\t',
            299.999999,
        ),
        message_row(
            -3,
            b' \n{"country": "7", "path": "two\\nlines", "object_name": null}\t',
            299.999999,
        ),
        message_row(-4, b'{"country": "\xff"}'),
        message_row(-5, b'"{}"'),
        message_row(MAX_ID, b'{"country": ""}'),
    ],
    "ip_addresses": [
        {"client_ip": "10.0.0.1", "country": "Peru"},
        {"client_ip": "10.0.0.2", "country": "CHAD"},
        {"client_ip": "10.0.0.3", "country": ""},
    ],
    "request_facts": [
        fact_row(-3, age=0, income=' padded, "quoted" '),
        fact_row(-50, age=None, client_ip="nowhere"),
        fact_row(-51, age=99, **_VISITOR),
    ],
}
