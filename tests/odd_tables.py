"""Synthetic input tables with a high proportion of nulls, ties, duplicates and malformed values."""

from __future__ import annotations

import json
import random
from datetime import timedelta
from itertools import cycle

from tests.support import utc
from vulncast.rules.forecast import PINNED_RANKS, RESERVED_RISKS
from vulncast.rules.rankings import RISK_ALIASES

_random = random.Random(7)
pick = _random.choice

NAN = float("nan")
IDS = [
    None,
    "",
    " CVE-1",
    "cve-1",
    *["CVE-HOT"] * 3,
    *(f"CVE-{n}" for n in range(25)),
    "GHSA-1",
    "🔥",
    "ｚ",
]
SCORES = [None, NAN, -1.0, 0.0, 2.9, 3.0, 5.0, 6.99, 7.0, 9.0, 10.0, 12.0]
LABELS = [None, "CRITICAL", "HIGH", "high", " HIGH", "MODERATE", "MEDIUM", "Low", ""]
TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "x",
    "SQL privilege bug",
    "the author's catalog",
    "Remote and COMPLEX ssrf in npm v1.2 (CWE-79)",
    'weak TLS\ncipher,\t"quoted" \\ Version 4 of the Django API',
    "Étude: überlange Einträge, ОШИБКА 再現 🔥 ½ x_1",
    "outdated library outdated library outdated",
    "command  injection with a hardcoded setup in C++ at 100% .*",
    "padding " * 200 + "supply chain",
    "business logic of the upload path in the aws cloud",
]
DATES = [
    None,
    "",
    "soon",
    "2024",
    "2024-1-5",
    "2023-02-29",
    "2024-02-29",
    " 2024-03-01\t",
    "2024-03-01T24:00:00",
    "2024-03-01T10:15",
    "2024-03-01 10:15:30",
    "2024-03-01T10:15:30.5Z",
    "2024-03-01T23:59:59.999999-05:30",
    "2024-03-01T10:15:30.1234567",
    "2024-09-29T02:30:00",
    "2024-03-01Z",
    "1969-12-31T23:59:59+01:00",
]
OTHER_RISKS = [
    "Vulnerable Components",
    "Données Mal Protégées",
    "Data Data Leak",
    "X",
    "Logging",
]
RISKS = [*RISK_ALIASES, *PINNED_RANKS, *OTHER_RISKS]
KEYWORDS = [
    "SQL",
    "sql",
    "sql p",
    ".*",
    "100%",
    "\\",
    "c++",
    "ÉTUDE",
    "ошибка",
    "🔥",
    "tls\ncipher",
    "?",
    "y chain",
]


def _instant():
    start = pick(
        [utc(2025, 1, 30), utc(2025, 3, 1), utc(2024, 12, 31), utc(1970, 1, 1)]
    )
    return start + timedelta(
        microseconds=pick([0, 0, 0, 1, -1]), days=pick([0, 0, 0, 3, 29])
    )


def _random_nullable(value):
    return pick([value, value, value, None])


def _random_array(make_element):
    return _random_nullable(
        [_random_nullable(make_element()) for _ in range(pick([0, 1, 2, 3, 6]))]
    )


def _identifiers():
    return _random_array(
        lambda: {
            "type": pick(["CVE", "cve", "GHSA", None]),
            "value": pick([*IDS, *map(str, range(300))]),
        }
    )


def _nvd_entry():
    def make_metric():
        cvss_data = {
            "baseScore": _random_nullable(7.5),
            "attackVector": _random_nullable("NETWORK"),
            "attackComplexity": _random_nullable("Low"),
        }
        return {
            "baseScore": pick([None, 0, 4.3]),
            "cvssData": _random_nullable(cvss_data),
        }

    cve = {
        "id": pick(IDS),
        "published": pick(DATES),
        "descriptions": _random_array(
            lambda: {"lang": pick(["en", "EN", "fr", None]), "value": pick(TEXTS)}
        ),
        "metrics": _random_nullable(
            {
                metric_key: _random_array(make_metric)
                for metric_key in ("cvssMetricV31", "cvssMetricV30", "cvssMetricV2")
            }
        ),
    }
    return {"cve": pick([cve, cve, cve, cve, None, {}, {"other": 1}, {"metrics": {}}])}


def _advisory_node():
    advisory = {
        "ghsaId": pick([None, "", "GHSA-1", "GHSA-2"]),
        "description": pick(TEXTS),
        "summary": pick(TEXTS),
        "severity": "CRITICAL",
        "publishedAt": pick(DATES),
        "identifiers": _identifiers(),
    }
    package = {"name": pick([None, "", "left"]), "ecosystem": pick([None, "NPM"])}
    return {
        "severity": pick(LABELS),
        "package": _random_nullable(package),
        "advisory": _random_nullable(advisory),
    }


def _osv_entry():
    return {
        "id": pick(IDS),
        "published": pick(DATES),
        "details": pick(TEXTS),
        "affected": _random_array(dict),
    }


def _pages(make_response):
    valid_bodies = [
        json.dumps(make_response(), indent=pick([None, 1])) for _ in range(40)
    ]
    corrupt_bodies = [
        None,
        "",
        "{}",
        "null",
        "[]",
        "<html>",
        valid_bodies[0][:-2],
        valid_bodies[1] + "}",
        valid_bodies[2] + " x",
        f"[{valid_bodies[3]}]",
    ]
    corrupt_bodies += [
        valid_bodies[4] + ',"x":1',
        f"{valid_bodies[5]},{valid_bodies[5]}",
    ]
    corrupt_bodies += [
        body.replace('"CVE-HOT"', invalid_id)
        for body, invalid_id in zip(valid_bodies, cycle(["1", "true", '{"a":1}', "[]"]))
    ]
    statuses = [pick([200] * 8 + [206, None]) for _ in valid_bodies] + [200] * len(
        corrupt_bodies
    )
    pages = [
        {
            "page_id": page_id,
            "fetched_at": _instant(),
            "http_status": status,
            "body": body,
        }
        for page_id, (status, body) in enumerate(
            zip(statuses, valid_bodies + corrupt_bodies)
        )
    ]
    return pages + pages[::4] + pages[::12]


def _csv_line():
    def format_field(text):
        text = (text or "").replace("\n", " ").replace("\r", " ")
        quoted = '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return pick(
            [quoted] * 12 + [text] * 4 + [quoted[:-1], f" {quoted}", '"a\\b"', '"a""b"']
        )

    values = [pick(IDS), pick(DATES), pick(TEXTS), "extra", "more"]
    return ",".join(map(format_field, values[: pick([0, 1, 2, 3, 3, 3, 3, 3, 4, 5])]))


def _probabilities():
    probs = [pick([0.0, 0.05, 0.1, 0.1, 0.2, 0.4, 0.6, 0.8, 1.0]) for _ in range(10)]
    invalid_vectors = [
        None,
        [],
        probs[:9],
        [*probs, 0.0],
        *([*probs[:9], invalid_value] for invalid_value in (None, NAN, -0.1, 20.0)),
    ]
    return pick([probs] * 24 + invalid_vectors)


def _printed_name():
    name = pick(RISKS)
    return pick(
        [
            name,
            name,
            f"R1:2020-{name}",
            f"No. 2 - {name}\t",
            name.upper(),
            pick([None, "", "R1- ", "XSS-"]),
        ]
    )


_SCORES = [
    {
        "score_id": score_id,
        "segment_id": pick([1, 1, 1, *range(12)]),
        "scored_at": _instant(),
        "probabilities": _probabilities(),
    }
    for score_id in range(80)
]
_EDITIONS = [
    {
        "segment_id": segment_id,
        "edition_year": year,
        "list_rank": _random.randint(1, 14),
        "original_name": _printed_name(),
    }
    for segment_id in range(1, 11)
    for year in _random.sample(range(2010, 2025), pick([1, 2, 3, 6]))
    for _ in range(pick([1, 3, 7, 12, 30]))
]

EDGE_CASE_TABLES = {
    "nvd_pages": _pages(lambda: {"vulnerabilities": _random_array(_nvd_entry)}),
    "advisory_pages": _pages(
        lambda: {
            "errors": pick([None] * 8 + [[], [{"message": "slow down"}]]),
            "data": {
                "securityVulnerabilities": {"nodes": _random_array(_advisory_node)}
            },
        }
    ),
    "osv_pages": _pages(lambda: {"vulns": _random_array(_osv_entry)}),
    "bulk_lines": [
        {
            "file_id": file_id,
            "line_no": line_no,
            "fetched_at": utc(2024, 1, 1),
            "raw_line": _csv_line(),
        }
        for file_id in (3, 1, 2)
        for line_no in _random.sample(range(1, 70), 60)
    ],
    "vuln_records": [
        {
            "record_id": record_id,
            "vuln_id": pick(IDS),
            "source": pick(
                ["nvd", "nvd", "nvd", "github", "osv", "mitre", "NVD", "vendor/x", ""]
            ),
            "segment_id": pick([None, 1, 1, 1, 2, 3]),
            "published_date": _random_nullable(_instant()),
            "collected_at": utc(2024, 7, 1)
            + timedelta(microseconds=pick([-1, -1, 0, 1])),
            "description": pick(TEXTS),
            "severity": pick(SCORES),
            "impact_score": pick(SCORES),
            "exploitability_score": 0.1,
            "attack_vector": pick(
                [None, "", "network", "NETWORK", f"rare {record_id}"]
            ),
            "attack_complexity": pick([None, "", "low"]),
            "impact_type": pick(
                [None, "", "Other", "Injection", "injection", "Logging Failures"]
            ),
        }
        for record_id in _random.sample(range(-50, 1000), 200)
    ],
    "package_advisories": [
        {
            "node_id": node_id,
            "advisory_id": pick([None, "", *(f"GHSA-{n}" for n in range(60))]),
            "ecosystem": pick([None, "", "UNKNOWN", "NPM", "NPM", "NPM", "npm"]),
            "package_name": pick([None, "", "UNKNOWN", "(missing)", *"abcdefghijklmn"]),
            "severity_label": pick(LABELS),
            "summary": pick(TEXTS),
            "description": pick(TEXTS),
            "advisory": _random_nullable(
                {"description": pick(TEXTS), "summary": pick(TEXTS)}
            ),
            "identifiers": _identifiers(),
            "published_date": _random_nullable(_instant()),
            "updated_at": _random_nullable(_instant()),
        }
        for node_id in _random.sample(range(1000), 150)
    ],
    "ranking_editions": _EDITIONS + _EDITIONS[::9],
    "class_scores": _SCORES + _SCORES[::3] + _SCORES[::7],
    "forecast_candidates": [
        {
            "candidate_id": candidate_id,
            "segment_id": pick([1] * 12 + list(range(14))),
            "target_year": pick([2025, 2029, 2031]),
            "vulnerability": pick(
                [None, "", "injection", *RISKS, *list(RESERVED_RISKS)[:2]]
            ),
            "confidence": pick([None, NAN, 0.0, 0.3, 0.4, 0.5, 0.8, 0.85, 0.95]),
            "prediction_date": utc(2025, 1, 1),
            "factors": pick([None, [], ["one"], ["one", None]]),
        }
        for candidate_id in _random.sample(range(1000), 260)
    ],
    "keyword_rules": [
        {
            "rule_id": rule_id,
            "priority": pick([1, 2, 3]),
            "category": pick("ABCD"),
            "keyword": keyword,
        }
        for rule_id, keyword in enumerate([None, "", *KEYWORDS])
    ],
    "stop_words": [
        {"word": word} for word in ("the", "the", "of", "in", "and", "a", "with", "")
    ],
}
