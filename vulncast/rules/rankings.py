"""Canonical risk names and the published editions used to seed the ranking history."""

# Canonical risk names in matching order, each mapped to its aliases.
RISK_ALIASES = {
    "Injection": (),
    "Broken Authentication": ("A07:2021-Identification and Authentication Failures",),
    "Sensitive Data Exposure": ("Cryptographic Failures",),
    "XML External Entities": ("XXE",),
    "Broken Access Control": (),
    "Security Misconfiguration": (),
    "Cross-Site Scripting": ("XSS",),
    "Insecure Deserialization": ("A08:2021-Software and Data Integrity Failures",),
    "Using Components with Known Vulnerabilities": (
        "A06:2021-Vulnerable and Outdated Components",
    ),
    "Insufficient Logging & Monitoring": (
        "A09:2021-Security Logging and Monitoring Failures",
    ),
}

# OWASP Top 10 web application risks by edition year, in rank order and with names as published.
PUBLISHED_EDITIONS = {
    2013: (
        "A1-Injection",
        "A2-Broken Authentication and Session Management",
        "A3-Cross-Site Scripting",
        "A4-Insecure Direct Object References",
        "A5-Security Misconfiguration",
        "A6-Sensitive Data Exposure",
        "A7-Missing Function Level Access Control",
        "A8-Cross-Site Request Forgery",
        "A9-Using Components with Known Vulnerabilities",
        "A10-Unvalidated Redirects and Forwards",
    ),
    2017: (
        "A1:2017-Injection",
        "A2:2017-Broken Authentication",
        "A3:2017-Sensitive Data Exposure",
        "A4:2017-XML External Entities",
        "A5:2017-Broken Access Control",
        "A6:2017-Security Misconfiguration",
        "A7:2017-Cross-Site Scripting",
        "A8:2017-Insecure Deserialization",
        "A9:2017-Using Components with Known Vulnerabilities",
        "A10:2017-Insufficient Logging & Monitoring",
    ),
    2021: (
        "A01:2021-Broken Access Control",
        "A02:2021-Cryptographic Failures",
        "A03:2021-Injection",
        "A04:2021-Insecure Design",
        "A05:2021-Security Misconfiguration",
        "A06:2021-Vulnerable and Outdated Components",
        "A07:2021-Identification and Authentication Failures",
        "A08:2021-Software and Data Integrity Failures",
        "A09:2021-Security Logging and Monitoring Failures",
        "A10:2021-Server-Side Request Forgery",
    ),
}
