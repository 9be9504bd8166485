"""Forecast assumptions. Rules match on the exact risk name; risks with no matching rule are not adjusted."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from vulncast.rules.rankings import RISK_ALIASES


class TechnologyGrowth(NamedTuple):
    """Effect of technology trends on a single risk."""

    impact: float
    yearly_growth: float
    technologies: int = 3
    long_range_impact: float = 0.0


# Effect of technology trends on each risk.
TECHNOLOGY_GROWTH = {
    "Broken Access Control": TechnologyGrowth(0.5, 0.15, technologies=4),
    "Sensitive Data Exposure": TechnologyGrowth(0.6, 0.2),
    "Injection": TechnologyGrowth(-0.3, -0.1, long_range_impact=-0.25),
    "Insecure Design": TechnologyGrowth(0.7, 0.25, long_range_impact=0.4),
    "Security Misconfiguration": TechnologyGrowth(0.4, 0.12),
    "Authentication Failures": TechnologyGrowth(0.2, -0.05, long_range_impact=-0.2),
    "Software Integrity Failures": TechnologyGrowth(0.5, 0.18, long_range_impact=0.3),
    "Logging Failures": TechnologyGrowth(0.6, 0.22, long_range_impact=0.35),
    "Server-Side Request Forgery": TechnologyGrowth(0.3, 0.08),
}

# Emerging threats that affect each risk, with their impact.
THREAT_IMPACTS = {
    "Broken Access Control": {"zero trust": 0.4},
    "Sensitive Data Exposure": {"quantum computing": 0.3},
    "Injection": {"AI": 0.3},
    "Insecure Design": {"AI": 0.4},
    "Security Misconfiguration": {"AI": 0.2, "IoT": 0.4},
    "Using Components with Known Vulnerabilities": {"supply chain": 0.5},
    "Broken Authentication": {"IoT": 0.3, "zero trust": 0.3},
    "Insufficient Logging & Monitoring": {"IoT": 0.2, "zero trust": 0.3},
    "Cryptographic Failures": {"quantum computing": 0.5},
    "Software and Data Integrity Failures": {"supply chain": 0.4},
}

# Confidence multipliers that apply only to a specific target year.
YEAR_MULTIPLIERS = {
    2025: {
        "Broken Access Control": 1.3,
        "Insecure Design": 1.25,
        "Security Misconfiguration": 1.2,
        "Injection": 0.8,
        "Cross-Site Scripting": 0.85,
    },
    2029: {
        "Insecure Design": 1.4,
        "Security Misconfiguration": 1.35,
        "Software Integrity Failures": 1.3,
        "Logging Failures": 1.25,
        "Injection": 0.7,
        "Cross-Site Scripting": 0.75,
        "Authentication Failures": 0.85,
    },
}

# Explanatory factors reported when the forecast horizon exceeds three years.
TECHNOLOGY_FACTORS = {
    "Broken Access Control": ("Zero Trust adoption", "Microservices complexity"),
    "Injection": ("AI-powered attack tools", "Improved framework security"),
    "Insecure Design": ("Complex cloud architectures", "AI system vulnerabilities"),
    "Security Misconfiguration": (
        "Cloud complexity",
        "Infrastructure as Code adoption",
    ),
    "Vulnerable Components": ("Supply chain attacks", "Improved dependency scanning"),
    "Authentication Failures": ("Passwordless authentication", "Biometric adoption"),
    "Software Integrity Failures": ("Supply chain complexity", "CI/CD security"),
    "Logging Failures": ("Cloud observability", "AI-powered monitoring"),
}

# Additional explanatory factors reported from long_range_year onward.
LONG_RANGE_FACTORS = {
    "Insecure Design": ("AI/ML system vulnerabilities becoming critical",),
    "Security Misconfiguration": ("Increased cloud infrastructure complexity",),
    "Software Integrity Failures": ("Advanced supply chain attacks",),
    "Logging Failures": ("AI-powered attack detection requirements",),
}

# Expected rank range (inclusive) for each risk from long_range_year onward, applied in the order listed.
PINNED_RANKS = {
    "Insecure Design": (2, 3),
    "Security Misconfiguration": (2, 3),
    "Software Integrity Failures": (4, 5),
    "Logging Failures": (5, 6),
    "Injection": (7, 8),
    "Cross-Site Scripting": (8, 9),
}

# Emerging threats ranked at the top of every published long-range list, with their confidence.
RESERVED_RISKS = {
    "AI/ML Security Vulnerabilities": 0.95,
    "Quantum Computing Threats": 0.9,
    "Supply Chain Integrity": 0.85,
    "Cloud Configuration Failures": 0.8,
    "Zero Trust Failures": 0.75,
}

# Confidence multipliers for declining risks, applied in published long-range lists.
DECLINING_RISKS = {
    "Injection": 0.5,
    "Cross-Site Scripting": 0.4,
    "XML External Entities": 0.3,
}

LIST_SIZE = 10


@dataclass(frozen=True)
class ForecastRules:
    """Configuration for converting base probabilities into a ranked forecast."""

    growth: Mapping[str, TechnologyGrowth] = field(
        default_factory=TECHNOLOGY_GROWTH.copy
    )
    threats: Mapping[str, Mapping[str, float]] = field(
        default_factory=THREAT_IMPACTS.copy
    )
    year_multipliers: Mapping[int, Mapping[str, float]] = field(
        default_factory=YEAR_MULTIPLIERS.copy
    )
    technology_factors: Mapping[str, Sequence[str]] = field(
        default_factory=TECHNOLOGY_FACTORS.copy
    )
    long_range_factors: Mapping[str, Sequence[str]] = field(
        default_factory=LONG_RANGE_FACTORS.copy
    )
    pinned_ranks: Mapping[str, tuple[int, int]] = field(
        default_factory=PINNED_RANKS.copy
    )
    long_range_year: int = 2029


@dataclass(frozen=True)
class ListRules:
    """Configuration for building a published top-ten list from forecast candidates."""

    fillers: Sequence[str] = tuple(RISK_ALIASES)
    filler_confidence: float = 0.4
    long_range_filler_confidence: float = 0.2
    filler_factors: Sequence[str] = ("Historical persistence",)
    reserved: Mapping[str, float] = field(default_factory=RESERVED_RISKS.copy)
    reserved_factors: Sequence[str] = (
        "Emerging technology threat",
        "Increasing attack surface",
    )
    declining: Mapping[str, float] = field(default_factory=DECLINING_RISKS.copy)


DEFAULT_FORECAST_RULES = ForecastRules()
DEFAULT_LIST_RULES = ListRules()
